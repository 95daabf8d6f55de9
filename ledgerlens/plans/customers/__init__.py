"""customers reports and jobs."""
