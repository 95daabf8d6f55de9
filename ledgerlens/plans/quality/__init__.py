"""quality reports and jobs."""
