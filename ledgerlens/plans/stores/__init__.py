"""stores reports and jobs."""
