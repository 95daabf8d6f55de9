"""profitability reports and jobs."""
