"""Analyses that explain profit, follow customers over time and look ahead."""
