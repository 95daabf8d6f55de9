"""Input tables, their schemas, and report export."""
