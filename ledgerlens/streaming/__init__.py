"""Streaming and incremental versions of the line pricing and running reports."""
