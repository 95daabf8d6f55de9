"""Preparing text for language-model training: cleaning, de-duplication, search, packing and storage."""
