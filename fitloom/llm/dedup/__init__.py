"""Detect duplicate documents and passages in a corpus."""
