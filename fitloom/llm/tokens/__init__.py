"""Tokenization, token counting and token storage."""
