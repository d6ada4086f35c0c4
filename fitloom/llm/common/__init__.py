"""Shared utilities for corpus operators: batching, word hashing, scratch tables, lookups and shard files."""
