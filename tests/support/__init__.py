"""Test helpers: result comparisons, synthetic inputs and reference implementations."""
