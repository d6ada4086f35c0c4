"""Prepare text corpora for training language models: extract, filter, deduplicate, tokenize and store.

Operators take a DataFrame with a ``text`` column (``html`` for pages) and return it with their output
columns added. Existing columns pass through unless an output column of the same name replaces them.
"""
