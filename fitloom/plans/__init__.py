"""Ready-made jobs. Each takes a session and an input folder, and returns its main table.

A job that also stores results takes an ``output`` folder; see ``fitloom.sources.output.Output``.
Beside the jobs of a domain, ``sql`` states the same results in DuckDB's dialect for the tests.
"""
