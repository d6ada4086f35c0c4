"""Streaming jobs that incrementally update stored results as new Parquet files arrive in a table's folder.

Each run processes the files added since the last run with the same ``output`` folder and returns
the stored result. Late data is never dropped, so results do not depend on arrival order or batch
boundaries. A run interrupted at any point resumes without data loss or duplicates.
"""
