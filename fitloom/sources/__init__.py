"""Readers for tables, delivered files and workbooks, and writers for job output."""
