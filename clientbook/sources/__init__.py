"""Readers and writers: input tables, workbooks, CSV exports and the store."""
