"""Structured Streaming versions of the jobs, reading files from a landing directory."""
