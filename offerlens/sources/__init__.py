"""Readers and writers: stored tables, raw response files and result exports."""
