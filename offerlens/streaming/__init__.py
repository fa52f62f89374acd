"""Structured Streaming jobs: live click and search-log counts, summaries kept
current as offers land, and continuous landing of response files."""
