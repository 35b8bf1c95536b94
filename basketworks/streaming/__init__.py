"""Structured Streaming jobs that incrementally update tables as prices, reports, pages and workbooks arrive."""
