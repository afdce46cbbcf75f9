"""Structured Streaming jobs that update tables incrementally instead of rerunning a batch job."""
