"""Scheduled batch jobs. Each job reads its inputs, applies operators and writes the result."""
