"""Readers and writers for warehouse tables, delivered campaign folders, CSV datasets and stored results."""
