"""Readers and writers for warehouse tables, the run log, CSV extracts and report files."""
