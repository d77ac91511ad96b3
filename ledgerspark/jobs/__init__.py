"""Batch jobs that read, transform, validate and write warehouse tables, and log each run."""
