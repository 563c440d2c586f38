"""Batch jobs that write to the warehouse. Each is safe to retry after a failure."""
