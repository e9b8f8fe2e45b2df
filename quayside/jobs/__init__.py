"""Batch jobs that load the warehouse. Each job commits its writes atomically."""
