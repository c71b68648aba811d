"""Batch jobs that write tables. Each job can be rerun after an interruption."""
