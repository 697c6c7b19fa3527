"""Batch jobs that load, merge and publish data. Each is safe to rerun after an interruption."""
