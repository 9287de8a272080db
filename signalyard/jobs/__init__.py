"""Batch jobs that read and modify a store. Each is safe to interrupt and rerun."""
