"""Streaming jobs that update the store. Each resumes on restart and skips replayed batches."""
