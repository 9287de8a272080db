"""Readers and writers for telemetry input and output formats."""
