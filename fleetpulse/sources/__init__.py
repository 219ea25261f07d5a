"""Readers and writers for fleet telemetry tables and capture files."""
