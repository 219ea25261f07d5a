"""Structured Streaming jobs over telemetry that lands as files.

Each ``start_*`` function reads a folder where files keep landing, applies
the same operators as the batch jobs, and writes with a checkpoint so a
stopped query resumes where it left off, without loss or repeats.
"""
