"""Structured Streaming jobs over the landing directory.

Landings arrive as new Parquet files of (run_id, landed_at, record) under a
landing directory, one sub-directory per landing.  Each job keeps its progress
in a checkpoint, so it can be stopped and restarted at any point without
losing or repeating a landed row.  Triggered with ``availableNow`` a job
processes whatever has arrived and stops, which suits scheduled runs; with a
processing-time trigger the same job runs continuously.
"""
