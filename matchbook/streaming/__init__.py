"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes through
sinks that are idempotent per micro-batch id, so a job stopped at any point
and restarted from its checkpoint neither loses nor repeats rows.
"""
