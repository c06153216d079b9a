"""Structured Streaming jobs that incrementally update tables from sensor rows and chart points.

Logger data can arrive weeks late, so no watermark is safe. Instead, each job reduces a micro-batch
to partial aggregates and merges them into partitioned tables. Late rows are always included, and
the result does not depend on arrival order, batch boundaries or restarts.
"""
