"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of Parquet files as a stream (any split into micro-batches), keeps its
progress in a checkpoint folder, and writes a sink that a restart neither loses nor doubles:
the file sink's own commit log for append-only jobs, and idempotent per-batch writes (anti-join
against the sink, or replacement of whole day partitions) where rows are merged.
"""
