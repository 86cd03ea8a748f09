"""Structured Streaming jobs.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress (and any aggregation state) in a checkpoint folder, and writes to a
sink that tolerates a replayed micro-batch: a keyed table merged by key, or
Spark's exactly-once file sink. Stopping a job and starting it again on the
same checkpoint therefore neither loses nor double-counts rows.
"""
