"""Structured Streaming jobs that incrementally update stored results.

Each job takes streaming DataFrames, such as those from ``sources.inputs.read_stream``, and returns
the running query. The checkpoint is stored alongside the output, so restarting a job with the same
target resumes where it stopped, with exactly-once semantics.

Sales can arrive months late and must never be dropped, so aggregations and lookups use no watermark.
Permanent state is kept in Parquet tables, where it is compressed, queryable, and joined with
adaptive query execution, which handles skewed keys. Only state with a known expiry, such as a
session or a deadline, is kept in the state store until the watermark evicts it.
"""
