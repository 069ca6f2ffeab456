"""Streaming entry points. Each takes ``(spark, input_dir)`` and returns its persisted result.

Jobs incrementally process new files in their input tables. By default, a job stops after processing
all available data, and a later call with the same ``state_dir`` resumes from the checkpoint.

Notifications can arrive a day late and must still be processed, so no watermarks are used. Counts
and latest records are kept in Spark's RocksDB state store. Data shared with other jobs is kept in
stored tables, where each micro-batch reads only the Parquet pages containing its keys and appends
only its edits. Batches are idempotent, so results are independent of batch boundaries and restarts.
"""
