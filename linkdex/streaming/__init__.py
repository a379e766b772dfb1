"""Incremental versions of the jobs: Structured Streaming reads and arrival-batch upserts.

Streams are read with the file source (a folder or glob where the log's Parquet files land),
so a restart resumes from the checkpoint and picks up only files not yet processed.  Sinks
write one folder per micro-batch id and overwrite it when a batch is replayed, which makes
the output exactly-once together with the checkpoint.
"""
