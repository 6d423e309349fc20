"""The loading and scoring jobs as Structured Streaming queries.

Progress is kept in each query's checkpoint folder, so a restart resumes
after the last committed micro-batch. File sinks are exactly-once (Spark's
sink metadata log lists only committed files); micro-batches that append to
a table are made idempotent by writing each batch into its own partition with
dynamic partition overwrite, so a replayed batch replaces its own rows.
"""
