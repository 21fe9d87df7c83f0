"""Incremental jobs on Structured Streaming.

Each job reads a folder of Parquet files as a stream, keeps its progress (and any aggregation
state) in a checkpoint folder, and after every micro-batch updates a result table through
``foreachBatch``. Table writes are keyed by the batch id and replace what an earlier attempt
of the same batch wrote, so a batch that is replayed after a failure is not counted twice.
"""
