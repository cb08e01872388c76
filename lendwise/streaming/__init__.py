"""Structured Streaming jobs: incremental versions of the batch reports.

Every job keeps its progress in a checkpoint folder, so a restart after a
stop resumes where it left off, and writes its results either with the
exactly-once file sink or through :class:`~lendwise.streaming.batches.BatchSink`,
which makes ``foreachBatch`` output idempotent per micro-batch.
"""
