"""Structured Streaming and incremental versions of the jobs.

Every micro-batch writes its output to a new folder named by its batch id and
an attempt id; the stream's checkpoint records which source files each batch
holds, so a batch replayed after a failure writes an identical second attempt,
and readers take one attempt per batch. This gives exactly-once results without
a transactional table format and without deleting anything.
"""
