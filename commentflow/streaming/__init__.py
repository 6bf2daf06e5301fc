"""Structured Streaming jobs over the comment topic and the request log.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch to an epoch-numbered partition by overwrite, so a retried
micro-batch replaces, never duplicates, its output, and a restarted job
resumes where it stopped.  Replayed copies of a message (or repeated log
rows of a request) are dropped by Spark's own keyed state, which is part of the checkpoint.
"""
