"""Structured Streaming versions of two running aggregations.

Each job reads files as they arrive, keeps its running state and its
progress in a checkpoint folder, and writes the whole running result to
a snapshot table after every micro-batch.  Stopping and restarting with
the same checkpoint resumes where it stopped: no row is lost or counted
twice.  No watermark is set, because late rows must still count.
"""
