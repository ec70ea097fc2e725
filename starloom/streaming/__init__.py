"""Streaming loads: the star, the raw-topic archive, running counts and quarantines.

Every stream runs through ``foreachBatch`` with a checkpoint, and writes each
micro-batch's output into a ``BatchLog`` folder keyed by the stream and batch
id, followed by one commit marker. Readers take committed batches only, so a
batch's tables appear together; a replayed batch overwrites its own folders,
so restarts and replays change nothing.
"""
