"""Structured Streaming jobs over landed status files.

Each job reads the status stream under its declared schema, processes every
micro-batch in ``foreachBatch`` with the same DataFrame operators as the
batch jobs, and writes idempotent per-batch outputs (partitions keyed by
``batch_id`` are overwritten on retry), so a restart from the checkpoint
neither loses nor repeats work.
"""
