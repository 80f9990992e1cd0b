"""Structured Streaming jobs: memberships as profile rows arrive, run-log tracking.

Sinks are Parquet folders with one sub-folder per micro-batch, written with
overwrite from ``foreachBatch``: a batch replayed after a restart replaces its
own folder, so the output holds every batch exactly once.  Offsets and
aggregation state live in the checkpoint folder, so a stopped job resumes
where it stopped.
"""
