"""Structured Streaming jobs and incremental merges.

Every sink is replay-safe: micro-batch outputs are written into a ``batch_id`` partition with
dynamic partition overwrite, so a batch that is re-run after a failure replaces its own
output instead of appending a copy, and the checkpoint decides which batches have run.
"""
