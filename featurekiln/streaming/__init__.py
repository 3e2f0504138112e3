"""Structured Streaming versions of ingestion and activity counting.

Every stream writes each micro-batch under its own ``batch_id`` partition with
dynamic partition overwrite.  The checkpoint records which input files form each
batch, so a batch re-run after a restart reads the same rows and replaces its own
output: nothing is lost or counted twice, and no state store is needed because
all counts are additive across batches.
"""
