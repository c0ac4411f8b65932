"""Structured Streaming jobs over the raw post stream and the report files.

Each job is checkpointed.  Micro-batch jobs write every output under
``batch_id=N`` folders that a retried batch finds already committed, so a
replay after failure changes nothing, and results that must not depend on
how the stream was cut into batches are computed from those folders.
"""
