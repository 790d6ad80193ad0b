"""Structured Streaming jobs: ingest, dedup, archive-and-publish, model refresh and message decoding.

Each stream keeps a checkpoint, so a restart resumes where it stopped, and writes through ``foreachBatch``
with batch work that is idempotent: replaying a batch after a failure adds nothing.  No stream uses a
watermark on event times, so an event whose update time is months old is never dropped; the tables
themselves hold what has been seen, not in-memory streaming state.
"""
