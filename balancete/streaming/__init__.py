"""Streaming jobs that update tables incrementally as files land.

Restatements can arrive years late, so no stream uses a watermark or drops late data. Every micro-batch ends in
idempotent upserts, so the resulting tables are unaffected by batch boundaries, input order, duplicate rows
and restarts.

Each stream has a ``start_...`` function that takes any streaming DataFrame and returns the running query, and a
``stream_...`` function that awaits termination and returns the table. The latter reads from the ``landing`` directory,
defaulting to the source table. With a trigger ``interval`` it runs indefinitely; otherwise it stops after processing
all available data.
"""
