"""Structured Streaming jobs.

Every job reads a stream with a fixed schema, keeps its progress in a
checkpoint folder, and writes either through ``foreachBatch`` into folders
keyed by ``batch_id`` with dynamic partition overwrite, or through Spark's
file sink with its commit log; either way a replayed micro-batch replaces
its own output instead of adding to it.  Jobs run with an
``availableNow`` trigger by default (drain what is there, then stop), or
with a processing-time trigger for a live feed.
"""
