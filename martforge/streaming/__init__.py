"""Structured Streaming jobs: feed upserts, landing-folder ingest and continuously maintained marts.

Every job writes through ``foreachBatch`` into ledgered, versioned folders, so a
micro-batch replayed after a restart rewrites the same content instead of adding
it twice, and the checkpoint location carries the stream's progress.
"""
