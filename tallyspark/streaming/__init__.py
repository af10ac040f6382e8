"""Structured Streaming jobs: running totals, event-time windows, feed ingest and upserts.

All of them write through ``foreachBatch`` into batch-keyed folders (see ``sinks``), which
makes every write idempotent under the replay that follows a failure or restart.
"""
