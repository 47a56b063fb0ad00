"""Streaming jobs. Each maintains a keyed table, never drops late data, and resumes after a restart.

Spark may replay a micro-batch after a failure, so every step is idempotent: it either overwrites that batch's previous
output or upserts values that depend only on the batches processed so far.
"""
