"""Streaming jobs over the comment feed (Structured Streaming, foreachBatch)."""
