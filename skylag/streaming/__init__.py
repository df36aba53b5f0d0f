"""Incremental versions of the jobs, built on Structured Streaming.

No stream uses a watermark, because duplicates and late rows must be handled however late they arrive. State is kept in
keyed tables instead of the state store, and every step is idempotent, so replaying a micro-batch has no effect.
"""
