"""Structured Streaming jobs: served states and minute energy.

Both jobs read broker records as a stream with a declared schema, require a
checkpoint, and write every micro-batch idempotently, so a restart neither
loses nor repeats rows.
"""
