"""Structured Streaming jobs.

Rows can arrive months late and must not be dropped, so no job sets a watermark. Each job writes keyed upserts,
so replaying a micro-batch after a restart is idempotent. Jobs return the started query: without an
``interval`` it stops after processing all available data; with one it keeps running.
"""
