"""Structured Streaming jobs.

Each ``start_*`` function takes its input streams and a root folder for its tables and its
checkpoint. When restarted with the same root, it resumes without losing or duplicating rows.

Rows can arrive weeks late, so dropping late data with a watermark is opt-in. Row-level state is
therefore persisted in tables, read only for the dates that a micro-batch touches, rather than in
the state store, where it could never be evicted.
"""
