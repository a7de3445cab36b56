"""Incremental jobs over engagement exports as they land.

Exports land as Parquet files under one folder, each in one or more files and
in any order. Each job reads that folder with Structured Streaming and a
declared schema, takes all pending files at once, and keeps its progress in a
checkpoint folder, so a stop and restart neither skips nor repeats an export.
"""
