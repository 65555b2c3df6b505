"""Structured Streaming jobs that read Parquet directories and incrementally update a store.

No job uses a watermark: till data can arrive weeks late, and late sales must not be dropped.
"""
