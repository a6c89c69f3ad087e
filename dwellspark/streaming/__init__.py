"""Structured Streaming versions of the listing jobs.

Sources are folders (or single Parquet files) that crawls keep adding to;
progress and state live in a checkpoint folder, so a stopped stream restarts
where it left off without losing or repeating rows.
"""
from dwellspark.streaming.state import first_sightings

__all__ = [
    "first_sightings",
]
