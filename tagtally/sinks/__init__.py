"""Keyed upserts and versioned, atomically published tables."""

from tagtally.sinks.keyed import add_counts, latest_row_per_key, null_safe_semi_join, upsert
from tagtally.sinks.versioned import ChangelogTable, EpochLog, SnapshotTable

__all__ = [
    "add_counts",
    "latest_row_per_key",
    "null_safe_semi_join",
    "upsert",
    "ChangelogTable",
    "EpochLog",
    "SnapshotTable",
]
