"""Readers and writers at the edges of the jobs: collection scans, JSON
snapshots, raw exports and the published table."""

from reviewlake.sources.tables import read_table, scan_reviews
from reviewlake.sources.publish import published_version, read_published, replace_table

__all__ = [
    "published_version",
    "read_published",
    "read_table",
    "scan_reviews",
]
