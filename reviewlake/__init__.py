"""reviewlake: a Spark-native batch and streaming analytics library for game reviews.

Review documents are read from a document-store export (Parquet or JSON),
filtered by a run cutoff, staged as JSON snapshots, enriched with per-game
statistics and gapless game ids, and published as a table that every run
replaces in full.  Around that load job the library offers per-game and
per-reviewer reports, change-feed replay (batch and Structured Streaming),
raw-export parsing with quarantine, co-review graph analytics, sketches and
two learned models.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can push filters and projections into the scan and
plan the shuffles.
"""

__all__ = ["schemas"]
