"""Runnable jobs: each reads the tables under ``tables_dir`` and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are the standard run settings, reads ``{tables_dir}/{table}.parquet`` with
declared schemas, and returns a lazy DataFrame.  Jobs that stage or publish
data write under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``) and return what they published, read back.

Beside most jobs sits ``<NAME>_SQL``: the same result written as plain SQL
over the tables (DuckDB dialect), used by the tests as an independent check.
"""
