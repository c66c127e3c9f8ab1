"""A keyed result table with upserts, kept as immutable versions plus a commit log.

Each upsert writes a complete new version (old rows whose key is not
re-written, plus the new rows) to a fresh folder and then appends one row to
the commit log naming it.  Readers take the newest committed version, so a
rerun replaces a key's row instead of duplicating it, a stopped write leaves
no visible trace, and nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from infosets.session import committed_rows


class VersionedTable:
    """Upsert-by-key table under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)

    def _log(self) -> list[dict]:
        return committed_rows(self.spark, f"{self.path}/_log")

    def current(self) -> DataFrame | None:
        """The newest committed version, or None before the first commit."""
        log = self._log()
        if not log:
            return None
        return self.spark.read.parquet(f"{self.path}/{log[-1]['version']}")

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Replace the rows of every key in ``rows`` and keep the others; returns the new version."""
        log = self._log()
        old = self.current()
        new = rows.dropDuplicates(self.key)
        merged = new if old is None else old.join(new.select(*self.key), self.key, "left_anti").unionByName(new)
        version = f"version={uuid.uuid4().hex[:12]}"
        merged.write.parquet(f"{self.path}/{version}")
        self.spark.createDataFrame([(len(log), version)], "seq int, version string") \
            .write.mode("append").parquet(f"{self.path}/_log")
        return self.spark.read.parquet(f"{self.path}/{version}")
