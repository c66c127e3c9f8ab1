"""Append-only outputs made visible through a commit log.

A unit of work (a shard, a micro-batch) writes each of its outputs into a
fresh attempt folder, ``<root>/<kind>/unit=<unit>/attempt=<id>``, and then
appends one row to ``<root>/_commits``.  Readers only read attempts named in
the log.  A unit that stopped half way leaves files nobody reads; rerunning
it writes a new attempt; a unit already in the log is skipped.  Nothing is
ever deleted, so the output survives lost executors and restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from infosets.session import committed_rows


class CommitLog:
    """Commit log and attempt folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._at_start: list[dict] | None = None

    def entries(self) -> list[dict]:
        """Committed units in commit order (one small row per unit); during a unit's work, those before it."""
        return committed_rows(self.spark, f"{self.root}/_commits") if self._at_start is None else self._at_start

    def is_committed(self, unit: str) -> bool:
        """Whether ``unit`` is done.  If not, its work begins, and the log is not read again until its commit."""
        self._at_start = None
        entries = self.entries()
        if any(e["unit"] == unit for e in entries):
            return True
        self._at_start = entries
        return False

    def new_attempt(self, unit: str) -> str:
        return f"unit={unit}/attempt={uuid.uuid4().hex[:12]}"

    def path(self, kind: str, attempt: str) -> str:
        return f"{self.root}/{kind}/{attempt}"

    def commit(self, unit: str, attempt: str, **counts: int) -> None:
        """Record ``unit`` as done with its attempt and a few counts."""
        seq = len(self.entries())
        names = ", ".join(f"{k} long" for k in counts)
        schema = "seq int, unit string, attempt string" + (f", {names}" if names else "")
        self.spark.createDataFrame([(seq, unit, attempt, *[int(v) for v in counts.values()])], schema) \
            .write.mode("append").parquet(f"{self.root}/_commits")
        self._at_start = None

    def read(self, kind: str, schema: str) -> DataFrame:
        """Union of the committed attempts of ``kind`` (an empty frame of ``schema`` before any)."""
        paths = [self.path(kind, e["attempt"]) for e in self.entries()]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty when joins are planned
        return self.spark.read.schema(schema).parquet(*paths)
