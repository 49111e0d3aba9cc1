"""Exactly-once output for ``foreachBatch`` sinks.

A micro-batch may run again after a failure. Each epoch's output goes to a folder of
its own and becomes visible when a small marker naming it is committed; an epoch that
already has a marker is skipped, and readers only follow markers. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_MARKER = "key string, path string"


class CommitLog:
    """Committed outputs under ``root``, one per key (an epoch id or a batch number)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # A log has one writer: after the first listing, its own commits keep this current.
        self._known: dict[str, str] | None = None

    def committed(self) -> dict[str, str]:
        if self._known is None:
            try:
                rows = self.spark.read.schema(_MARKER).json(f"{self.root}/commits").collect()
            except AnalysisException:
                rows = []
            self._known = {r["key"]: r["path"] for r in rows}
        return dict(self._known)

    def write(self, key: str, df: DataFrame | None, partition_by: list[str] | None = None) -> str | None:
        """Write ``df`` for ``key`` unless already committed; returns the data path."""
        done = self.committed()
        if key in done:
            return done[key]
        path = None
        if df is not None:
            # No '=' in data folder names: they are read together and must not look
            # like partition folders.
            path = f"{self.root}/data/{key.replace('=', '-')}-{uuid.uuid4().hex[:8]}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        self.spark.createDataFrame([(key, path)], _MARKER).coalesce(1).write.mode("errorifexists") \
            .json(f"{self.root}/commits/{key}")
        self.committed()
        self._known[key] = path
        return path

    def read(self, schema=None, keys: list[str] | None = None) -> DataFrame | None:
        """The rows of all committed outputs, or of those named by ``keys``."""
        paths = [p for k, p in self.committed().items() if p and (keys is None or k in keys)]
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)
