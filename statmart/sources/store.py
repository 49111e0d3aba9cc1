"""Versioned table storage on any Hadoop file system.

Plain Parquet has no transactions, so a table that must be replaced atomically is kept
as immutable versions::

    <root>/data/v=<n>-<id>/      one Parquet folder per version
    <root>/versions/v=<n>/       a one-row JSON marker naming that folder

A version becomes visible only when Spark commits its marker, after the data folder is
complete. Readers take the highest committed marker, so they see the old or the new
rows, never a mix or nothing; a failed write leaves no marker and changes nothing.
Nothing is ever deleted: each write goes to a folder of its own.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table under ``root`` whose writes replace its contents atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The newest marker, once known. A table has one writer, so after the first
        # listing this object's own commits keep it current without listing again.
        self._current: dict[str, Any] | None = None

    def _markers(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("version long, path string, meta string").json(
                f"{self.root}/versions"
            )
        except AnalysisException:
            return None

    def current(self) -> dict[str, Any] | None:
        """The newest committed marker as a dict, or None for an empty table."""
        if self._current is not None:
            return self._current
        markers = self._markers()
        if markers is None:
            return None
        top = markers.orderBy(F.col("version").desc()).limit(1).collect()
        if not top:
            return None
        row = top[0]
        self._current = {"version": row["version"], "path": row["path"], "meta": json.loads(row["meta"] or "{}")}
        return self._current

    def versions(self) -> list[dict[str, Any]]:
        """Every committed marker, oldest first."""
        markers = self._markers()
        if markers is None:
            return []
        return [
            {"version": r["version"], "path": r["path"], "meta": json.loads(r["meta"] or "{}")}
            for r in markers.orderBy("version").collect()
        ]

    def read(self) -> DataFrame | None:
        """The current contents, or None when nothing was committed yet."""
        cur = self.current()
        if cur is None:
            return None
        return self.spark.read.parquet(cur["path"])

    def read_or_empty(self, schema) -> DataFrame:
        """The current contents, or an empty table of ``schema`` before the first write."""
        df = self.read()
        return df if df is not None else self.spark.createDataFrame([], schema)

    def write(self, df: DataFrame, meta: dict[str, Any] | None = None, partition_by: list[str] | None = None) -> dict[str, Any]:
        """Write ``df`` as the next version and commit it; returns the new marker.

        ``df`` is fully evaluated into its own folder before the marker is written, so
        it may read the current version of this same table.
        """
        cur = self.current()
        version = 1 if cur is None else cur["version"] + 1
        path = f"{self.root}/data/v={version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        marker = {"version": version, "path": path, "meta": json.dumps(meta or {}, default=str)}
        (
            self.spark.range(1)
            .select(F.lit(version).cast("long").alias("version"), F.lit(path).alias("path"),
                    F.lit(marker["meta"]).alias("meta"))
            .write.mode("errorifexists")
            .json(f"{self.root}/versions/v={version:06d}")
        )
        self._current = {"version": version, "path": path, "meta": json.loads(marker["meta"])}
        return self._current
