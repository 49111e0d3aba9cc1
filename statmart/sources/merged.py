"""A keyed table that is merged when it is read."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.operators.dedup import keep_last
from statmart.sources.store import VersionedTable

_PART = "merged_part"


class MergedTable:
    """Each run adds only the rows it takes; for each key, readers see the row added last.

    A run so writes no more than its own rows, however large the table is. ``compact`` stores
    the merged rows as one part; earlier parts are no longer read from then on.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.keys = keys
        self.store = VersionedTable(spark, root)
        # The parts that count, once listed. A table has one writer, whose own parts are added.
        self._parts: list[dict[str, Any]] | None = None

    def parts(self) -> list[dict[str, Any]]:
        """The newest whole part and all later ones, oldest first."""
        if self._parts is None:
            versions = self.store.versions()
            whole = [i for i, v in enumerate(versions) if not v["meta"].get("adds")]
            self._parts = versions[whole[-1]:] if whole else versions
        return self._parts

    def meta(self) -> dict[str, Any]:
        """What the last run noted; empty before the first."""
        return self.parts()[-1]["meta"] if self.parts() else {}

    def add(self, rows: DataFrame, meta: dict[str, Any]) -> None:
        """Commit one run's rows (each key once) with its notes."""
        number = self.parts()[-1]["version"] + 1 if self.parts() else 1
        self._parts = [*self.parts(), self.store.write(self._numbered(rows, number), meta | {"adds": True})]

    def read(self) -> DataFrame | None:
        """The merged rows, or None before the first run. NULL keys are equal."""
        if not self.parts():
            return None
        schema = self.spark.read.parquet(self.parts()[-1]["path"]).schema
        rows = self.spark.read.schema(schema).parquet(*[p["path"] for p in self.parts()])
        return keep_last(rows, self.keys, [_PART]).drop(_PART)

    def compact(self) -> None:
        """Store the merged rows as one part."""
        if len(self.parts()) > 1:
            meta = {k: v for k, v in self.meta().items() if k != "adds"}
            number = self.parts()[-1]["version"] + 1
            self._parts = [self.store.write(self._numbered(self.read(), number), meta)]

    @staticmethod
    def _numbered(rows: DataFrame, number: int) -> DataFrame:
        return rows.withColumn(_PART, F.lit(number).cast("long"))
