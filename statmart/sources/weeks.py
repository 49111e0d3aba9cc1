"""A table kept in whole weeks, any of which can be loaded again alone."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.sources.store import VersionedTable


class WeeklyTable:
    """Rows with a ``batch_id``, written as versions that name the weeks they hold.

    A week that is loaded again goes to a log of its own, ``<root>_reloaded``, so that the
    current version of ``root`` stays what it was. Readers take each week from its newest load.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.loads = VersionedTable(spark, root)
        self.reloads = VersionedTable(spark, f"{root.rstrip('/')}_reloaded")

    def write(self, rows: DataFrame, weeks: Iterable[int]) -> None:
        """Store new weeks in one version."""
        self.loads.write(rows, meta={"weeks": sorted(weeks)})

    def replace(self, rows: DataFrame, week: int) -> None:
        """Store one week again; no other week is read or written."""
        self.reloads.write(rows, meta={"weeks": [week]})

    def weeks(self) -> dict[int, str]:
        """Each stored week and the folder with its newest rows."""
        newest = {}
        for version in [*self.loads.versions(), *self.reloads.versions()]:
            meta = version["meta"]
            newest.update(dict.fromkeys(meta.get("weeks") or [meta["batch"]], version["path"]))
        return newest

    def read(self, first: int, last: int | None = None) -> DataFrame:
        """The newest rows of the stored weeks from ``first`` to ``last``."""
        held = defaultdict(list)
        for week, path in self.weeks().items():
            if first <= week and (last is None or week <= last):
                held[path].append(week)
        parts = [self.spark.read.parquet(path).where(F.col("batch_id").isin(weeks)) for path, weeks in held.items()]
        return reduce(DataFrame.unionByName, parts) if parts else self.loads.read().where(F.lit(False))
