"""Global ordering helpers that stay distributed.

A window with ORDER BY and no PARTITION BY runs in a single task. ``numbered`` assigns
consecutive 1-based positions instead by range-partitioning the rows, numbering them
inside each partition and adding the row counts of the partitions before it. Only the
per-partition counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with a consecutive 1-based ``name`` column following ``order``.

    The order must be total (no ties) for the numbering to be deterministic. The range
    partitioned rows are checkpointed so both uses see the same partition assignment.
    """
    ranged = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    )
    counts = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    # One row per partition: a size bound set by the partition count, not the data.
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop("__part", "__local", "__offset")
    )
