"""Incremental loading and history operators.

* ``high_water_mark`` / ``newer_than``: the strict high-water-mark filter of an
  incremental run (rows at or before the mark, and unstamped rows, are dropped; an
  empty target takes everything).
* ``sync_schema``: aligns a target's columns to a new batch (added columns NULL,
  removed ones dropped, types followed).
* ``upsert``: merge by key with NULL equal to NULL; nothing is deleted.
* ``scd2_versions`` / ``scd2_step`` / ``scd2_apply``: type-2 history, in bulk over many
  batches or one batch at a time against the stored open versions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.functions.columns import moment, null_safe_equal


def high_water_mark(df: DataFrame, column: str = "loaded_at", name: str = "mark") -> DataFrame:
    """One row: the greatest non-NULL ``column`` (NULL when there is none)."""
    return df.agg(F.max(column).alias(name))


def newer_than(batch: DataFrame, mark: Column, column: str = "loaded_at") -> DataFrame:
    """Rows strictly newer than ``mark``; every row when the mark is NULL.

    ``mark`` is a scalar column, typically ``high_water_mark(target).scalar()``, so the
    mark is computed once as a scalar subquery rather than joined to every row.
    """
    return batch.where(mark.isNull() | (F.col(column) > mark))


def sync_schema(target: DataFrame, batch_schema: T.StructType) -> DataFrame:
    """``target`` with ``batch_schema``'s columns, in its order.

    Columns missing from the target become NULL; columns the batch lacks are dropped;
    shared columns are cast to the batch's type.
    """
    have = {f.name for f in target.schema.fields}
    cols = []
    for f in batch_schema.fields:
        if f.name in have:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Every batch row plus every target row whose key the batch lacks (NULL = NULL).

    The batch must hold each key once. Target columns follow the batch's schema.
    """
    aligned = sync_schema(target, batch.schema)
    batch_keys = batch.select(*keys)
    kept = aligned.join(batch_keys, null_safe_equal(aligned, batch_keys, keys), "left_anti")
    return kept.unionByName(batch)


def _differs(left: Column, right: Column) -> Column:
    return ~left.eqNullSafe(right)


def scd2_versions(
    rows: DataFrame,
    keys: list[str],
    order: str,
    time: str,
    tracked: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Type-2 versions of ``rows`` (at most one row per key and ``order`` value).

    Rows of a key apply in ``order``. A row with a non-NULL ``time`` opens the key's
    first version; later, a row whose time is after the open version's start and whose
    tracked values differ (NULL equal to NULL) closes it at that time and opens a new
    one; without tracked columns any newer row does. Other rows change nothing. Output:
    the opening rows with ``valid_from`` (the opening time) and ``valid_to`` (the next
    version's start, NULL while open).

    Rows are gathered per key in one aggregate: a key holds at most one row per
    ``order`` value (one per batch), so the list is bounded by the number of batches,
    not by the data. The list is sorted natively (``order`` leads the struct) and a
    JVM fold over positions keeps the open version and the positions that opened one.
    """
    payload = [c for c in rows.columns if c not in keys and c != order]
    row_struct = F.struct(F.col(order), *[F.col(c) for c in payload])
    per_key = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
    row_type = rows.select(row_struct.alias("r")).schema.fields[0].dataType
    if tracked:
        vals_type = T.StructType([f for f in row_type.fields if f.name in tracked])
    else:
        vals_type = T.StructType([T.StructField("none", T.BooleanType())])
    state_type = T.StructType([
        T.StructField("open_from", T.TimestampNTZType()),
        T.StructField("open_vals", vals_type),
        T.StructField("has_open", T.BooleanType()),
        T.StructField("opened", T.ArrayType(T.IntegerType())),
    ])
    init = F.struct(
        F.lit(None).cast(T.TimestampNTZType()).alias("open_from"),
        F.lit(None).cast(vals_type).alias("open_vals"),
        F.lit(False).alias("has_open"),
        F.array().cast(T.ArrayType(T.IntegerType())).alias("opened"),
    ).cast(state_type)
    all_rows = F.col("rows")

    def step(acc, i):
        x = F.get(all_rows, i)
        if tracked:
            vals = F.struct(*[x[c].alias(c) for c in tracked])
            changed = _differs(vals, acc["open_vals"])
        else:
            vals = F.struct(F.lit(True).alias("none"))
            changed = F.lit(True)
        accept = x[time].isNotNull() & (
            ~acc["has_open"] | ((x[time] > acc["open_from"]) & changed)
        )
        return F.struct(
            F.when(accept, x[time]).otherwise(acc["open_from"]).alias("open_from"),
            F.when(accept, vals).otherwise(acc["open_vals"]).alias("open_vals"),
            (acc["has_open"] | accept).alias("has_open"),
            F.when(accept, F.array_append(acc["opened"], i)).otherwise(acc["opened"]).alias("opened"),
        )

    positions = F.sequence(F.lit(0), F.size(all_rows) - 1).cast(T.ArrayType(T.IntegerType()))
    opened = F.aggregate(positions, init, step)["opened"]
    versions = per_key.select(*keys, "rows", opened.alias("opened"))
    with_next = F.transform(
        F.col("opened"),
        lambda p, j: F.struct(
            F.get(all_rows, p).alias("r"),
            F.get(all_rows, F.get(F.col("opened"), j + 1))[time].alias("next_from"),
        ),
    )
    exploded = versions.select(*keys, F.explode(with_next).alias("v"))
    return exploded.select(
        *keys,
        *[F.col("v.r")[c].alias(c) for c in payload],
        F.col(f"v.r.{time}").alias(valid_from),
        F.col("v.next_from").alias(valid_to),
    )


def scd2_step(
    open_versions: DataFrame,
    batch: DataFrame,
    keys: list[str],
    time: str,
    tracked: list[str],
    first_by: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Apply one batch to the open versions of a type-2 history; of each key, its first row by ``first_by``.

    Returns the versions that the batch closes (``state`` is 'closed', ``valid_to`` set) and the
    open versions afterwards (untouched, plus newly opened; ``state`` is 'open'). Closed versions
    are final and can be appended to storage; only the open set is rewritten per batch.

    Both sides are dealt out by key together, once. A key's open version sorts before its batch
    rows, so the first two rows of a key decide, and each task keeps only two before the shuffle.
    """
    cols = [c for c in open_versions.columns if c not in (valid_from, valid_to)]
    order = [f"__by{i}" for i in range(len(first_by))]
    types = batch.select(*first_by).schema.fields
    old = open_versions.select("*", F.lit(True).alias("__old"), *[
        F.lit(None).cast(f.dataType).alias(o) for f, o in zip(types, order, strict=True)])
    new = batch.select(*cols, F.col(time).alias(valid_from), F.lit(None).cast(T.TimestampNTZType()).alias(valid_to),
                       F.lit(False).alias("__old"), *[F.col(c).alias(o) for c, o in zip(first_by, order, strict=True)])
    w = Window.partitionBy(*keys).orderBy(F.desc("__old"), *[F.asc_nulls_last(o) for o in order])
    pair = old.unionByName(new).withColumn("__nth", F.row_number().over(w)).where("__nth <= 2")
    side = F.struct("__old", valid_from, *tracked)
    beside = pair.select("*", F.lag(side).over(w).alias("__before"), F.lead(side).over(w).alias("__after"))

    def replaces(later: Column | None, earlier: Column | None) -> Column:
        def of(row: Column | None, c: str) -> Column:
            return F.col(c) if row is None else row[c]

        changed = reduce(or_, [_differs(of(later, c), of(earlier, c)) for c in tracked], F.lit(not tracked))
        return F.coalesce((of(later, valid_from) > of(earlier, valid_from)) & changed, F.lit(False))

    closes = F.col("__old") & replaces(F.col("__after"), None)
    first = F.col("__before").isNull()
    opens = F.col(valid_from).isNotNull() & (first | (F.col("__before")["__old"] & replaces(None, F.col("__before"))))
    return beside.where(F.col("__old") | opens).select(
        *cols, valid_from, F.when(closes, F.col("__after")[valid_from]).alias(valid_to),
        F.when(closes, "closed").otherwise("open").alias("state"))


def scd2_apply(
    open_versions: DataFrame,
    batch: DataFrame,
    keys: list[str],
    time: str,
    tracked: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> tuple[DataFrame, DataFrame]:
    """``scd2_step`` for a batch with one row per key, as ``(closed, open)`` versions."""
    after = scd2_step(open_versions, batch, keys, time, tracked, [], valid_from, valid_to)
    return after.where("state = 'closed'").drop("state"), after.where("state = 'open'").drop("state")


def valid_at(history: DataFrame, at, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions valid at ``at``: valid_from <= at and (valid_to NULL or valid_to > at)."""
    t = moment(at)
    return history.where((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (F.col(valid_to) > t)))
