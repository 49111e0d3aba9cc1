"""Data-quality checks.

Every row check returns the failing rows, so a check passes when its result is empty.
``count_failures`` evaluates many row checks on one table in a single aggregate pass,
and ``check_report`` gathers checks of any kind into one report of
``table_name, column_name, check_name, failures, status``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.columns import moment


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (NaN is a value, not NULL)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Non-NULL values of ``column`` seen in two or more rows, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key."""
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        keys, child[column] == keys["__parent_key"], "left_anti"
    )


def outside(column: str, minimum=None, maximum=None) -> Column:
    """True when ``column`` lies outside the inclusive bounds; NULL is never outside."""
    c = F.col(column)
    conds = []
    if minimum is not None:
        conds.append(c < F.lit(minimum))
    if maximum is not None:
        conds.append(c > F.lit(maximum))
    if not conds:
        return F.lit(False)
    return F.coalesce(reduce(lambda a, b: a | b, conds), F.lit(False))


def between(df: DataFrame, column: str, minimum=None, maximum=None) -> DataFrame:
    """Rows whose ``column`` lies outside inclusive bounds; NULL passes."""
    return df.where(outside(column, minimum, maximum))


def any_negative(columns: list[str]) -> Column:
    """True when any of ``columns`` is below zero; NULL counts as not below zero."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def not_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``num_of_invalid_records``, rows where any listed column is below 0."""
    return df.agg(F.count_if(any_negative(columns)).cast("long").alias("num_of_invalid_records"))


def freshness(
    df: DataFrame,
    column: str,
    as_of: dt.datetime,
    warn_after: dt.timedelta = dt.timedelta(days=3),
    error_after: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """One row: ``latest`` non-NULL value of ``column`` and ``status``.

    'pass' while as_of - latest <= warn_after, 'warn' while <= error_after, else
    'error'; no stamped row at all is an error.
    """
    latest = F.max(F.col(column)).alias("latest")
    age = moment(as_of) - F.col("latest")
    status = (
        F.when(F.col("latest").isNull(), "error")
        .when(age <= F.lit(warn_after), "pass")
        .when(age <= F.lit(error_after), "warn")
        .otherwise("error")
    )
    return df.agg(latest).select("latest", status.alias("status"))


@dataclass
class RowCheck:
    """A check that counts failing rows of one table: ``failing`` is the row predicate."""

    column: str
    check: str
    failing: Column


@dataclass
class TableChecks:
    """Checks declared on one table."""

    table: str
    df: DataFrame
    row_checks: list[RowCheck] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    relationships: list[tuple[str, DataFrame, str]] = field(default_factory=list)


def count_failures(table: str, df: DataFrame, checks: list[RowCheck]) -> DataFrame:
    """Failure counts of many row checks over one scan of ``df``."""
    counts = df.agg(*[F.count_if(c.failing).cast("long").alias(f"c{i}") for i, c in enumerate(checks)])
    stack = ", ".join(f"'{c.column}', '{c.check}', c{i}" for i, c in enumerate(checks))
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) as (column_name, check_name, failures)"
    ).select(F.lit(table).alias("table_name"), "column_name", "check_name", "failures")


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Union of many DataFrames as a balanced tree.

    Each union is analysed when it is built; folding left re-analyses the growing plan
    at every step, a balanced tree analyses each branch a logarithmic number of times.
    """
    if len(parts) == 1:
        return parts[0]
    mid = len(parts) // 2
    return union_all(parts[:mid]).unionByName(union_all(parts[mid:]))


def check_report(tables: list[TableChecks], extra: list[DataFrame] | None = None) -> DataFrame:
    """Report of every check: ``table_name, column_name, check_name, failures, status``.

    ``extra`` holds ready report rows (for example freshness) with the same columns.
    """
    parts: list[DataFrame] = []
    for t in tables:
        if t.row_checks:
            parts.append(count_failures(t.table, t.df, t.row_checks))
        for column in t.unique:
            parts.append(
                unique(t.df, column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                .select(F.lit(t.table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.lit("unique").alias("check_name"), "failures")
            )
        for column, parent, parent_column in t.relationships:
            parts.append(
                relationships(t.df, column, parent, parent_column)
                .agg(F.count(F.lit(1)).cast("long").alias("failures"))
                .select(F.lit(t.table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.lit("relationships").alias("check_name"), "failures")
            )
    report = union_all(parts).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
    return union_all([report, *(extra or [])]).select(
        "table_name", "column_name", "check_name", "failures", "status")
