"""Keep-first deduplication.

``keep_first`` keeps the first whole row per key in a given order. It is written as
``row_number() == 1`` over a window because Spark plans that as a partial group limit
before the shuffle: each map task keeps one row per key, so a key that holds a large
share of the rows (a NULL key, a catch-all team) never reaches one reducer whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__keep_first_rn"


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """First row per key (NULL keys group together) by ``order_by`` ascending.

    Rows tied on the whole order are interchangeable for the caller (exact copies).
    """
    order = [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_last(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Last row per key by ``order_by`` (the first in descending order)."""
    return keep_first(df, keys, [F.col(c).desc_nulls_last() for c in order_by])
