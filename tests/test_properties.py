"""Properties: exact rounding for any input, estimates within their bound, and results
that do not depend on how the data is partitioned."""

from __future__ import annotations

import os
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.functions.columns import rounded_ratio
from statmart.plans import reports


def half_away(q: Fraction, digits: int = 2) -> float:
    scaled = abs(q) * 10**digits
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return (-whole if q < 0 else whole) / 10**digits


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=200, max_size=200))
def test_rounded_ratio_matches_exact_fractions(spark, pairs):
    rows = [(Decimal(n) / 1000, c) for n, c in pairs]
    rows += [(Decimal(c * k * 5) / 1000, c) for k, (_, c) in enumerate(pairs[:50])]  # exact half-points
    df = spark.createDataFrame(rows, "total decimal(20,3), n long")
    got = df.select(rounded_ratio(F.col("total"), F.col("n"), 3, 2).alias("r"),
                    rounded_ratio(F.col("total"), F.col("n"), 3, 2, factor=100).alias("p")).collect()
    for (total, n), r in zip(rows, got):
        q = Fraction(total) / n
        assert r.r == half_away(q) and r.p == half_away(q * 100)


def test_approximate_player_count_is_within_its_bound(spark, data_root):
    for folder in ("sf0.01", "odd"):
        sf = os.path.join(data_root, folder)
        exact = {(r.team_name, r.coach_name): r.total_players for r in reports.team_player_count(spark, sf).collect()}
        approx = {(r.team_name, r.coach_name): r.total_players
                  for r in reports.team_player_count_approx(spark, sf).collect()}
        assert approx.keys() == exact.keys()
        for key, n in exact.items():
            if n < 100:
                assert approx[key] == n
            else:
                assert abs(approx[key] - n) <= 0.05 * n


def test_team_summary_ignores_partitioning(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([tuple(r) for r in reports.team_summary(spark, sf).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
