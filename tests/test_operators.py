"""Hand-computed cases of the generic operators: merge, type-2 history, checks, order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from statmart.functions.columns import rounded_ratio
from statmart.operators import checks as q
from statmart.operators.incremental import high_water_mark, newer_than, scd2_apply, scd2_step, scd2_versions, upsert, valid_at
from statmart.operators.ordering import numbered
from statmart.plans import models as m
from tests.fixtures import T1, T2, T3, base_case

KEYS = ["player_id", "team_id", "coach_id"]


def test_incremental_merge_is_strict_null_safe_and_idempotent(spark):
    t = base_case(spark)
    target = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1)
    template = target.limit(1).collect()[0].asDict()

    def row(p, team, coach, pts, at):
        return {**template, "player_id": p, "team_id": team, "coach_id": coach,
                "points": Decimal(pts), "loaded_at": at}

    batch = spark.createDataFrame([
        row(1, 10, 100, 30, T2), row(6, 10, 100, 8, T2), row(2, 10, 100, 99, T1),
        row(4, 20, 200, 99, None), row(5, 30, None, 7, T2), row(3, 20, 201, 1, T2),
    ], target.schema)
    mark = high_water_mark(target).scalar()
    merged = upsert(target, newer_than(batch, mark), KEYS)
    got = {(r.player_id, r.team_id, r.coach_id): r.points for r in merged.collect()}
    assert len(got) == 7
    assert got[(1, 10, 100)] == Decimal("30.000")
    assert got[(2, 10, 100)] == Decimal("4.000")
    assert got[(4, 20, 200)] == Decimal("2.000")
    assert got[(5, 30, None)] == Decimal("7.000")
    assert got[(3, 20, 200)] == Decimal("0.000") and got[(3, 20, 201)] == Decimal("1.000")
    again = upsert(merged, newer_than(batch, high_water_mark(merged).scalar()), KEYS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_upsert_follows_the_batch_schema(spark):
    t = base_case(spark)
    target = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1)
    batch = target.where("player_id = 1").drop("plus_minus").withColumn("games", F.lit(1).cast("long"))
    merged = upsert(target, batch, KEYS)
    assert merged.columns == batch.columns
    games = {r.player_id: r.games for r in merged.collect()}
    assert games[1] == 1 and games[2] is None


def _weeks(spark):
    rows = [(1, 1, Decimal(12), T1), (2, 1, Decimal(4), T1), (1, 2, Decimal(30), T2), (6, 2, Decimal(8), T2),
            (1, 3, Decimal(30), T3), (6, 3, None, T3)]
    return spark.createDataFrame(rows, "player_id long, batch_id long, points decimal(12,3), loaded_at timestamp_ntz")


EXPECTED_VERSIONS = {
    (1, Decimal("12.000"), T1, T2), (1, Decimal("30.000"), T2, None), (2, Decimal("4.000"), T1, None),
    (6, Decimal("8.000"), T2, T3), (6, None, T3, None),
}


def test_type2_history_in_one_pass(spark):
    v = scd2_versions(_weeks(spark), ["player_id"], "batch_id", "loaded_at", ["points"])
    assert {(r.player_id, r.points, r.valid_from, r.valid_to) for r in v.collect()} == EXPECTED_VERSIONS
    assert scd2_versions(_weeks(spark), ["player_id"], "batch_id", "loaded_at", []).count() == 6


def test_type2_history_week_by_week_matches_one_pass(spark):
    weeks = _weeks(spark)
    cols = ["player_id", "points", "loaded_at"]
    open_v = weeks.limit(0).select(*cols, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                                   F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    closed_all = []
    for b in (1, 2, 3):
        closed, open_v = scd2_apply(open_v, weeks.where(F.col("batch_id") == b).select(*cols),
                                    ["player_id"], "loaded_at", ["points"])
        closed_all += closed.collect()
        open_v = spark.createDataFrame(open_v.collect(), open_v.schema)
    got = {(r.player_id, r.points, r.valid_from, r.valid_to) for r in closed_all + open_v.collect()}
    assert got == EXPECTED_VERSIONS


def test_late_and_unstamped_rows_do_not_open_versions(spark):
    rows = [(1, 1, Decimal(1), T2), (1, 2, Decimal(2), T1), (1, 3, Decimal(3), None), (1, 4, Decimal(1), T3),
            (1, 5, Decimal(4), T3)]
    df = spark.createDataFrame(rows, "player_id long, batch_id long, points decimal(12,3), loaded_at timestamp_ntz")
    v = scd2_versions(df, ["player_id"], "batch_id", "loaded_at", ["points"]).collect()
    # Week 2 is stamped before the open version, week 3 is unstamped and week 4 repeats
    # the open values; only week 5 (newer and different) opens a second version.
    assert sorted((r.points, r.valid_from, r.valid_to) for r in v) == [
        (Decimal("1.000"), T2, T3), (Decimal("4.000"), T3, None)]
    at = valid_at(scd2_versions(df, ["player_id"], "batch_id", "loaded_at", ["points"]), T3)
    assert at.count() == 1


def test_checks_on_hand_made_rows(spark):
    df = spark.createDataFrame(
        [(1, 10, 0, 1), (1, 10, -1, -1), (2, 99, None, 2), (None, None, 3, -2), (None, 10, 4, 0)],
        "id long, parent_id long, points int, rebounds int")
    parents = spark.createDataFrame([(10,), (20,)], "parent_id long")
    assert q.not_null(df, "id").count() == 2
    assert [tuple(r) for r in q.unique(df, "id").collect()] == [(1, 2)]
    assert [r.parent_id for r in q.relationships(df, "parent_id", parents).collect()] == [99]
    assert q.between(df, "points", minimum=0).count() == 1
    assert q.not_negative(df, ["points", "rebounds"]).collect()[0][0] == 2


def test_freshness_boundaries(spark):
    stamped = spark.createDataFrame([(T1,), (None,)], "loaded_at timestamp_ntz")
    day = dt.timedelta(days=1)
    second = dt.timedelta(seconds=1)

    def status(df, at):
        return q.freshness(df, "loaded_at", at).collect()[0]["status"]

    assert status(stamped, T1 + 3 * day) == "pass"
    assert status(stamped, T1 + 3 * day + second) == "warn"
    assert status(stamped, T1 + 7 * day) == "warn"
    assert status(stamped, T1 + 7 * day + second) == "error"
    assert status(stamped.where("loaded_at is null"), T1) == "error"
    assert status(stamped.limit(0), T1) == "error"


def test_rounding_is_exact_and_half_away_from_zero(spark):
    rows = [(Decimal("0.125"), 1), (Decimal("-0.125"), 1), (Decimal("1.005"), 1), (Decimal("2"), 3), (None, 0)]
    df = spark.createDataFrame(rows, "s decimal(20,3), n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("s"), F.col("n"), 3, 2)).collect()]
    assert got == [0.13, -0.13, 1.01, 0.67, None]


def test_numbered_positions_are_consecutive(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v"))
    rows = numbered(df, [F.col("v").desc()], "position").collect()
    assert sorted((r.position, r.v) for r in rows) == [(i + 1, 499 - i) for i in range(500)]


def test_a_type2_step_deals_rows_out_once(spark):
    """Open versions and the batch share one shuffle; only the first row of a repeated key counts."""
    def rows(*values):
        return spark.createDataFrame(values, "player_id long, points int, loaded_at timestamp_ntz, line_no long")

    old = spark.createDataFrame([(1, 5, T1, T1, None), (None, 7, T1, T1, None), (3, 1, T1, T1, None)],
                                "player_id long, points int, loaded_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")
    batch = rows((1, 6, T2, 1), (1, 9, T3, 2), (None, 7, T2, 3), (4, 2, None, 4), (4, 3, T2, 5), (5, 4, T2, 7), (5, 8, T2, 6))
    after = scd2_step(old, batch, ["player_id"], "loaded_at", ["points"], ["line_no"])
    assert {(r.player_id, r.points, r.valid_from, r.valid_to, r.state) for r in after.collect()} == {
        (1, 5, T1, T2, "closed"), (1, 6, T2, None, "open"), (None, 7, T1, None, "open"), (3, 1, T1, None, "open"),
        (5, 8, T2, None, "open")}
    assert after._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
