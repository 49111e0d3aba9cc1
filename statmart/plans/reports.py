"""Model reports over a warehouse folder of raw tables, one function per report.

Each function takes the session and the folder holding the raw tables
(``<root>/<table>.parquet``) plus the report's parameters, and returns a lazy
DataFrame. Weeks default to the last loaded week and query times to its run time.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart.operators.ordering import numbered
from statmart.plans import models as m
from statmart.plans.calendar import DEFAULT_AS_OF, LAST_LOADED_WEEK
from statmart.sources.tables import RawTables, read_table

WEEK = LAST_LOADED_WEEK


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables.read(spark, root)


def _enriched(t: RawTables, batch: int) -> DataFrame:
    return m.enriched_week(t.fact, t.players, t.teams, t.coaches, batch)


# ------------------------------------------------------------------ dimensions, staging

def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """raw_players, the first row (lowest line_no) per player_id kept whole."""
    return m.first_players(read_table(spark, root, "raw_players"))


def head_coach_filter(spark: SparkSession, root: str) -> DataFrame:
    """Staff rows whose coach type is exactly 'Head Coach'."""
    return m.head_coach_rows(read_table(spark, root, "raw_coaches"))


def dim_coaches(spark: SparkSession, root: str) -> DataFrame:
    """Head-coach dimension: one row per (coach_id, team_id)."""
    return m.dim_coaches(read_table(spark, root, "raw_coaches"))


def stg_player_stats(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return m.stg_player_stats(read_table(spark, root, "raw_player_stats"), batch)


def stg_players(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return m.stg_players(read_table(spark, root, "raw_players"), as_of)


def stg_teams(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return m.stg_teams(read_table(spark, root, "raw_teams"), as_of)


def stg_coaches(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return m.stg_coaches(read_table(spark, root, "raw_coaches"), as_of)


def nickname_flag(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return m.nickname_flag(read_table(spark, root, "raw_players"), as_of)


# ------------------------------------------------------------------ joins and metrics

def _week(spark: SparkSession, root: str, batch: int) -> DataFrame:
    return m.week_fact(read_table(spark, root, "raw_player_stats"), batch)


def join_players(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    fact = _week(spark, root, batch).select("player_id", "team_id")
    return m.join_players(fact, read_table(spark, root, "raw_players")).select(
        "player_id", "team_id", "player_name")


def join_teams(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    fact = _week(spark, root, batch).select("player_id", "team_id")
    return m.join_teams(fact, read_table(spark, root, "raw_teams")).select(
        "player_id", "team_id", "team_abbreviation")


def join_coaches(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    fact = _week(spark, root, batch).select("player_id", "team_id")
    return m.join_coaches(fact, read_table(spark, root, "raw_coaches")).select(
        "player_id", "team_id", "coach_id", "coach_name")


def per_minute_rates(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return m.per_minute_rates(_week(spark, root, batch))


def impact_score(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return m.raw_impact_score(_week(spark, root, batch))


def player_stats_enriched(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return _enriched(_raw(spark, root), batch)


def stats_per_min(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return m.stats_per_min(_enriched(_raw(spark, root), batch))


def join_team_lookup(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    t = _raw(spark, root)
    return m.with_team_name(_enriched(t, batch), t.seed).select(
        "player_id", "team_id", "coach_id", "team_abbreviation", "team_name")


def join_metric(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    e = _enriched(_raw(spark, root), batch)
    return m.join_metric(e, m.stats_per_min(e)).select(
        "player_id", "team_id", "coach_id", "score_team_id", "player_impact_score")


def player_team(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    t = _raw(spark, root)
    return m.player_team(_enriched(t, batch), t.seed)


# ------------------------------------------------------------------ team summary family

def team_summary(spark: SparkSession, root: str, batch: int = WEEK,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The team summary mart of week ``batch`` (the flagship report)."""
    t = _raw(spark, root)
    return m.team_summary(_enriched(t, batch), t.seed, as_of)


def team_summary_row_grain(spark: SparkSession, root: str, batch: int = WEEK,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The team summary with each enriched row's own score (no multiplied rows)."""
    t = _raw(spark, root)
    return m.team_summary(_enriched(t, batch), t.seed, as_of, grain="row")


def team_summary_history(spark: SparkSession, root: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The team summary of every loaded week at once, keyed by batch_id."""
    t = _raw(spark, root)
    e = m.enrich(m.weekly_facts(m.by_player(t.fact)), t.players, t.teams, t.coaches, keep=["batch_id"])
    return m.team_summary(e, t.seed, as_of, keep=["batch_id"], ordered=False)


def team_week_over_week(spark: SparkSession, root: str,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each weekly team summary line beside its change from the same group's previous
    loaded week: players, win percentage, impact and points.

    The window runs per (team name, coach name) over its weeks, so a group's rows are
    bounded by the number of weeks. Changes are NULL in a group's first week or when
    either side is NULL; NULL names are group values.
    """
    from pyspark.sql import Window

    history = team_summary_history(spark, root, as_of)
    keys = [F.col("team_name"), F.col("coach_name")]
    w = Window.partitionBy(*keys).orderBy("batch_id")
    measures = {
        "total_players": "players_change",
        "win_pct": "win_pct_change",
        "avg_player_impact": "impact_change",
        "avg_total_points": "points_change",
    }
    changes = [(F.col(c) - F.lag(c).over(w)).alias(out) for c, out in measures.items()]
    return history.select(
        "batch_id", "team_name", "coach_name", *measures.keys(),
        F.lag("batch_id").over(w).alias("previous_batch_id"), *changes,
    ).withColumn("win_pct_change", F.round("win_pct_change", 2)) \
     .withColumn("impact_change", F.round("impact_change", 2))


def team_trend_alerts(spark: SparkSession, root: str, win_pct_limit: float = 20,
                      impact_limit: float = 0.2) -> DataFrame:
    """Teams whose win percentage or impact moved by more than a limit since the last week.

    Each weekly summary line is compared with the same team and coach names (NULL equal to
    NULL) in the previous loaded week; lines without a counterpart there raise no alert.
    Changes are exact to two decimals, and one that equals its limit is not an alert.
    """
    from pyspark.sql import Window

    weeks = read_table(spark, root, "raw_player_stats").where("batch_id is not null").select("batch_id").distinct()
    before = weeks.select("batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")).alias("last_week"))
    own = Window.partitionBy("team_name", "coach_name").orderBy("batch_id")
    names = {"win_pct": ("previous_win_pct", "win_pct_change"), "avg_player_impact": ("previous_impact", "impact_change")}
    lines = team_summary_history(spark, root).select(
        "batch_id", "team_name", "coach_name", F.lag("batch_id").over(own).alias("seen"),
        *names, *[F.lag(c).over(own).alias(previous) for c, (previous, _) in names.items()])
    cents = T.DecimalType(20, 2)
    compared = lines.join(before, "batch_id").where("seen = last_week").select("*", *[
        (F.col(c).cast(cents) - F.col(previous).cast(cents)).alias(change) for c, (previous, change) in names.items()])
    moved = [F.abs(change) > F.lit(Decimal(str(limit))) for change, limit in (
        ("win_pct_change", win_pct_limit), ("impact_change", impact_limit))]
    return compared.where(F.coalesce(moved[0], F.lit(False)) | F.coalesce(moved[1], F.lit(False))).select(
        "batch_id", "team_name", "coach_name", "win_pct", "previous_win_pct", F.col("win_pct_change").cast("double"),
        "avg_player_impact", "previous_impact", F.col("impact_change").cast("double"))


def _summary_unordered(spark: SparkSession, root: str, batch: int) -> DataFrame:
    t = _raw(spark, root)
    return m.team_summary(_enriched(t, batch), t.seed, DEFAULT_AS_OF, ordered=False)


def team_player_count(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return _summary_unordered(spark, root, batch).select("team_name", "coach_name", "total_players")


def team_averages(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return _summary_unordered(spark, root, batch).select(
        "team_name", "coach_name", "win_pct", "avg_player_impact")


def team_totals(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    return _summary_unordered(spark, root, batch).select(
        "team_name", "coach_name", *m.TOTALS.keys())


def team_ranking(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    """Every summary row with its 1-based position by impact (NULL first), then names."""
    s = _summary_unordered(spark, root, batch).select("team_name", "coach_name", "avg_player_impact")
    return numbered(s, m.summary_order(), "position").select(
        "team_name", "coach_name", "avg_player_impact", "position")


def team_player_count_approx(spark: SparkSession, root: str, batch: int = WEEK,
                             log_entries: int = 14) -> DataFrame:
    """Approximate distinct players per team and coach name, from theta sketches.

    A sketch keeps up to 2 ** log_entries hashes, so smaller counts are exact and larger ones
    within about 1%. Repeated rows never change a sketch.
    """
    t = _raw(spark, root)
    rows = m.with_team_name(_enriched(t, batch), t.seed)
    return rows.groupBy(*m.SUMMARY_KEYS).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("player_id", log_entries)).cast("long").alias("total_players"))


#: What players are ranked by.
LEADER_MEASURES = ["points", "rebounds", "assists", "steals", "blocks", "player_impact_score"]


def player_leaders(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` players of every loaded week in each measure, ties included.

    A player on two teams is ranked with each; NULL values are not ranked. Every task cuts its
    rows to the leaders of each week and measure before the shuffle, so only these are joined
    with names.
    """
    t = _raw(spark, root)
    week = m.stage_fact(m.weekly_facts(t.fact.where("player_id is not null")), ["batch_id"])
    values = [F.struct(F.lit(c).alias("measure"), v.cast("double").alias("value")) for c, v in zip(
        LEADER_MEASURES, [*map(F.col, LEADER_MEASURES[:-1]), m.score_column()], strict=True)]
    ranked = week.select("batch_id", "player_id", "team_id", F.inline(F.array(*values))).where("value is not null")
    place = F.rank().over(Window.partitionBy("batch_id", "measure").orderBy(F.desc("value")))
    leaders = ranked.withColumn("position", place).where(F.col("position") <= top)
    named = m.join_teams(m.join_players(leaders, t.players), t.teams)
    return named.select("batch_id", "measure", "position", "player_id", "player_name", "team_id", "team_abbreviation", "value")
