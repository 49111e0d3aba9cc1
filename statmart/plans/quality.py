"""Data-quality reports: the single checks and the full suite of declared checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.columns import moment
from statmart.operators import checks as q
from statmart.operators.dedup import keep_first
from statmart.plans import models as m
from statmart.plans.calendar import DEFAULT_AS_OF, LAST_LOADED_WEEK
from statmart.session import scratch_dir
from statmart.sources.store import VersionedTable
from statmart.sources.tables import RawTables, read_table

WEEK = LAST_LOADED_WEEK
NON_NEGATIVE = ["points", "rebounds", "assists", "steals", "blocks", "turnovers"]


def _week_rows(spark: SparkSession, root: str, batch: int) -> DataFrame:
    return read_table(spark, root, "raw_player_stats").where(F.col("batch_id") == batch)


def check_not_null(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    """Fact rows of week B with a NULL player_id."""
    return q.not_null(_week_rows(spark, root, batch), "player_id").select("source_file", "line_no", "team_id")


def check_unique(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    """player_id values seen in two or more staged rows of week B, with counts."""
    return q.unique(m.stage_fact(_week_rows(spark, root, batch)), "player_id", "n")


def check_relationships(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    """Fact rows of week B whose team_id has no raw_teams row."""
    child = _week_rows(spark, root, batch)
    return q.relationships(child, "team_id", read_table(spark, root, "raw_teams")).select(
        "source_file", "line_no", "team_id")


def check_between(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    """Staged fact rows of week B with points below 0."""
    staged = m.stage_fact(_week_rows(spark, root, batch), ["source_file", "line_no"])
    return q.between(staged, "points", minimum=0).select("source_file", "line_no", "points")


def check_not_negative(spark: SparkSession, root: str, batch: int = WEEK) -> DataFrame:
    """One row: staged fact rows of week B with any measure below 0."""
    return q.not_negative(m.stage_fact(_week_rows(spark, root, batch)), NON_NEGATIVE)


def check_freshness(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest load of the raw fact and its status: pass, warn after 3 days, error after 7."""
    return q.freshness(read_table(spark, root, "raw_player_stats"), "loaded_at", as_of)


def late_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per week, team and landing file: rows, unstamped rows and rows stamped at or
    after the start of the following week (landed late), to trace where late loads
    come from. Only groups with a late or unstamped row are listed."""
    from statmart.plans.calendar import FIRST_RUN

    fact = read_table(spark, root, "raw_player_stats")
    next_week = F.timestamp_add("DAY", F.col("batch_id") * 7, moment(FIRST_RUN))
    report = fact.groupBy("batch_id", "team_id", "source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at").isNull()).alias("unstamped"),
        F.count_if(F.col("loaded_at") >= next_week).alias("late"),
    )
    return report.where((F.col("late") > 0) | (F.col("unstamped") > 0))


def suite(raw_fact: DataFrame, players: DataFrame, teams: DataFrame, coaches: DataFrame,
          seed: DataFrame, as_of: dt.datetime, batch: int | None = None) -> DataFrame:
    """Every declared check of one week's tables, as one report.

    ``raw_fact`` holds the week's raw fact rows (repeats kept); ``coaches`` is the raw
    staff table. Row checks of each table share one scan.
    """
    fact_week = keep_first(raw_fact, ["player_id", "team_id"], ["line_no", "source_file"])
    stg_fact = m.stage_fact(raw_fact)
    stg_players = m.stg_players(players, as_of)
    stg_teams = m.stg_teams(teams, as_of)
    stg_coaches = m.stg_coaches(coaches, as_of)
    raw_coaches = m.dim_coaches(coaches)
    enriched = m.enrich(fact_week, players, teams, coaches)
    summary = m.team_summary(enriched, seed, as_of, ordered=False)

    def nn(c: str) -> q.RowCheck:
        return q.RowCheck(c, "not_null", F.col(c).isNull())

    tables = [
        q.TableChecks("raw_fact", raw_fact, [nn("player_id"), nn("team_id")],
                      relationships=[("player_id", players, "player_id"), ("team_id", teams, "team_id")]),
        q.TableChecks("raw_players", players, [nn("player_id")], unique=["player_id"]),
        q.TableChecks("raw_teams", teams, [nn("team_id")], unique=["team_id"]),
        q.TableChecks("raw_coaches", raw_coaches, [nn("coach_id")], unique=["coach_id"],
                      relationships=[("team_id", teams, "team_id")]),
        q.TableChecks("seed", seed, [nn("team_abbreviation")], unique=["team_abbreviation"]),
        q.TableChecks("stg_fact", stg_fact, [
            nn("player_id"), nn("team_id"),
            q.RowCheck("points", "at_least_0", q.outside("points", minimum=0)),
            q.RowCheck("rebounds", "at_least_0", q.outside("rebounds", minimum=0)),
            q.RowCheck("*", "not_negative", q.any_negative(NON_NEGATIVE)),
        ], unique=["player_id"]),
        q.TableChecks("stg_players", stg_players, [nn("player_id")], unique=["player_id"]),
        q.TableChecks("stg_teams", stg_teams, [nn("team_id")], unique=["team_id"]),
        q.TableChecks("stg_coaches", stg_coaches, [nn("coach_id")], unique=["coach_id"]),
        q.TableChecks("enriched", enriched, [nn("player_id"), nn("team_id")]),
        q.TableChecks("team_summary", summary, [
            q.RowCheck("avg_total_points", "at_least_0", q.outside("avg_total_points", minimum=0))]),
    ]
    fresh = q.freshness(raw_fact, "loaded_at", as_of).select(
        F.lit("raw_fact").alias("table_name"), F.lit("loaded_at").alias("column_name"),
        F.lit("freshness").alias("check_name"),
        F.when(F.col("status") == "pass", 0).otherwise(1).cast("long").alias("failures"),
        "status")
    return q.check_report(tables, extra=[fresh])


def check_suite_report(spark: SparkSession, root: str, batch: int = WEEK,
                       as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    t = RawTables.read(spark, root)
    raw_fact = t.fact.where(F.col("batch_id") == batch)
    return suite(raw_fact, t.players, t.teams, t.coaches, t.seed, as_of, batch)


def check_suite(spark: SparkSession, root: str, out: str | None = None, batch: int = WEEK,
                as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the suite on week B and store the report as a table; returns it read back."""
    out = out or scratch_dir(spark, "check_suite")
    table = VersionedTable(spark, f"{out}/check_report")
    table.write(check_suite_report(spark, root, batch, as_of), meta={"batch": batch, "as_of": as_of})
    return table.read()
