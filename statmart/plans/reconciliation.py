"""Where rows and points are lost or multiplied between the raw fact and the team summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.plans import models
from statmart.sources.tables import read_table

KEYS = ("batch_id", "team_id")


def _stage(rows: DataFrame, name: str, points: str, times: Column | None = None) -> DataFrame:
    """Rows and points per week and team; each row stands for ``times`` rows."""
    count, total = F.count("*"), F.sum(points)
    if times is not None:
        count, total = F.sum(times), F.sum(F.col(points) * times)
    return rows.groupBy(*KEYS).agg(
        count.cast("long").alias(f"{name}_rows"), total.cast("decimal(38,3)").alias(f"{name}_points"))


def reconciled(fact: DataFrame, players: DataFrame, teams: DataFrame, coaches: DataFrame, seed: DataFrame) -> DataFrame:
    """Rows and points of every week and team (NULL is one) in four stages.

    ``raw`` holds every landed row, ``fact`` the first per player and team, ``enriched`` one for each
    head coach, and ``summary`` what the team summary adds up. That pairs each row with all scores of
    its player; the pairs are counted by weight, never built.
    """
    weekly = models.weekly_facts(fact)
    enriched = models.enrich(weekly, players, teams, coaches, keep=["batch_id"])
    stages = [
        _stage(fact, "raw", "pts"),
        _stage(weekly, "fact", "pts"),
        _stage(enriched, "enriched", "points"),
        _stage(models.weighted_rows(enriched, seed, "player", ["batch_id"]), "summary", "points", F.col("k")),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stages)
    names = [f"{s}_{what}" for what in ("rows", "points") for s in ("raw", "fact", "enriched", "summary")]
    return together.groupBy(*KEYS).agg(*[F.max(n).alias(n) for n in names])


def summary_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The four stages of every loaded week."""
    tables = ("raw_player_stats", "raw_players", "raw_teams", "raw_coaches", "team_names")
    return reconciled(*[read_table(spark, root, t) for t in tables])
