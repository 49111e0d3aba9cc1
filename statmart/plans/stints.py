"""Roster timeline: the spells that each player spent with each team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.sources.tables import read_table


def stints(fact: DataFrame, gap: int = 1) -> DataFrame:
    """One row per spell of a player with a team, over all loaded weeks of a raw fact.

    A spell goes on while the player is missing for at most ``gap`` loaded weeks in a row.
    ``weeks`` counts the weeks in which the team lists the player, ``shared_weeks`` those in which
    another team does too. Repeated and corrected rows change nothing; rows without a player or
    a team only show that their week was loaded.

    Rows are dealt once by player, which serves every later step; a player has at most one for
    each team and week.
    """
    # One row per loaded week, so numbering them in one task is cheap.
    weeks = fact.select("batch_id").distinct().withColumn("week", F.row_number().over(Window.orderBy("batch_id")))
    listed = fact.where("player_id is not null and team_id is not null").select("batch_id", "player_id", "team_id")
    listed = listed.distinct().join(weeks, "batch_id").repartition("player_id")
    spell = Window.partitionBy("player_id", "team_id").orderBy("week")
    shared = F.count("*").over(Window.partitionBy("player_id", "week")) > 1
    missed = F.col("week") - F.lag("week").over(spell) - 1
    marked = listed.withColumn("shared", shared).withColumn("starts", F.coalesce(missed > gap, F.lit(True)))
    numbered = marked.withColumn("stint", F.count_if("starts").over(spell))
    return numbered.groupBy("player_id", "team_id", "stint").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch"),
        F.count("*").alias("weeks"), F.count_if("shared").alias("shared_weeks")).drop("stint")


def player_team_stints(spark: SparkSession, root: str, gap: int = 1) -> DataFrame:
    """Spells of every player and team in the raw fact."""
    return stints(read_table(spark, root, "raw_player_stats"), gap)
