"""How many different players a team has listed over any weeks, from small stored summaries.

A summary is a theta sketch of a team's players in one week. Sketches of any weeks and teams
can be merged, so a season's count never reads the fact again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.session import scratch_dir
from statmart.sources.tables import read_table

#: A sketch keeps up to 2^14 hashes: smaller counts are exact, larger ones within about 2%.
LOG_ENTRIES = 14


def player_summaries(fact: DataFrame) -> DataFrame:
    """(batch_id, team_id, players): one sketch per week and team, NULL being a team of its own.

    Repeated and corrected rows of a player leave a sketch as it is.
    """
    return fact.groupBy("batch_id", "team_id").agg(F.theta_sketch_agg("player_id", LOG_ENTRIES).alias("players"))


def players_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """(team_id, players) over a range of weeks, and a row with a NULL team_id for all teams."""
    weeks = summaries.where(F.col("batch_id").between(first, last))
    merged = F.theta_sketch_estimate(F.theta_union_agg("players", LOG_ENTRIES)).alias("players")
    teams = weeks.where("team_id is not null").groupBy("team_id").agg(merged)
    return teams.union(weeks.agg(F.lit(None).cast("long"), merged))


def players_to_date(summaries: DataFrame) -> DataFrame:
    """(batch_id, team_id, players_to_date) from the first week up to each week, and a row with a
    NULL team_id for all teams of the week."""
    merged = F.theta_union_agg("players", LOG_ENTRIES)
    everyone = summaries.groupBy("batch_id").agg(merged.alias("players")).withColumn("team_id", F.lit(None).cast("long"))
    each = summaries.where("team_id is not null").unionByName(everyone)
    so_far = Window.partitionBy("team_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return each.select("batch_id", "team_id", F.theta_sketch_estimate(merged.over(so_far)).cast("long").alias("players_to_date"))


def season_player_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Players listed to date per week and team, from summaries stored under ``out``."""
    path = f"{out or scratch_dir(spark, 'season_player_count')}/player_summaries"
    player_summaries(read_table(spark, root, "raw_player_stats")).write.mode("errorifexists").parquet(path)
    return players_to_date(spark.read.parquet(path))
