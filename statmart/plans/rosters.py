"""The statistics feed checked against the team rosters of the same batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart import schemas
from statmart.session import scratch_dir
from statmart.sources import payloads
from statmart.sources.tables import read_table

ROSTER_SET = "TeamRoster"


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def player_presence(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """(batch_id, team_id, player_id, fed, listed, accepted): where each player of a team stands.

    Both inputs are ``payload_rows``. A team without players has one row with a NULL player_id;
    ``accepted`` tells whether the row comes from a roster that was accepted.
    """
    keys = ["batch_id", "team_id", "player_id"]
    fed = feed.where(" and ".join(f"{k} is not null" for k in keys)).select(
        *keys, F.lit(True).alias("fed"), F.lit(False).alias("listed"), F.lit(False).alias("accepted"))
    listed = roster.select(*keys, F.lit(False), F.col("player_id").isNotNull(), F.col("reason").isNull())
    return fed.union(listed).groupBy(*keys).agg(*[F.bool_or(c).alias(c) for c in ("fed", "listed", "accepted")])


def completeness(presence: DataFrame) -> DataFrame:
    """Players fed, listed, missing from the feed and missing from the roster, for each team.

    Counts that need a roster are NULL where none was accepted.
    """
    counts = presence.groupBy("batch_id", "team_id").agg(
        F.bool_or("accepted").alias("accepted"),
        F.count_if("listed").alias("roster_players"), F.count_if("fed").alias("feed_players"),
        F.count_if(F.col("listed") & ~F.col("fed")).alias("missing"),
        F.count_if(F.col("fed") & ~F.col("listed")).alias("unlisted"))
    return counts.select("batch_id", "team_id", *[
        (F.col(c) if c == "feed_players" else F.when(F.col("accepted"), F.col(c))).alias(c)
        for c in ("roster_players", "feed_players", "missing", "unlisted")])


def feed_completeness(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per batch and team: players on the roster and in the feed, and how many each side lacks.

    Lost players and teams mostly come from responses that were rejected. ``out`` lists both: the
    missing players under ``missing_players`` and the rejected payloads of either table, with
    their reason, under ``rejected_payloads``. Each payload is parsed once.
    """
    out = out or scratch_dir(spark, "feed_completeness")
    stats = payloads.parse_envelopes(read_table(spark, root, "stat_payloads"))
    feed = _stored(payloads.payload_rows(
        stats, {"team_id": schemas.ID, "player_id": schemas.ID}, ["payload_id", "batch_id"]), f"{out}/feed_rows")
    rosters = payloads.parse_envelopes(read_table(spark, root, "roster_payloads"))
    roster = _stored(payloads.payload_rows(
        rosters, {"player_id": schemas.ID}, ["payload_id", "batch_id", "team_id"], ROSTER_SET), f"{out}/roster_rows")
    rejected = [rows.where("reason is not null").select(F.lit(source).alias("source"), "payload_id", "batch_id", "reason")
                for source, rows in (("stats", feed), ("roster", roster))]
    rejected[0].union(rejected[1]).write.mode("errorifexists").parquet(f"{out}/rejected_payloads")
    presence = _stored(player_presence(feed, roster), f"{out}/players")
    presence.where("listed and not fed").select("batch_id", "team_id", "player_id") \
        .write.mode("errorifexists").parquet(f"{out}/missing_players")
    return completeness(presence)
