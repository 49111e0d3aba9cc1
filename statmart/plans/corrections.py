"""Which published figures would change if each week's corrected rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statmart.plans import models
from statmart.plans.calendar import DEFAULT_AS_OF
from statmart.sources.tables import read_table

LINE = ("batch_id", "team_name", "coach_name")
MEASURES = ("win_pct", "avg_player_impact", *models.TOTALS)


def changed_figures(fact: DataFrame, players: DataFrame, teams: DataFrame, coaches: DataFrame,
                    seed: DataFrame) -> DataFrame:
    """One row per team summary line and measure whose rounded value a correction changes.

    Published figures count the first landed row of each player and team in a week, corrected
    ones the last. Most rows are both, so a row is joined with names once and only then repeated
    for each summary it counts in; one more key tells the two apart.
    """
    same_key = Window.partitionBy("batch_id", "player_id", "team_id")
    landed = ["line_no", "source_file"]
    first = F.row_number().over(same_key.orderBy(*[F.asc_nulls_last(c) for c in landed])) == 1
    last = F.row_number().over(same_key.orderBy(*[F.desc_nulls_last(c) for c in landed])) == 1
    counts_in = F.array_compact(F.array(F.when(first, F.lit(False)), F.when(last, F.lit(True))))
    rows = models.by_player(fact).withColumn("counts_in", counts_in).where(F.size("counts_in") > 0)
    named = models.enrich(rows, players, teams, coaches, keep=["batch_id", "counts_in"])
    enriched = named.select("*", F.explode("counts_in").alias("corrected")).drop("counts_in")
    keep = ["batch_id", "corrected"]
    summary = models.team_summary(enriched, seed, DEFAULT_AS_OF, keep=keep, ordered=False)

    def figures(corrected: bool) -> list:
        chosen = F.col("corrected") == F.lit(corrected)
        return [F.max(F.when(chosen, F.col(m).cast("double"))).alias(f"{m}_{corrected}") for m in MEASURES]

    lines = summary.groupBy(*LINE).agg(*figures(False), *figures(True))
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_False").alias("published"),
                               F.col(f"{m}_True").alias("corrected")) for m in MEASURES])
    changed = F.filter(pairs, lambda p: ~p["published"].eqNullSafe(p["corrected"]))
    return lines.select(*LINE, F.inline(changed))


def correction_impact(spark: SparkSession, root: str) -> DataFrame:
    """Changed figures of every loaded week, to decide which weeks to load again."""
    tables = ("raw_player_stats", "raw_players", "raw_teams", "raw_coaches", "team_names")
    return changed_figures(*[read_table(spark, root, t) for t in tables])
