"""Loading a week again after later weeks have run.

Corrected rows of an earlier week change which versions its players have from that week on.
Only these players' versions are worked out again: the rows that opened their versions before
the week stand for all earlier weeks, followed by the corrected rows and all later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart import schemas
from statmart.functions.columns import null_safe_equal
from statmart.operators.dedup import keep_last
from statmart.plans import history, models as m
from statmart.plans.calendar import LAST_LOADED_WEEK, run_time
from statmart.session import scratch_dir
from statmart.sources.store import VersionedTable
from statmart.sources.tables import RawTables
from statmart.sources.weeks import WeeklyTable


def corrected_week(fact: DataFrame, batch: int) -> DataFrame:
    """Rows of one week, the last one landed for each player and team."""
    return keep_last(fact.where(F.col("batch_id") == batch), history.FACT_KEYS, ["line_no", "source_file"])


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Keys with a row that only one of two tables holds (NULLs and NaNs are equal)."""
    both = before.withColumn("__side", F.lit(1)).unionByName(after.withColumn("__side", F.lit(-1)))
    return both.groupBy(*before.columns).agg(F.sum("__side").alias("__side")).where("__side <> 0").select(*keys).distinct()


def repair_history(spark: SparkSession, facts: WeeklyTable, rows: DataFrame, batch: int, work: str) -> bool:
    """Bring the history under ``work`` in line with ``rows``, the corrected rows of one week.

    ``facts`` still holds the week as it was. Versions of players and teams whose row is
    unchanged stay as they are. Returns whether anything changed.
    """
    week = m.week_fact(facts.read(batch, batch), batch)
    path = scratch_dir(spark, "reloaded-keys")
    changed_keys(week.select(*schemas.FACT_COLUMNS), rows.select(*schemas.FACT_COLUMNS), history.FACT_KEYS) \
        .write.parquet(path)
    changed = spark.read.parquet(path)
    if changed.isEmpty():
        return False

    def of_changed(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(changed, null_safe_equal(df, changed, history.FACT_KEYS), how)

    stored = history.stored_versions(spark, work)
    later = m.weekly_facts(of_changed(facts.read(batch + 1)))
    past = of_changed(stored.where(F.col("batch_id") < batch))
    replayed = [df.select(*history.WEEK_COLUMNS) for df in (past, of_changed(rows), later)]
    repaired = history.versions_of(replayed[0].union(replayed[1]).union(replayed[2]))
    newest = VersionedTable(spark, f"{work}/weeks").current()["meta"]["week"]
    history.store_whole_history(spark, of_changed(stored, "left_anti").union(repaired), work, newest)
    return True


def load_week_again(spark: SparkSession, facts: WeeklyTable, week: RawTables, batch: int, work: str,
                    as_of=None) -> None:
    """Replace one week's stored fact rows, repair the history, and rebuild the week's summary.

    ``week`` holds the week's new rows, one per player and team. The history is repaired before
    the rows are replaced: a run that stops in between finds the same changes again.
    """
    repair_history(spark, facts, week.fact, batch, f"{work}/history")
    facts.replace(week.fact, batch)
    reloaded = facts.read(batch, batch)
    enriched = m.enriched_week(reloaded, week.players, week.teams, week.coaches, batch)
    VersionedTable(spark, f"{work}/summaries/batch={batch:04d}").write(
        m.team_summary(enriched, week.seed, as_of or run_time(batch), ordered=False), meta={"batch": batch})


def reload_week(spark: SparkSession, root: str, work: str | None = None, batch: int = 27,
                through: int = LAST_LOADED_WEEK) -> DataFrame:
    """Load week B again with its corrected rows after weeks 1..``through`` have run.

    Where a player and team were sent more than once in that week, the last row now counts.
    A warehouse folder that holds no weeks yet gets them, and their history, first. Returns the
    repaired history.
    """
    work = work or scratch_dir(spark, "reload_week")
    t = RawTables.read(spark, root)
    facts = WeeklyTable(spark, f"{work}/raw/raw_player_stats")
    if facts.loads.current() is None:
        facts.write(t.fact.where(F.col("batch_id") <= through), range(1, through + 1))
    if VersionedTable(spark, f"{work}/history/weeks").current() is None:
        history.store_whole_history(spark, history.versions_of(m.weekly_facts(facts.read(1))), f"{work}/history", through)
    t.fact = corrected_week(t.fact, batch)
    load_week_again(spark, facts, t, batch, work)
    return history.read_history(spark, f"{work}/history")
