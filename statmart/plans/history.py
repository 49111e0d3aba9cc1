"""History jobs: the incremental enriched table and the type-2 fact history.

Both keep their state as versioned tables (see ``sources.store`` and ``sources.merged``): each
applied week commits a new version whose marker records the week and the high-water mark, so a job
stopped after any week resumes from the last committed one and a replay of an applied
week is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart import schemas
from statmart.functions.columns import moment
from statmart.operators.incremental import (
    high_water_mark,
    newer_than,
    scd2_step,
    scd2_versions,
    upsert,
    valid_at,
)
from statmart.plans import models as m
from statmart.plans.calendar import LAST_LOADED_WEEK
from statmart.session import scratch_dir
from statmart.sources.merged import MergedTable
from statmart.sources.store import VersionedTable
from statmart.sources.tables import RawTables, read_table

MERGE_KEYS = ["player_id", "team_id", "coach_id"]
FACT_KEYS = ["player_id", "team_id"]


# ------------------------------------------------------------------ high-water mark

def high_water_mark_report(spark: SparkSession, root: str, batch: int = LAST_LOADED_WEEK - 1) -> DataFrame:
    """One row: the greatest non-NULL loaded_at over batches up to B."""
    fact = read_table(spark, root, "raw_player_stats")
    return high_water_mark(fact.where(F.col("batch_id") <= batch), "loaded_at", "mark")


def incremental_filter(spark: SparkSession, root: str, batch: int = LAST_LOADED_WEEK) -> DataFrame:
    """Rows of batch B strictly newer than the latest load of batches before B."""
    fact = read_table(spark, root, "raw_player_stats")
    mark = high_water_mark(fact.where(F.col("batch_id") <= batch - 1)).scalar()
    return newer_than(fact.where(F.col("batch_id") == batch), mark)


# ------------------------------------------------------------------ merge

def merge_upsert(spark: SparkSession, root: str, batch: int = LAST_LOADED_WEEK,
                 target_batch: int = LAST_LOADED_WEEK - 1) -> DataFrame:
    """Enriched week B merged into enriched week B0 by (player, team, coach)."""
    t = RawTables.read(spark, root)
    target = m.enriched_week(t.fact, t.players, t.teams, t.coaches, target_batch)
    batch_rows = m.enriched_week(t.fact, t.players, t.teams, t.coaches, batch)
    return upsert(target, batch_rows, MERGE_KEYS)


def incremental_step(target: DataFrame | None, mark, batch_rows: DataFrame) -> DataFrame:
    """One incremental run: keep rows newer than ``mark`` (all when NULL), then merge."""
    newer = batch_rows.where(F.col("loaded_at") > moment(mark)) if mark is not None else batch_rows
    return newer if target is None else upsert(target, newer, MERGE_KEYS)


def _ts(value):
    import datetime as dt

    if value is None or isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(value)


def incremental_player_stats(spark: SparkSession, root: str, work: str | None = None,
                             batch: int = LAST_LOADED_WEEK, start_batch: int = LAST_LOADED_WEEK - 1) -> DataFrame:
    """Enriched table seeded with week B0, then one incremental run for week B.

    The run stores only the rows it takes; readers merge them with the rows before. Returns
    the table after the run.
    """
    work = work or scratch_dir(spark, "incremental_player_stats")
    t = RawTables.read(spark, root)
    table = MergedTable(spark, f"{work}/player_stats_enriched", MERGE_KEYS)
    if not table.parts():
        seed_rows = m.enriched_week(t.fact, t.players, t.teams, t.coaches, start_batch)
        mark = high_water_mark(seed_rows).collect()[0]["mark"]
        table.add(seed_rows, {"week": start_batch, "mark": mark})
    apply_weeks(table, t, [batch])
    return table.read().select(*m.ENRICHED_COLUMNS)


def apply_weeks(table: MergedTable, t: RawTables, batches: list[int]) -> None:
    """Apply ``batches`` in order to the stored enriched table, committing each week.

    Several weeks are joined with names together and laid out by week first, so that the
    dimensions are read and sent to the executors once and not for every week. Each week
    then reads its own folder and writes only the rows it takes. The mark after each week
    follows from the week's greatest stamp, taken for all weeks in one small aggregate up
    front. Weeks already committed are skipped.
    """
    done, mark = table.meta().get("week", 0), _ts(table.meta().get("mark"))
    todo = [b for b in sorted(batches) if b > done]
    if not todo:
        return
    weekly = m.weekly_facts(t.fact.where(F.col("batch_id").isin(todo)))
    week_max = {r["batch_id"]: r["wmax"] for r in
                weekly.groupBy("batch_id").agg(F.max("loaded_at").alias("wmax")).collect()}
    laid_out = None
    if len(todo) > 1:
        laid_out = scratch_dir(table.spark, "enriched-weeks")
        m.enrich(weekly, t.players, t.teams, t.coaches, keep=["batch_id"]).write.partitionBy("batch_id").parquet(laid_out)
    for batch in todo:
        if laid_out is None:
            rows = m.enriched_week(t.fact, t.players, t.teams, t.coaches, batch)
        elif batch in week_max:
            rows = table.spark.read.schema(m.ENRICHED_SCHEMA).parquet(f"{laid_out}/batch_id={batch}")
        else:  # no row of this week has landed
            rows = table.spark.createDataFrame([], m.ENRICHED_SCHEMA)
        newer = incremental_step(None, mark, rows)
        latest = week_max.get(batch)
        if latest is not None and (mark is None or latest > mark):
            mark = latest
        table.add(newer, {"week": batch, "mark": mark})


def with_week(table: MergedTable, t: RawTables, batch: int) -> DataFrame:
    """The stored enriched table as it would be after week ``batch``; nothing is stored."""
    rows = m.enriched_week(t.fact, t.players, t.teams, t.coaches, batch)
    return incremental_step(table.read(), _ts(table.meta().get("mark")), rows)


def merge_replay(spark: SparkSession, root: str, work: str | None = None,
                 through: int = LAST_LOADED_WEEK) -> DataFrame:
    """Replay weeks 1..B through the incremental merge from an empty target.

    Every week commits the rows it takes, with the mark in its marker; a restarted replay
    continues after the last committed week. The merged target is stored whole at the end.
    """
    work = work or scratch_dir(spark, "merge_replay")
    table = MergedTable(spark, f"{work}/merge_replay", MERGE_KEYS)
    apply_weeks(table, RawTables.read(spark, root), list(range(1, through + 1)))
    table.compact()
    return table.read().select(*m.ENRICHED_COLUMNS)


def merge_replay_closed_form(t: RawTables, through: int = LAST_LOADED_WEEK) -> DataFrame:
    """The replay's final target in one pass, for checking the weekly job.

    The mark before week b is the running maximum of the stamps of the weeks before
    (an accepted row only ever raises it), so each week's accepted rows are known up
    front; the target keeps, per key, the accepted row of the latest week.
    """
    from pyspark.sql import Window

    e = m.enrich(m.weekly_facts(t.fact, through), t.players, t.teams, t.coaches, keep=["batch_id"])
    week_max = e.groupBy("batch_id").agg(F.max("loaded_at").alias("wmax"))
    running = week_max.withColumn(
        "mark", F.max("wmax").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)))
    accepted = e.join(running.select("batch_id", "mark"), "batch_id").where(
        F.col("mark").isNull() | (F.col("loaded_at") > F.col("mark")))
    from statmart.operators.dedup import keep_last

    return keep_last(accepted, MERGE_KEYS, ["batch_id"]).select(*m.ENRICHED_COLUMNS)


# ------------------------------------------------------------------ type-2 history

SNAPSHOT_COLUMNS = [*schemas.FACT_COLUMNS, "valid_from", "valid_to"]

#: A week's rows as they enter the history. Stored versions keep the week that opened them, so
#: that a later correction of any week finds the state before it.
WEEK_COLUMNS = [*schemas.FACT_COLUMNS, "batch_id"]
STORED_COLUMNS = [*WEEK_COLUMNS, "valid_from", "valid_to"]
_WEEK_SCHEMA = T.StructType(
    schemas.FACT_FEED.fields
    + [T.StructField("batch_id", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
       T.StructField("state", T.StringType())])


def scd2_snapshot(spark: SparkSession, root: str, through: int = LAST_LOADED_WEEK) -> DataFrame:
    """Type-2 history of every (player, team) over weeks 1..B in one pass."""
    fact = read_table(spark, root, "raw_player_stats")
    weekly = m.weekly_facts(fact, through).select(*schemas.FACT_COLUMNS, "batch_id")
    versions = scd2_versions(weekly, FACT_KEYS, "batch_id", "loaded_at", schemas.FACT_MEASURES)
    return versions.select(*SNAPSHOT_COLUMNS)


def snapshot_as_of(spark: SparkSession, root: str, at=None, through: int = LAST_LOADED_WEEK) -> DataFrame:
    """Versions valid at ``at`` (default 2026-03-01 00:00): one per (player, team)."""
    import datetime as dt

    at = at or dt.datetime(2026, 3, 1)
    return valid_at(scd2_snapshot(spark, root, through), at)


def player_version_counts(spark: SparkSession, root: str, through: int = LAST_LOADED_WEEK) -> DataFrame:
    """Per (player, team): the number of type-2 versions over weeks 1..B, the first and
    latest version start, and whether a version is still open; feeds that re-send
    changed figures show up with many versions."""
    versions = scd2_snapshot(spark, root, through)
    return versions.groupBy("player_id", "team_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("valid_from").alias("first_from"),
        F.max("valid_from").alias("last_from"),
        F.max(F.col("valid_to").isNull()).alias("is_open"),
    )


def apply_snapshot_week(spark: SparkSession, fact: DataFrame, batch: int, work: str) -> None:
    """Apply week ``batch`` of ``fact`` to the type-2 history stored under ``work``.

    Each week writes one versioned folder holding the versions it closed
    (``state=closed``) and the open versions afterwards (``state=open``, one row per
    key). The history is every committed week's closed versions plus the latest open
    set; a week already applied is skipped, and a week that fails before its commit
    leaves the previous week current.
    """
    table = VersionedTable(spark, f"{work}/weeks")
    cur = table.current()
    if cur is not None and cur["meta"].get("week", 0) >= batch:
        return
    table.write(_after_week(spark, cur, fact, batch), meta={"week": batch}, partition_by=["state"])


def _after_week(spark: SparkSession, cur: dict | None, fact: DataFrame, batch: int) -> DataFrame:
    """Versions that week ``batch`` closes, and the open ones after it, told apart by ``state``."""
    current = spark.createDataFrame([], _WEEK_SCHEMA).drop("state") if cur is None else _week_state(spark, cur["path"], "open")
    return scd2_step(current, fact.where(F.col("batch_id") == batch), FACT_KEYS, "loaded_at",
                     schemas.FACT_MEASURES, ["line_no", "source_file"])


def read_history_with_week(spark: SparkSession, fact: DataFrame, batch: int, work: str) -> DataFrame:
    """The stored history as it would be after week ``batch``; nothing is stored."""
    markers = VersionedTable(spark, f"{work}/weeks").versions()
    after = _after_week(spark, markers[-1] if markers else None, fact, batch)
    parts = [_week_state(spark, mk["path"], "closed") for mk in _since_rewrite(markers)]
    return reduce(DataFrame.unionByName, [*parts, after.drop("state")]).select(*SNAPSHOT_COLUMNS)


def apply_snapshot_weeks(spark: SparkSession, fact: DataFrame, batches: list[int], work: str) -> None:
    """Apply ``batches`` in order to the type-2 history under ``work``, one commit per
    week; each week reads only its own batch."""
    for batch in sorted(batches):
        apply_snapshot_week(spark, fact, batch, work)


def apply_snapshot_span(spark: SparkSession, fact: DataFrame, batches: list[int], work: str) -> None:
    """Apply ``batches``, which arrived together, to the type-2 history under ``work`` in one commit.

    The open versions stand before the new weeks of their keys, and each key's rows apply in batch
    order, so the versions are those of week after week, but the open ones are stored only once.
    Stored rows are dealt out by player once, for the first row of each week and the versions.
    """
    table = VersionedTable(spark, f"{work}/weeks")
    cur = table.current()
    done = 0 if cur is None else cur["meta"].get("week", 0)
    todo = [b for b in batches if b > done]
    if not todo:
        return
    rows = m.weekly_facts(m.by_player(fact.where(F.col("batch_id").isin(todo)))).select(*WEEK_COLUMNS)
    if cur is not None:
        rows = _week_state(spark, cur["path"], "open").select(*WEEK_COLUMNS).unionByName(rows)
    state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
    table.write(versions_of(rows).withColumn("state", state), meta={"week": max(todo)}, partition_by=["state"])


def fact_snapshot(spark: SparkSession, root: str, work: str | None = None,
                  through: int = LAST_LOADED_WEEK) -> DataFrame:
    """Weekly type-2 job: apply weeks 1..B in order, committing after each week.

    Restarting resumes after the last committed week. Returns all versions.
    """
    work = work or scratch_dir(spark, "fact_snapshot")
    fact = read_table(spark, root, "raw_player_stats")
    apply_snapshot_weeks(spark, fact, list(range(1, through + 1)), work)
    return read_history(spark, work)


def _week_state(spark: SparkSession, path: str, state: str) -> DataFrame:
    """The closed or open versions stored by one week (empty when it stored none)."""
    stored = spark.read.schema(_WEEK_SCHEMA).parquet(path)
    return stored.where(F.col("state") == state).select(*STORED_COLUMNS)


def _since_rewrite(markers: list[dict]) -> list[dict]:
    """The markers from the last one that holds the whole history onward."""
    whole = [i for i, mk in enumerate(markers) if mk["meta"].get("whole")]
    return markers[whole[-1]:] if whole else markers


def read_history(spark: SparkSession, work: str) -> DataFrame:
    """All versions of a stored type-2 history: committed closings plus the open set."""
    return stored_versions(spark, work).select(*SNAPSHOT_COLUMNS)


def stored_versions(spark: SparkSession, work: str) -> DataFrame:
    """All versions, each with the week that opened it.

    One read per committed week (bounded by the number of weeks): folders of several
    weeks each hold their own state folders and are not one partitioned table.
    """
    markers = VersionedTable(spark, f"{work}/weeks").versions()
    if not markers:
        raise ValueError("no week has been applied")
    parts = [_week_state(spark, mk["path"], "closed") for mk in _since_rewrite(markers)]
    parts.append(_week_state(spark, markers[-1]["path"], "open"))
    return reduce(DataFrame.unionByName, parts)


def versions_of(weekly: DataFrame) -> DataFrame:
    """Versions, with the week that opened each, of weekly rows (one per key and week)."""
    ordered = weekly.select(*WEEK_COLUMNS, F.col("batch_id").alias("week"))
    return scd2_versions(ordered, FACT_KEYS, "week", "loaded_at", schemas.FACT_MEASURES).select(*STORED_COLUMNS)


def store_whole_history(spark: SparkSession, versions: DataFrame, work: str, week: int) -> None:
    """Replace the history stored under ``work`` by ``versions``, which reach up to ``week``."""
    state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
    VersionedTable(spark, f"{work}/weeks").write(
        versions.withColumn("state", state), meta={"week": week, "whole": True}, partition_by=["state"])
