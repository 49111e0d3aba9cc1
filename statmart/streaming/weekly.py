"""Streams of weekly loads of the raw fact.

Weekly loads arrive in batch order, the rows of a week in any order and cut into
micro-batches anyhow. Two kinds of job read them:

* ``load_monitor``: a streaming aggregation per week (state: one row per week) whose
  complete result is committed per epoch; it does not depend on where the stream is cut.
* ``WeeklySteps``: jobs that must see whole weeks in order (the incremental merge, the
  type-2 history, the per-week check counts). Each micro-batch is staged through a
  ``CommitLog``; a week is complete once a later week has arrived, and each complete week
  is applied once, in order. The newest week may still grow, so results include it without
  storing it. The stream checkpoint, the staging markers and the per-week markers make a
  restart anywhere resume exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart import schemas
from statmart.functions.columns import moment
from statmart.operators.checks import any_negative
from statmart.plans import history, models as m
from statmart.plans.calendar import FIRST_RUN
from statmart.sources.merged import MergedTable
from statmart.sources.tables import RawTables
from statmart.streaming.commits import CommitLog


#: Input of one micro-batch, so that their number follows the data and not the files.
TRIGGER_BYTES = 1 << 30


def read_weekly_loads(spark: SparkSession, path: str, trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Stream of raw fact rows from Parquet files landing under ``path`` (oldest first).

    Files may sit in ``batch_id=<n>`` folders; the batch is then taken from the path.
    """
    return (
        spark.readStream.schema(schemas.RAW_PLAYER_STATS)
        .option("maxBytesPerTrigger", trigger_bytes)
        .parquet(path)
    )


# ------------------------------------------------------------------ load monitor

def load_stats(loads: DataFrame) -> DataFrame:
    """Per week: rows, unstamped rows, first and last stamp, rows stamped in a later week."""
    next_week = F.timestamp_add("DAY", F.col("batch_id") * 7, moment(FIRST_RUN))
    return loads.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at").isNull()).alias("unstamped"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count_if(F.col("loaded_at") >= next_week).alias("late"),
    )


def load_monitor(spark: SparkSession, source: str, out: str, checkpoint: str,
                 trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Run the monitor over every load available now; returns the latest report."""
    log = CommitLog(spark, out)

    def commit(df: DataFrame, epoch_id: int) -> None:
        log.write(f"epoch={epoch_id:08d}", df)

    q = (
        load_stats(read_weekly_loads(spark, source, trigger_bytes))
        .writeStream.outputMode("complete")
        .foreachBatch(commit)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    done = log.committed()
    latest = done[max(done)]
    return spark.read.parquet(latest).select(
        "batch_id", F.col("rows").cast("long"), F.col("unstamped").cast("long"),
        "first_loaded", "last_loaded", F.col("late").cast("long"))


# ------------------------------------------------------------------ whole weeks in order

def weeks_key(batches: list[int]) -> str:
    return f"weeks={batches[0]:04d}-{batches[-1]:04d}"


def committed_weeks(log: CommitLog) -> set[int]:
    """The weeks that the keys of ``weeks_key`` in a log cover."""
    done = set()
    for key in log.committed():
        first, last = key.removeprefix("weeks=").split("-")
        done.update(range(int(first), int(last) + 1))
    return done


class WeeklySteps:
    """Apply every complete week of a stream once, in batch order.

    ``weeks_step(rows, batches)`` receives the rows of every week that became complete
    in a micro-batch, in batch order; a step that must apply weeks one after another (a
    merge, a history) loops over them and commits each, and skips weeks it already
    committed, so a restart in the middle of a step resumes exactly. Only ``columns`` are
    staged (all by default).
    """

    def __init__(self, spark: SparkSession, source: str, work: str, checkpoint: str,
                 weeks_step: Callable[[DataFrame, list[int]], None],
                 trigger_bytes: int = TRIGGER_BYTES, columns: list[str] | None = None):
        self.spark = spark
        self.schema = schemas.RAW_PLAYER_STATS if columns is None else T.StructType(
            [schemas.RAW_PLAYER_STATS[c] for c in columns])
        self.source = source
        self.checkpoint = checkpoint
        self.weeks_step = weeks_step
        self.trigger_bytes = trigger_bytes
        self.staged = CommitLog(spark, f"{work}/staged")
        self.applied = CommitLog(spark, f"{work}/applied")
        self._weeks: set[int] | None = None

    def _known_weeks(self) -> set[int]:
        """Weeks staged so far (listed once after a restart, then kept current)."""
        if self._weeks is None:
            rows = self.staged.read(self.schema)
            self._weeks = set() if rows is None else {
                r[0] for r in rows.select("batch_id").distinct().collect()}
        return self._weeks

    def apply_complete(self) -> None:
        if not self._known_weeks():
            return
        last = max(self._weeks)
        done = committed_weeks(self.applied)
        ready = sorted(b for b in self._weeks if b not in done and b < last)
        if not ready:
            return
        staged = self.staged.read(self.schema)
        self.weeks_step(staged.where(F.col("batch_id").isin(ready)), ready)
        self.applied.write(weeks_key(ready), None)

    def _process(self, df: DataFrame, epoch_id: int) -> None:
        known = self._known_weeks()
        # batch_id stays a column: weeks arrive in order, so each epoch's files cover few
        # weeks and their min/max statistics prune a week's read.
        path = self.staged.write(f"epoch={epoch_id:08d}", df.select(*self.schema.names).sortWithinPartitions("batch_id"))
        staged = self.spark.read.schema(self.schema).parquet(path)
        known.update(r[0] for r in staged.select("batch_id").distinct().collect())
        self.apply_complete()

    def run(self) -> None:
        """Consume every load available now and apply every week that is complete."""
        q = (
            read_weekly_loads(self.spark, self.source, self.trigger_bytes)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        self.apply_complete()

    def newest(self) -> tuple[DataFrame, int]:
        """The rows so far of the newest week, which no step has seen yet, and its number."""
        week = max(self._known_weeks())
        return self.staged.read(self.schema).where(F.col("batch_id") == week), week


#: What the row checks read.
CHECKED_COLUMNS = ["batch_id", "player_id", "team_id", "min", "pts", "reb", "ast", "stl", "blk", "tov"]


def weeks_check_counts(rows: DataFrame) -> DataFrame:
    """Row checks of the raw fact per week (repeats included)."""
    counts = rows.groupBy("batch_id").agg(
        F.count_if(F.col("player_id").isNull()).alias("null_player"),
        F.count_if(F.col("team_id").isNull()).alias("null_team"),
        F.count_if(any_negative(["pts", "reb", "ast", "stl", "blk", "tov"])).alias("negative_rows"),
        F.count_if(F.col("min") == 0).alias("zero_minutes"),
    )
    repeated = (
        rows.where(F.col("player_id").isNotNull())
        .groupBy("batch_id", "player_id").count()
        .where(F.col("count") >= 2)
        .groupBy("batch_id").agg(F.count(F.lit(1)).alias("repeated_player"))
    )
    return counts.join(repeated, "batch_id", "left").select(
        F.col("batch_id").cast("long"),
        F.col("null_player").cast("long"),
        F.col("null_team").cast("long"),
        F.coalesce(F.col("repeated_player"), F.lit(0)).cast("long").alias("repeated_player"),
        F.col("negative_rows").cast("long"),
        F.col("zero_minutes").cast("long"),
    )


def check_counts(spark: SparkSession, source: str, work: str, checkpoint: str,
                 trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Running per-week report of the raw fact's row checks."""
    report = CommitLog(spark, f"{work}/report")

    def weeks_step(rows: DataFrame, batches: list[int]) -> None:
        done = committed_weeks(report)  # by a step that stopped before its weeks counted as applied
        if todo := [b for b in batches if b not in done]:
            report.write(weeks_key(todo), weeks_check_counts(rows.where(F.col("batch_id").isin(todo))))

    steps = WeeklySteps(spark, source, work, checkpoint, weeks_step, trigger_bytes, CHECKED_COLUMNS)
    steps.run()
    newest, stored = weeks_check_counts(steps.newest()[0]), report.read()
    return newest if stored is None else stored.unionByName(newest)


def merge_stream(spark: SparkSession, source: str, dims: RawTables, work: str, checkpoint: str,
                 trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Enriched history kept current from the stream, one incremental run per week."""
    table = MergedTable(spark, f"{work}/target", history.MERGE_KEYS)

    def loads(rows: DataFrame) -> RawTables:
        return RawTables(fact=rows, players=dims.players, teams=dims.teams, coaches=dims.coaches, seed=dims.seed)

    steps = WeeklySteps(spark, source, work, checkpoint,
                        lambda rows, batches: history.apply_weeks(table, loads(rows), batches), trigger_bytes)
    steps.run()
    rows, week = steps.newest()
    return history.with_week(table, loads(rows), week).select(*m.ENRICHED_COLUMNS)


def snapshot_stream(spark: SparkSession, source: str, work: str, checkpoint: str,
                    trigger_bytes: int = TRIGGER_BYTES) -> DataFrame:
    """Type-2 statistics history kept current from the stream; weeks that arrive together share a commit."""
    stored = f"{work}/history"
    steps = WeeklySteps(spark, source, work, checkpoint,
                        lambda rows, batches: history.apply_snapshot_span(spark, rows, batches, stored), trigger_bytes)
    steps.run()
    return history.read_history_with_week(spark, *steps.newest(), stored)
