"""Landed-file arrival: ingest fact files as they land, exactly once, and release each
batch to the models once files of all four kinds have landed for it.

The stream reads landed text files (oldest first), numbers their lines and validates
them as the batch load does, except that a bad line is quarantined with its path and
line number instead of refusing its file. Each micro-batch commits its good rows and its
quarantined lines through a ``CommitLog``; the stream checkpoint
and the commit markers together make a stop and restart anywhere lose and repeat
nothing. A file landed again under a new name is a new file and is ingested again.

Each micro-batch also commits what is known of every batch by then: the kinds of its files and
the epochs that brought them. So completeness is known without reading earlier files again, and
a release reads only the epochs that hold its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart import schemas
from statmart.operators.dedup import keep_first
from statmart.plans.calendar import DEFAULT_AS_OF, run_time
from statmart.plans.ingest import as_raw_table
from statmart.plans.models import enriched_week, team_summary
from statmart.plans.refresh import rebuild_models
from statmart.sources import landed
from statmart.sources.store import VersionedTable
from statmart.streaming.commits import CommitLog

FACT_OUTPUT = ["file_path", "line_no", "batch_id", *schemas.FACT_COLUMNS]

#: What identifies a row of each kind; a batch's first row for it counts.
KIND_KEYS = {"player_stats": ["player_id", "team_id"], "players": ["player_id"], "teams": ["team_id"],
             "coaches": ["coach_id", "team_id"]}

_TOTALS = ", ".join(f"avg_total_{m} decimal(38,2)" for m in ("points", "rebounds", "assists", "steals", "blocks", "turnovers"))
BATCH_SUMMARY = ("batch_id long, team_name string, coach_name string, total_players long, win_pct double, "
                 f"avg_player_impact double, {_TOTALS}, loaded_at timestamp_ntz")


def _relative(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", F.regexp_extract("file_path", r"(landing/.*)$", 1))


def ingest_micro_batch(lines: DataFrame) -> dict[str, DataFrame]:
    """Good rows of each kind, quarantined lines and seen files of one micro-batch of lines."""
    lines = _relative(lines)
    parts, bad = {}, []
    for kind, schema in schemas.LANDING_KINDS.items():
        v = landed.validate(landed.data_lines(lines.where(F.col("file_path").startswith(f"landing/{kind}/"))), schema)
        bad.append(landed.with_reason(v, bad=True).select("file_path", "line_no", "line", "reason"))
        rows = landed.typed(landed.with_reason(v, bad=False), schema, ["file_path", "line_no"])
        parts[kind] = rows.withColumn("batch_id", landed.landing_batch(F.col("file_path")))
    files = lines.select(
        "file_path",
        landed.landing_kind(F.col("file_path")).alias("kind"),
        landed.landing_batch(F.col("file_path")).alias("batch_id"),
    ).distinct()
    return parts | {"quarantine": reduce(DataFrame.unionByName, bad), "files": files}


class ArrivalIngest:
    """Stream landed files under ``landing`` into ``out``; see the module docstring.

    ``lines`` replaces the text files by another stream of file_path, line_no and line, in
    which all lines of a file arrive together. ``on_complete`` may be called again for a batch
    whose release was cut short, so it must leave a batch that it has handled as it is.

    A released batch is closed, and files that join it later are only ingested. With ``reopen``
    it is released again whenever more of its files arrive.
    """

    def __init__(self, spark: SparkSession, landing: str, out: str, checkpoint: str,
                 on_complete: Callable[[int], None] | None = None, files_per_trigger: int | None = None,
                 lines: DataFrame | None = None, reopen: bool = False):
        self.spark = spark
        self.landing = landing
        self.out = out.rstrip("/")
        self.checkpoint = checkpoint
        self.on_complete = on_complete
        self.files_per_trigger = files_per_trigger
        self.lines = lines
        self.reopen = reopen
        self.good = {kind: CommitLog(spark, f"{self.out}/good/{kind}") for kind in schemas.LANDING_KINDS}
        self.quarantine = CommitLog(spark, f"{self.out}/quarantine")
        self.progress = CommitLog(spark, f"{self.out}/progress")
        self.released = CommitLog(spark, f"{self.out}/released")
        # The newest epoch whose progress was read, and the complete batches by then.
        self._complete: tuple[str | None, dict[int, list[str]]] = (None, {})

    def _process(self, lines: DataFrame, epoch_id: int) -> None:
        key = f"epoch={epoch_id:08d}"
        parts = ingest_micro_batch(lines.persist())
        for kind, log in self.good.items():
            log.write(key, parts[kind])
        self.quarantine.write(key, parts["quarantine"])
        self.progress.write(key, self._progress_with(key, parts["files"]))
        lines.unpersist()
        self.release_complete()

    def _progress_with(self, key: str, files: DataFrame) -> DataFrame:
        """What is known of each batch once an epoch's files have joined it: one row a batch."""
        own = files.groupBy("batch_id").agg(F.collect_set("kind").alias("kinds")).withColumn("epochs", F.array(F.lit(key)))
        earlier = max((k for k in self.progress.committed() if k < key), default=None)
        if earlier is not None:
            own = own.unionByName(self.progress.read(keys=[earlier]))
        return own.groupBy("batch_id").agg(*[
            F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("kinds", "epochs")])

    def batch_epochs(self) -> dict[int, list[str]]:
        """Batches with files of all four kinds landed, in batch order, and the epochs of each."""
        newest = max(self.progress.committed(), default=None)
        if newest is not None and newest != self._complete[0]:
            rows = self.progress.read(keys=[newest]).where(F.col("batch_id").isNotNull()).orderBy("batch_id").collect()
            self._complete = (newest, {
                r["batch_id"]: r["epochs"] for r in rows if set(schemas.LANDING_KINDS) <= set(r["kinds"])})
        return self._complete[1]

    def complete_batches(self) -> list[int]:
        """Batches with files of all four kinds landed, in batch order."""
        return list(self.batch_epochs())

    def release_complete(self) -> list[int]:
        """Hand every newly complete batch to the models, in batch order."""
        done = self.released.committed()
        released = []
        for batch, epochs in self.batch_epochs().items():
            key = f"batch={batch:04d}" + (f"-{epochs[-1].replace('=', '-')}" if self.reopen else "")
            if key in done:
                continue
            if self.on_complete is not None:
                self.on_complete(batch)
            self.released.write(key, None)
            released.append(batch)
        return released

    def run(self) -> None:
        """Consume every file available now, then stop (``availableNow``).

        Run again later, after more files land or after a stop, to resume from the
        checkpoint.
        """
        stream = self.lines if self.lines is not None else landed.read_landed_files(
            self.spark, self.landing, stream=True, files_per_trigger=self.files_per_trigger)
        q = (
            stream.writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    def rows(self, kind: str, batch: int | None = None) -> DataFrame:
        """Good rows of one kind ingested so far, one for each line of its landed files; of one
        complete batch if given."""
        schema = T.StructType([
            T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
            *schemas.LANDING_KINDS[kind].fields, T.StructField("batch_id", T.LongType())])
        found = self.good[kind].read(schema, None if batch is None else self.batch_epochs()[batch])
        if found is None:
            return self.spark.createDataFrame([], schema)
        return found if batch is None else found.where(F.col("batch_id") == batch)

    def result(self) -> DataFrame:
        """Good fact rows ingested so far, one per line of every landed fact file."""
        return self.rows("player_stats").select(*FACT_OUTPUT)

    def quarantined(self) -> DataFrame | None:
        return self.quarantine.read()

    def released_batches(self) -> list[int]:
        return sorted({int(k.split("=")[1].split("-")[0]) for k in self.released.committed()})


def publish_to_models(job: ArrivalIngest, warehouse: str, seed: DataFrame) -> Callable[[int], None]:
    """A release callback that hands a complete batch to the models.

    The batch's good lines of all four kinds replace the raw tables under ``warehouse/raw``,
    and every model is rebuilt from them. Steps already done for the batch are skipped, so a
    release that was cut short can run again.
    """
    def release(batch: int) -> None:
        built = VersionedTable(job.spark, f"{warehouse}/models/team_summary").current()
        if built is not None and built["meta"]["batch"] == batch:
            return
        raw = {}
        for kind, name in schemas.KIND_TABLES.items():
            table, meta = VersionedTable(job.spark, f"{warehouse}/raw/{name}"), {"batch": batch, "kind": kind}
            if table.current() is None or table.current()["meta"] != meta:
                table.write(as_raw_table(job.rows(kind, batch), kind, batch), meta=meta)
            raw[kind] = table.read()
        enriched = enriched_week(raw["player_stats"], raw["players"], raw["teams"], raw["coaches"], batch)
        rebuild_models(job.spark, enriched, seed, warehouse, {"batch": batch, "as_of": run_time(batch)})

    return release


def publish_batches(job: ArrivalIngest, warehouse: str, seed: DataFrame,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> Callable[[int], None]:
    """A release callback that gives every complete batch tables of its own.

    The four raw tables and the team summary under ``warehouse/batch=<NNNN>`` hold the first of
    the batch's good lines for each key, by file and line. A release with more files replaces
    them, so that neither the order of arrival nor a file landed twice shows in the result.
    """
    def release(batch: int) -> None:
        folder, meta = f"{warehouse}/batch={batch:04d}", {"batch": batch, "epochs": job.batch_epochs()[batch]}
        summary = VersionedTable(job.spark, f"{folder}/team_summary")
        if summary.current() is not None and summary.current()["meta"] == meta:
            return
        raw = {}
        for kind, name in schemas.KIND_TABLES.items():
            rows, table = job.rows(kind, batch), VersionedTable(job.spark, f"{folder}/{name}")
            # The other columns decide between two contents that landed under one path.
            order = ["file_path", "line_no", *[c for c in rows.columns if c not in ("file_path", "line_no")]]
            table.write(as_raw_table(keep_first(rows, KIND_KEYS[kind], order), kind, batch), meta=meta)
            raw[kind] = table.read()
        enriched = enriched_week(raw["player_stats"], raw["players"], raw["teams"], raw["coaches"], batch)
        rows = team_summary(enriched, seed, as_of, ordered=False).withColumn("batch_id", F.lit(batch).cast("long"))
        summary.write(rows, meta=meta)

    return release


def batch_summaries(job: ArrivalIngest, warehouse: str) -> DataFrame:
    """The team summaries of all released batches, as ``publish_batches`` stored them."""
    tables = [VersionedTable(job.spark, f"{warehouse}/batch={b:04d}/team_summary") for b in job.released_batches()]
    if not tables:
        return job.spark.createDataFrame([], BATCH_SUMMARY)
    return job.spark.read.parquet(*[t.current()["path"] for t in tables]).select(
        *T.StructType.fromDDL(BATCH_SUMMARY).fieldNames())


def landed_summaries(spark: SparkSession, lines: DataFrame, seed: DataFrame, work: str,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Team summaries of every complete batch in ``lines``, a stream of landed files (see
    ``ArrivalIngest``). Call it again with the same ``work`` folder as more files land."""
    job = ArrivalIngest(spark, "", f"{work}/landed", f"{work}/checkpoint", lines=lines, reopen=True)
    job.on_complete = publish_batches(job, f"{work}/warehouse", seed, as_of)
    job.run()
    return batch_summaries(job, f"{work}/warehouse")
