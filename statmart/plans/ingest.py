"""Ingest jobs: API payloads to the star schema, landed CSV to raw tables, and sinks.

Payload jobs read the payload tables (``stat_payloads``, ``roster_payloads``); CSV jobs
read landed lines (``landed_csv_lines``, or ``sources.landed.read_landed_files`` over
real files). Jobs that store results take an output folder and return what they stored,
read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart import schemas
from statmart.functions.columns import moment
from statmart.operators.dedup import keep_first
from statmart.plans import models as m
from statmart.plans.calendar import DEFAULT_AS_OF
from statmart.sources import landed, payloads
from statmart.sources.store import VersionedTable
from statmart.session import scratch_dir
from statmart.sources.tables import read_table

STATS_KEEP = ["payload_id", "batch_id"]
ROSTER_KEEP = ["payload_id", "batch_id"]
COACHES_SET = "Coaches"


# ------------------------------------------------------------------ payloads

def feed_rows(stat_payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of the first result set of every statistics payload."""
    parsed = payloads.parse_envelopes(stat_payloads)
    return payloads.first_result_set(parsed, schemas.FEED_FIELDS, STATS_KEEP)


def staff_rows(roster_payloads: DataFrame, keep: list[str] = ROSTER_KEEP) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected) of every 'Coaches' result set of every roster payload."""
    parsed = payloads.parse_envelopes(roster_payloads)
    return payloads.named_result_sets(parsed, COACHES_SET, schemas.STAFF_FIELDS, keep)


def resultset_first(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed rows of every statistics payload's first result set.

    Rejected payloads are listed with their reason under ``out/rejected_payloads``.
    """
    out = out or scratch_dir(spark, "resultset_first")
    rows, rejected = feed_rows(read_table(spark, root, "stat_payloads"))
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_payloads")
    return rows.select("payload_id", "batch_id", "row_pos", *schemas.FEED_FIELDS.keys())


def resultset_named(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed rows of every 'Coaches' result set of every roster payload.

    Rejected payloads are listed with their reason under ``out/rejected_payloads``.
    """
    out = out or scratch_dir(spark, "resultset_named")
    rows, rejected = staff_rows(read_table(spark, root, "roster_payloads"))
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected_payloads")
    return rows.select("payload_id", "batch_id", "set_pos", "row_pos", *schemas.STAFF_FIELDS.keys())


def union_payloads(spark: SparkSession, root: str, batch: int = 60) -> DataFrame:
    """All coach rows of batch B's roster payloads, repeats and re-fetches included."""
    rosters = read_table(spark, root, "roster_payloads").where(F.col("batch_id") == batch)
    rows, _ = staff_rows(rosters.withColumnRenamed("team_id", "payload_team_id"),
                         ["payload_id", "batch_id", "payload_team_id"])
    return rows.select("payload_team_id", "team_id", "coach_id", "first_name", "last_name", "coach_type")


def teams_seen(stat_payloads: DataFrame) -> DataFrame:
    """Distinct (batch_id, team_id) of accepted statistics rows; NULL is not a team."""
    rows, _ = feed_rows(stat_payloads)
    return rows.where(F.col("team_id").isNotNull()).select("batch_id", "team_id").distinct()


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Roster payloads of teams seen in the same batch's statistics feed (unparsed)."""
    seen = teams_seen(read_table(spark, root, "stat_payloads"))
    rosters = read_table(spark, root, "roster_payloads")
    return rosters.join(seen, ["batch_id", "team_id"], "left_semi").select("payload_id", "batch_id", "team_id")


FEED_ORDER = ["payload_id", "row_pos"]


def feed_dim_players(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["batch_id", "player_id"], FEED_ORDER).select(
        "batch_id", "player_id", "player_name", "nickname", "age")


def feed_dim_teams(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["batch_id", "team_id"], FEED_ORDER).select(
        "batch_id", "team_id", "team_abbreviation")


def feed_fact(rows: DataFrame) -> DataFrame:
    return keep_first(rows, ["batch_id", "player_id", "team_id"], FEED_ORDER).select(
        "batch_id", "player_id", "team_id", *schemas.FACT_MEASURES)


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = feed_rows(read_table(spark, root, "stat_payloads"))
    return feed_dim_players(rows)


def dim_teams(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = feed_rows(read_table(spark, root, "stat_payloads"))
    return feed_dim_teams(rows)


def fact_player_stats(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = feed_rows(read_table(spark, root, "stat_payloads"))
    return feed_fact(rows)


def stamp(fact_rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The run's single load time as loaded_at, replacing any landed value."""
    return fact_rows.withColumn("loaded_at", moment(as_of))


def extract_player_feed(stat_payloads: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Raw fact, players and teams per batch from statistics payloads, plus rejections.

    The ``parsed`` rows behind them are cached; unpersist them when the tables are stored.
    """
    rows, rejected = feed_rows(stat_payloads)
    rows = rows.persist()  # parsed once for all three tables
    return {
        "fact": stamp(feed_fact(rows), as_of),
        "players": feed_dim_players(rows),
        "teams": feed_dim_teams(rows),
        "rejected": rejected,
        "parsed": rows,
    }


def extract_head_coaches(stat_payloads: DataFrame, roster_payloads: DataFrame) -> dict[str, DataFrame]:
    """Head coaches per batch of the teams seen in each batch's statistics feed."""
    seen = teams_seen(stat_payloads)
    wanted = roster_payloads.join(seen, ["batch_id", "team_id"], "left_semi")
    rows, rejected = staff_rows(wanted)
    heads = rows.where(F.col("coach_type") == F.lit(m.HEAD_COACH))
    first = keep_first(heads, ["batch_id", "coach_id", "team_id"], ["payload_id", "set_pos", "row_pos"])
    return {
        "coaches": first.select("batch_id", "team_id", "coach_id", "first_name", "last_name"),
        "rejected": rejected,
    }


def write_per_batch(df: DataFrame, path: str) -> None:
    """Write one folder per batch_id, replacing only the batches present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def extract_player_feed_job(spark: SparkSession, root: str, out: str | None = None,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Flatten statistics payloads and store fact, player and team tables per batch.

    Rejected payloads are written beside them with their reason. Returns the stored
    fact, read back.
    """
    out = out or scratch_dir(spark, "extract_player_feed")
    parts = extract_player_feed(read_table(spark, root, "stat_payloads"), as_of)
    parts["rejected"].write.mode("overwrite").parquet(f"{out}/rejected_payloads")
    write_per_batch(parts["players"], f"{out}/players")
    write_per_batch(parts["teams"], f"{out}/teams")
    write_per_batch(parts["fact"], f"{out}/player_stats")
    parts["parsed"].unpersist()
    stored = spark.read.parquet(f"{out}/player_stats")
    return stored.select("batch_id", "player_id", "team_id", *schemas.FACT_MEASURES, "loaded_at")


def extract_head_coaches_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Head coaches per batch, stored one folder per batch; rejections beside them."""
    out = out or scratch_dir(spark, "extract_head_coaches")
    parts = extract_head_coaches(read_table(spark, root, "stat_payloads"),
                                 read_table(spark, root, "roster_payloads"))
    parts["rejected"].write.mode("overwrite").parquet(f"{out}/rejected_rosters")
    write_per_batch(parts["coaches"], f"{out}/coaches")
    stored = spark.read.parquet(f"{out}/coaches")
    return stored.select("batch_id", "team_id", "coach_id", "first_name", "last_name")


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per payload of both tables: valid, data_rows, short_rows and duplicate_of."""
    out = []
    for table, source, name in (("stat_payloads", "stats", None), ("roster_payloads", "roster", COACHES_SET)):
        raw = read_table(spark, root, table)
        report = payloads.payload_report(payloads.parse_envelopes(raw), source, name)
        out.append(report.join(payloads.duplicate_of(raw), "payload_id", "left"))
    return reduce(DataFrame.unionByName, out).select(
        "source", "payload_id", "batch_id", "valid", "data_rows", "short_rows", "duplicate_of")


# ------------------------------------------------------------------ landed CSV

def kind_lines(lines: DataFrame, kind: str, batch: int | None = None) -> DataFrame:
    """Lines of one landing kind (and batch), selected by path prefix."""
    prefix = landed.batch_folder(kind, batch) if batch is not None else f"landing/{kind}/"
    return lines.where(F.col("file_path").startswith(prefix))


def validated(lines: DataFrame, kind: str, batch: int | None = None) -> DataFrame:
    return landed.validate(landed.data_lines(kind_lines(lines, kind, batch)), schemas.LANDING_KINDS[kind])


def landed_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every bad data line of every landed file with its reason ('width' or 'type')."""
    lines = read_table(spark, root, "landed_csv_lines")
    bad = [
        landed.with_reason(validated(lines, kind), bad=True)
        .select("file_path", "line_no", "line", "reason")
        for kind in schemas.LANDING_KINDS
    ]
    return reduce(DataFrame.unionByName, bad)


def quarantine_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split landed lines into parsed good rows per kind and quarantined bad lines."""
    out = out or scratch_dir(spark, "landed_line_quarantine")
    lines = read_table(spark, root, "landed_csv_lines")
    bad = []
    for kind, schema in schemas.LANDING_KINDS.items():
        validated(lines, kind).write.mode("overwrite").parquet(f"{out}/validated/{kind}")
        v = spark.read.parquet(f"{out}/validated/{kind}")
        landed.typed(v.where("reason is null"), schema, ["file_path", "line_no"]) \
            .write.mode("overwrite").parquet(f"{out}/good/{kind}")
        bad.append(v.where("reason is not null").select("file_path", "line_no", "line", "reason"))
    reduce(DataFrame.unionByName, bad).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def csv_load(spark: SparkSession, root: str, kind: str = "coaches", batch: int = 53) -> DataFrame:
    """Load one kind and batch of landed CSV by position; any bad line fails the load.

    The check runs as one aggregate before any row is returned; the error names the
    first bad file and line.
    """
    schema = schemas.LANDING_KINDS[kind]
    v = validated(read_table(spark, root, "landed_csv_lines"), kind, batch)
    first_bad = landed.with_reason(v, bad=True).agg(
        F.min(F.struct("file_path", "line_no", "reason")).alias("bad")).collect()[0]["bad"]
    if first_bad is not None:
        raise ValueError(
            f"bad line in {first_bad['file_path']} at line {first_bad['line_no']}: {first_bad['reason']}")
    return landed.typed(v, schema, ["file_path", "line_no"])


def file_select(spark: SparkSession, root: str,
                prefix: str = "landing/player_stats/batch=0054/", pattern: str = r"[^/]*[.]csv") -> DataFrame:
    """Every line of the files under ``prefix`` whose remaining path matches ``pattern``."""
    return landed.select_files(read_table(spark, root, "landed_csv_lines"), prefix, pattern)


def parse_files(lines: DataFrame, kind: str, batch: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows of accepted files, rejected files with their first bad line, accepted files).

    A file with any bad line is rejected whole.
    """
    files = kind_lines(lines, kind, batch).select("file_path").distinct()
    v = validated(lines, kind, batch)
    bad_files = landed.with_reason(v, bad=True).groupBy("file_path").agg(
        F.min(F.struct("line_no", "reason")).alias("first_bad"))
    accepted = v.join(bad_files.select("file_path"), "file_path", "left_anti")
    rows = landed.typed(accepted, schemas.LANDING_KINDS[kind], ["file_path", "line_no"])
    rejected = bad_files.select(
        F.lit(kind).alias("kind"), "file_path",
        F.col("first_bad.line_no").alias("line_no"), F.col("first_bad.reason").alias("reason"))
    return rows, rejected, files.join(bad_files.select("file_path"), "file_path", "left_anti")


def load_stamp(spark: SparkSession, root: str, batch: int = 56,
               as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every parseable fact line of batch B (bad lines dropped), stamped with as_of."""
    v = validated(read_table(spark, root, "landed_csv_lines"), "player_stats", batch)
    rows = landed.typed(landed.with_reason(v, bad=False), schemas.FACT_FEED, ["file_path", "line_no"])
    return stamp(rows, as_of)


def as_raw_table(rows: DataFrame, kind: str, batch: int) -> DataFrame:
    """Parsed landed rows in the column layout of the kind's raw table.

    The fact gains its batch and source file; landed coach files hold the head coaches
    chosen at extraction, so their coach type is 'Head Coach'.
    """
    schema = schemas.TABLES[schemas.KIND_TABLES[kind]]
    extra = {
        "batch_id": F.lit(batch).cast("long"),
        "source_file": F.col("file_path"),
        "coach_type": F.lit(m.HEAD_COACH),
    }
    return rows.select(*[
        (F.col(f.name) if f.name in rows.columns else extra[f.name]).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def load_raw_tables(spark: SparkSession, lines: DataFrame, batch: int, warehouse: str) -> dict[str, DataFrame]:
    """Replace each raw table from the batch's accepted landed files.

    Each kind's table under ``warehouse/<table>`` is a versioned table: it is replaced
    atomically, and left as it was when all of its files are rejected. Returns the
    accepted fact rows and the rejected-file report.
    """
    rejected_all = []
    result = {}
    for kind, table in schemas.KIND_TABLES.items():
        rows, rejected, accepted_files = parse_files(lines, kind, batch)
        rejected_all.append(rejected)
        if accepted_files.limit(1).count() > 0:
            VersionedTable(spark, f"{warehouse}/{table}").write(
                as_raw_table(rows, kind, batch), meta={"batch": batch, "kind": kind})
        result[kind] = rows
    result["rejected"] = reduce(DataFrame.unionByName, rejected_all)
    return result


def load_raw_tables_job(spark: SparkSession, root: str, warehouse: str | None = None,
                        batch: int = 56) -> DataFrame:
    """Load batch B's landed files into ``warehouse``; returns accepted fact lines."""
    warehouse = warehouse or scratch_dir(spark, "load_raw_tables")
    parts = load_raw_tables(spark, read_table(spark, root, "landed_csv_lines"), batch, warehouse)
    parts["rejected"].write.mode("overwrite").parquet(f"{warehouse}/_rejected_files/batch={batch:04d}")
    return parts["player_stats"].select("file_path", "line_no", *schemas.FACT_COLUMNS)


# ------------------------------------------------------------------ sinks

def csv_sink(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write raw_players as header-first CSV and return the folder read back."""
    out = out or f"{scratch_dir(spark, 'csv_sink')}/raw_players"
    players = read_table(spark, root, "raw_players")
    landed.write_csv(players, out)
    return landed.read_csv(spark, out, schemas.RAW_PLAYERS)


def land_raw_files(spark: SparkSession, root: str, out: str | None = None, batch: int = 52) -> DataFrame:
    """Land batch B: the fact rows of B and the whole player, team and coach tables as
    CSV under ``out/landing/<kind>/batch=<NNNN>/``, replacing an earlier landing of B.

    Returns the landed fact folder read back by position with the raw types.
    """
    out = out or scratch_dir(spark, "land_raw_files")
    frames = {
        "player_stats": read_table(spark, root, "raw_player_stats").where(F.col("batch_id") == batch),
        "players": read_table(spark, root, "raw_players"),
        "teams": read_table(spark, root, "raw_teams"),
        "coaches": read_table(spark, root, "raw_coaches"),
    }
    for kind, df in frames.items():
        cols = [f.name for f in schemas.LANDING_KINDS[kind].fields]
        landed.write_csv(df.select(*cols), f"{out}/{landed.batch_folder(kind, batch)}", mode="overwrite")
    return landed.read_csv(spark, f"{out}/{landed.batch_folder('player_stats', batch)}", schemas.FACT_FEED)


def landing_publish(spark: SparkSession, root: str, out: str | None = None,
                    batches: list[int] | None = None) -> DataFrame:
    """Publish raw_player_stats under ``out/raw/player_stats/batch_id=<n>/``.

    Dynamic partition overwrite replaces only the folders of the batches written, so a
    republished batch leaves the others untouched. Rows are dealt out by batch first, in
    parts of an even size, so that no task sorts a whole input split of every batch.
    Returns the whole tree read back.
    """
    out = out or scratch_dir(spark, "landing_publish")
    fact = read_table(spark, root, "raw_player_stats")
    if batches is not None:
        fact = fact.where(F.col("batch_id").isin(batches))
    target = f"{out}/raw/player_stats"
    fact.hint("rebalance", "batch_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch_id").parquet(target)
    back = spark.read.schema(schemas.RAW_PLAYER_STATS).parquet(target)
    return back.select(*[f.name for f in schemas.RAW_PLAYER_STATS.fields])


def full_refresh(spark: SparkSession, table_root: str, batch_rows: DataFrame) -> DataFrame:
    """Replace a table's contents with ``batch_rows`` in one atomic step.

    The rows are written to a new version folder first; readers switch only when the
    version is committed, so a failure while parsing or writing leaves the old rows.
    """
    table = VersionedTable(spark, table_root)
    table.write(batch_rows)
    return table.read()


def full_refresh_job(spark: SparkSession, root: str, out: str | None = None, batch: int = 52) -> DataFrame:
    """Target starts with batch B-1 of the raw fact; a refresh replaces it with batch B."""
    out = out or scratch_dir(spark, "full_refresh")
    fact = read_table(spark, root, "raw_player_stats")
    table = VersionedTable(spark, f"{out}/raw_player_stats")
    table.write(fact.where(F.col("batch_id") == batch - 1))
    return full_refresh(spark, f"{out}/raw_player_stats", fact.where(F.col("batch_id") == batch))


def seed_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the abbreviation lookup as a table and return it read back."""
    out = out or scratch_dir(spark, "seed_load")
    table = VersionedTable(spark, f"{out}/team_names")
    table.write(read_table(spark, root, "team_names"))
    return table.read().select("team_abbreviation", "team_name")


def table_scan(spark: SparkSession, root: str, name: str = "raw_teams") -> DataFrame:
    """Every row of a raw table or stored model, with its declared schema."""
    return read_table(spark, root, name)


def materialize_view(spark: SparkSession, root: str, batch: int = 52,
                     source_view: str = "stg_player_stats_source", view: str = "stg_player_stats") -> DataFrame:
    """Publish the staged fact of batch B as a view over the source's current contents.

    The view is SQL over the source's name, so it is recomputed on each read and
    follows a replaced source; nothing is stored.
    """
    read_table(spark, root, "raw_player_stats").createOrReplaceTempView(source_view)
    cols = ", ".join(
        f"{c} AS {schemas.STAGED_NAMES.get(c, c)}" for c in schemas.FACT_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT {cols} FROM {source_view} WHERE batch_id = {int(batch)}")
    # The source is replaced by its own rows of batch B; the view follows.
    spark.table(source_view).where(F.col("batch_id") == batch).createOrReplaceTempView(source_view)
    return spark.table(view)


def materialize_table(spark: SparkSession, root: str, out: str | None = None, batch: int = 52) -> DataFrame:
    """Store stats_per_min of week B as a table, replacing any earlier build whole."""
    out = out or scratch_dir(spark, "materialize_table")
    fact = read_table(spark, root, "raw_player_stats")
    e = m.enriched_week(fact, read_table(spark, root, "raw_players"),
                        read_table(spark, root, "raw_teams"), read_table(spark, root, "raw_coaches"), batch)
    table = VersionedTable(spark, f"{out}/stats_per_min")
    table.write(m.stats_per_min(e), meta={"batch": batch})
    return table.read()
