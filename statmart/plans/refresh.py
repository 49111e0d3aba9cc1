"""The weekly run and the full model rebuild.

``weekly_refresh`` takes one batch of API responses through every step the warehouse
needs: reject malformed payloads, flatten the star schema, land it as CSV under the
batch's own folders, reload the raw tables from those files, extend the type-2 history,
merge the enriched history, rebuild the models and store the check report. Every stored
table is a versioned table, so readers never see a half-written week, and a run whose
payloads are all rejected stops before anything is replaced. A week that was applied before, or
that comes after later ones, is loaded again on its own (see ``plans.reload``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart import schemas
from statmart.plans import history, ingest, models as m, quality
from statmart.plans.calendar import DEFAULT_AS_OF, LAST_LOADED_WEEK, run_time
from statmart.plans.reload import load_week_again
from statmart.session import scratch_dir
from statmart.sources import landed
from statmart.sources.merged import MergedTable
from statmart.sources.store import VersionedTable
from statmart.sources.tables import RawTables, read_table
from statmart.sources.weeks import WeeklyTable


#: The enriched history is stored whole again once so many weeks wait to be merged.
WEEKS_UNMERGED = 12


class RejectedBatch(RuntimeError):
    """Every payload of a batch was rejected; nothing was replaced."""


class IncompleteLanding(RuntimeError):
    """The landed files do not hold the rows that were written to them."""


def reload_landed(spark: SparkSession, path: str, kind: str, batch: int, written: int) -> DataFrame:
    """The rows of one kind's landed folder, in the layout of its raw table.

    Any value that does not parse, and any row lost or gained on the way, fails the run.
    """
    rows = landed.read_csv(spark, path, schemas.LANDING_KINDS[kind]).select(
        "*", F.col("_metadata.file_path").alias("file_path"),
        (F.monotonically_increasing_id() + 2).alias("line_no"))
    found = rows.count()
    if found != written:
        raise IncompleteLanding(f"{path} holds {found} rows of {written}")
    return ingest.as_raw_table(rows, kind, batch)


def _model_tables(spark: SparkSession, work: str) -> dict[str, VersionedTable]:
    names = ["player_stats_enriched", "stats_per_min", "player_team", "team_summary"]
    return {n: VersionedTable(spark, f"{work}/models/{n}") for n in names}


def publish_staging_views(t: RawTables, batch: int, as_of: dt.datetime) -> None:
    """Staging models as temp views, recomputed from the raw tables on every read."""
    m.stg_player_stats(t.fact, batch).createOrReplaceTempView("stg_player_stats")
    m.stg_players(t.players, as_of).createOrReplaceTempView("stg_players")
    m.stg_teams(t.teams, as_of).createOrReplaceTempView("stg_teams")
    m.stg_coaches(t.coaches, as_of).createOrReplaceTempView("stg_coaches")


def rebuild_models(spark: SparkSession, enriched: DataFrame, seed: DataFrame, work: str,
                   meta: dict) -> DataFrame:
    """Write per-minute, player-team and team-summary tables from an enriched table.

    Each is replaced whole. Returns the stored team summary, in report order.
    """
    tables = _model_tables(spark, work)
    if meta.get("write_enriched", True):
        tables["player_stats_enriched"].write(enriched, meta=meta)
        enriched = tables["player_stats_enriched"].read()
    tables["stats_per_min"].write(m.stats_per_min(enriched), meta=meta)
    tables["player_team"].write(m.player_team(enriched, seed), meta=meta)
    tables["team_summary"].write(
        m.team_summary(enriched, seed, _ts(meta["as_of"]), ordered=False), meta=meta)
    return tables["team_summary"].read().orderBy(*m.summary_order())


def _jsonable(meta: dict) -> dict:
    import json

    return json.loads(json.dumps(meta, default=str))


def _ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def build_models(spark: SparkSession, root: str, work: str | None = None, batch: int = LAST_LOADED_WEEK,
                 as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Full rebuild of week B from the raw tables: staging views, then the enriched,
    per-minute, player-team and team-summary tables. Returns the team summary."""
    work = work or scratch_dir(spark, "build_models")
    t = RawTables.read(spark, root)
    publish_staging_views(t, batch, as_of)
    enriched = m.enriched_week(t.fact, t.players, t.teams, t.coaches, batch)
    return rebuild_models(spark, enriched, t.seed, work, {"batch": batch, "as_of": as_of})


def latest_batch(stat_payloads: DataFrame) -> int:
    return stat_payloads.agg(F.max("batch_id")).collect()[0][0]


def weekly_refresh(spark: SparkSession, root: str, work: str | None = None, batch: int | None = None,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Run one week end to end and return its check report (see the module docstring).

    ``root`` holds the payload tables and the team-name lookup; ``work`` is the
    warehouse folder the run maintains. A run with the week and time of an earlier one returns
    that one's report. With another time the week is loaded again: its fact rows, the history
    built on them and its own summary under ``work/summaries`` are replaced. Tables of the
    newest week stay current; the enriched history only ever takes newer rows.
    """
    stats_all = read_table(spark, root, "stat_payloads")
    batch = batch if batch is not None else latest_batch(stats_all)
    as_of = as_of or run_time(batch)
    work = work or scratch_dir(spark, "weekly_refresh")
    runs = VersionedTable(spark, f"{work}/runs")
    run_meta = _jsonable({"batch": batch, "as_of": as_of})
    done = [v for v in runs.versions() if v["meta"] == run_meta]
    if done:
        return spark.read.parquet(done[-1]["path"])
    latest = max((v["meta"]["batch"] for v in runs.versions()), default=batch - 1)

    # 1. Flatten the batch; stop before any write when every payload is rejected.
    stats = stats_all.where(F.col("batch_id") == batch)
    rosters = read_table(spark, root, "roster_payloads").where(F.col("batch_id") == batch)
    feed = ingest.extract_player_feed(stats, as_of)
    staff = ingest.extract_head_coaches(stats, rosters)
    fact = feed["fact"].persist()
    if fact.limit(1).count() == 0:
        raise RejectedBatch(f"every statistics payload of batch {batch} was rejected")
    feed["rejected"].unionByName(staff["rejected"].select(*feed["rejected"].columns)) \
        .write.mode("overwrite").parquet(f"{work}/rejected_payloads/batch={batch:04d}")

    # 2. Land the four tables as CSV under the batch's own folders.
    frames = {
        "player_stats": fact.select(*schemas.FACT_COLUMNS),
        "players": feed["players"].select(*schemas.PLAYERS_FEED.fieldNames()),
        "teams": feed["teams"].select(*schemas.TEAMS_FEED.fieldNames()),
        "coaches": staff["coaches"].select(*schemas.COACHES_FEED.fieldNames()),
    }
    reloaded = {}
    for kind, df in frames.items():
        path = f"{work}/{landed.batch_folder(kind, batch)}"
        df = df.persist()
        landed.write_csv(df, path, mode="overwrite")
        reloaded[kind] = reload_landed(spark, path, kind, batch, df.count())
        df.unpersist()

    if batch <= latest:
        week = RawTables(fact=reloaded["player_stats"], players=reloaded["players"], teams=reloaded["teams"],
                         coaches=reloaded["coaches"], seed=read_table(spark, root, "team_names"))
        load_week_again(spark, WeeklyTable(spark, f"{work}/raw/raw_player_stats"), week, batch, work, as_of)
        return _finished(runs, feed, fact, week, as_of, batch, run_meta)

    # 3. Replace the raw tables, once every kind has landed whole.
    raw = {}
    for kind, rows in reloaded.items():
        table = VersionedTable(spark, f"{work}/raw/{schemas.KIND_TABLES[kind]}")
        table.write(rows, meta={"batch": batch, "kind": kind})
        raw[schemas.KIND_TABLES[kind]] = table.read()
    warehouse = RawTables(
        fact=raw["raw_player_stats"], players=raw["raw_players"], teams=raw["raw_teams"],
        coaches=raw["raw_coaches"], seed=read_table(spark, root, "team_names"),
    )
    seed_table = VersionedTable(spark, f"{work}/raw/team_names")
    seed_table.write(warehouse.seed)
    warehouse.seed = seed_table.read()

    # 4. Type-2 history of the fact, then the enriched history.
    history.apply_snapshot_week(spark, warehouse.fact, batch, f"{work}/history")
    enriched_table = MergedTable(spark, f"{work}/models/player_stats_enriched", history.MERGE_KEYS)
    history.apply_weeks(enriched_table, warehouse, [batch])
    if len(enriched_table.parts()) > WEEKS_UNMERGED:
        enriched_table.compact()

    # 5. Models from the enriched history, staging views, and the check report.
    publish_staging_views(warehouse, batch, as_of)
    rebuild_models(spark, enriched_table.read(), warehouse.seed, work,
                   {"batch": batch, "as_of": as_of, "write_enriched": False})
    return _finished(runs, feed, fact, warehouse, as_of, batch, run_meta)


def _finished(runs: VersionedTable, feed: dict[str, DataFrame], fact: DataFrame, t: RawTables, as_of: dt.datetime,
              batch: int, run_meta: dict) -> DataFrame:
    """Store a run's check report, which marks the run as done, and return it."""
    report = quality.suite(t.fact, t.players, t.teams, t.coaches, t.seed, as_of, batch)
    runs.write(report, meta=run_meta)
    fact.unpersist()
    feed["parsed"].unpersist()
    return runs.read()
