"""Weekly history jobs: replays equal their one-pass forms, restarts resume exactly,
and a refresh that fails leaves the old contents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statmart import schemas
from statmart.plans import history
from statmart.sources.merged import MergedTable
from statmart.sources.store import VersionedTable
from statmart.sources.tables import RawTables
from tests.fixtures import T1, T2, T3, base_case, fact_row

WEEKS = [
    # week 1: stamped T1; week 2: one late row stamped T3, one early stamp, one unstamped
    fact_row(1, 10, "0.7", 20, pts=12, loaded_at=T1, batch=1, line_no=2),
    fact_row(2, 10, "0.5", 10, pts=4, loaded_at=T1, batch=1, line_no=3),
    fact_row(1, 10, "0.7", 20, pts=15, loaded_at=T3, batch=2, line_no=2),
    fact_row(2, 10, "0.5", 10, pts=6, loaded_at=T1, batch=2, line_no=3),
    fact_row(3, 20, "0.2", 5, pts=1, loaded_at=None, batch=2, line_no=4),
    fact_row(1, 10, "0.7", 20, pts=15, loaded_at=T2, batch=3, line_no=2),
    fact_row(4, 20, "0.5", 8, pts=9, loaded_at=T3, batch=3, line_no=3),
    fact_row(None, None, "0.1", 1, pts=0, loaded_at=T3, batch=3, line_no=5),
    fact_row(4, 20, "0.5", 8, pts=10, loaded_at=T3 + (T3 - T2), batch=4, line_no=3),
]


def write_tables(spark, folder, facts=WEEKS):
    t = base_case(spark)
    t.fact = spark.createDataFrame(facts, schemas.RAW_PLAYER_STATS)
    for name, df in [("raw_player_stats", t.fact), ("raw_players", t.players), ("raw_teams", t.teams),
                     ("raw_coaches", t.coaches), ("team_names", t.seed)]:
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return RawTables.read(spark, folder)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_merge_replay_equals_one_pass_and_resumes(spark, workdir):
    root = os.path.join(workdir, "tables")
    t = write_tables(spark, root)
    full = history.merge_replay(spark, root, os.path.join(workdir, "a"), through=4)
    assert as_set(full) == as_set(history.merge_replay_closed_form(t, 4))
    points = {(r.player_id, r.team_id): r.points for r in full.collect()}
    assert float(points[(1, 10)]) == 15.0   # week 3's T2 stamp is not after the mark T3
    assert float(points[(4, 20)]) == 10.0
    assert (3, 20) not in points             # unstamped once a mark exists
    history.merge_replay(spark, root, os.path.join(workdir, "b"), through=2)
    resumed = history.merge_replay(spark, root, os.path.join(workdir, "b"), through=4)
    assert as_set(resumed) == as_set(full)


def test_weekly_snapshot_equals_bulk_history_and_resumes(spark, workdir):
    root = os.path.join(workdir, "tables")
    t = write_tables(spark, root)
    weekly = history.fact_snapshot(spark, root, os.path.join(workdir, "a"), through=4)
    bulk = history.scd2_snapshot(spark, root, through=4)
    assert as_set(weekly.select(*history.SNAPSHOT_COLUMNS)) == as_set(bulk)
    history.fact_snapshot(spark, root, os.path.join(workdir, "b"), through=2)
    resumed = history.fact_snapshot(spark, root, os.path.join(workdir, "b"), through=4)
    assert as_set(resumed) == as_set(weekly)
    versions = {(r.player_id, r.valid_from, r.valid_to) for r in bulk.collect()}
    assert (4, T3, T3 + (T3 - T2)) in versions
    assert (None, T3, None) in versions


def test_refresh_failure_keeps_old_contents(spark, workdir):
    table = VersionedTable(spark, os.path.join(workdir, "t"))
    old = spark.createDataFrame([(1,), (2,)], "x int")
    table.write(old)
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("bad row")))
                                   .otherwise(F.col("id")).cast("int").alias("x"))
    with pytest.raises(Exception):
        table.write(broken)
    assert sorted(r.x for r in VersionedTable(spark, os.path.join(workdir, "t")).read().collect()) == [1, 2]
    table.write(spark.createDataFrame([(3,)], "x int"))
    assert [r.x for r in VersionedTable(spark, os.path.join(workdir, "t")).read().collect()] == [3]


def test_a_merged_table_stores_only_what_each_run_adds(spark, workdir):
    """Readers see the last row of each key, before and after the parts are stored as one."""
    def rows(*values):
        return spark.createDataFrame(values, "k long, v string")

    table = MergedTable(spark, f"{workdir}/merged", ["k"])
    assert table.read() is None and table.meta() == {}
    table.add(rows((1, "a"), (None, "b"), (2, "c")), {"week": 1})
    table.add(rows((None, "d"), (3, None)), {"week": 2})
    table.add(rows(), {"week": 3})
    want = {(1, "a"), (None, "d"), (2, "c"), (3, None)}
    assert as_set(table.read()) == want
    assert [spark.read.parquet(p["path"]).count() for p in table.parts()] == [3, 2, 0]
    table.compact()
    again = MergedTable(spark, f"{workdir}/merged", ["k"])
    assert as_set(table.read()) == as_set(again.read()) == want
    assert len(again.parts()) == 1 and again.meta()["week"] == 3
    again.add(rows((2, "e")), {"week": 4})
    assert as_set(again.read()) == {(1, "a"), (None, "d"), (2, "e"), (3, None)}


def test_a_replay_joins_names_once_for_all_weeks(spark, workdir, monkeypatch):
    """The dimensions are not read and sent out again for every week; a week without rows adds none."""
    root = os.path.join(workdir, "tables")
    t = write_tables(spark, root)
    joined, enrich = [], history.m.enrich
    monkeypatch.setattr(history.m, "enrich", lambda *a, **k: joined.append(1) or enrich(*a, **k))
    replayed = as_set(history.merge_replay(spark, root, os.path.join(workdir, "a"), through=5))
    assert len(joined) == 1
    assert replayed == as_set(history.merge_replay_closed_form(t, 5))
