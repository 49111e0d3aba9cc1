"""Loading a week again: the repaired history equals a full replay with the corrected week."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from statmart.plans import history, models as m, reload
from statmart.sources.store import VersionedTable
from statmart.sources.tables import read_table
from statmart.sources.weeks import WeeklyTable
from tests.fixtures import T1, T2, T3, fact_row
from tests.test_history import as_set, write_tables

T4 = T3 + (T3 - T2)

#: Made-up weeks. Player 1 is corrected in each week, player 2 never; player 3 and the rows
#: without a player or team open their first version through a correction.
WEEKS = [
    fact_row(1, 10, "0.7", 20, pts=12, loaded_at=T1, batch=1, line_no=2),
    fact_row(1, 10, "0.7", 20, pts=13, loaded_at=T1, batch=1, line_no=9),
    fact_row(2, 10, "0.5", 10, pts=4, loaded_at=T1, batch=1, line_no=3),
    fact_row(1, 10, "0.7", 20, pts=13, loaded_at=T2, batch=2, line_no=2),
    fact_row(1, 10, "0.7", 20, pts=12, loaded_at=T2, batch=2, line_no=9),
    fact_row(2, 10, "0.5", 10, pts=6, loaded_at=T2, batch=2, line_no=3),
    fact_row(3, 20, "0.2", float("nan"), pts=1, loaded_at=None, batch=2, line_no=4),
    fact_row(3, 20, "0.2", float("nan"), pts=1, loaded_at=T2, batch=2, line_no=5),
    fact_row(None, None, "0.1", 1, pts=0, loaded_at=None, batch=2, line_no=5),
    fact_row(None, None, "0.1", 1, pts=1, loaded_at=T4, batch=2, line_no=6),
    fact_row(1, 10, "0.7", 20, pts=12, loaded_at=T3, batch=3, line_no=2),
    fact_row(1, 10, "0.7", 20, pts=20, loaded_at=T3, batch=3, line_no=9),
    fact_row(2, 10, "0.5", 10, pts=6, loaded_at=T3, batch=3, line_no=3),
    fact_row(3, 20, "0.2", float("nan"), pts=1, loaded_at=T3, batch=3, line_no=4),
    fact_row(None, None, "0.1", 1, pts=2, loaded_at=T3, batch=3, line_no=5),
]


def replayed(fact, batch, through):
    """The history of all weeks with one of them corrected, in one pass."""
    others = m.weekly_facts(fact.where(F.col("batch_id") != batch), through)
    return history.versions_of(others.unionByName(reload.corrected_week(fact, batch))).select(*history.SNAPSHOT_COLUMNS)


def rows_of(df):
    return sorted(map(str, df.collect()))  # as text, so that NaN equals NaN


@pytest.mark.parametrize("batch", [1, 2, 3])
def test_repair_equals_a_full_replay(spark, workdir, batch):
    root, work = os.path.join(workdir, "tables"), os.path.join(workdir, "wh")
    t = write_tables(spark, root, WEEKS)
    repaired = reload.reload_week(spark, root, work, batch, through=3)
    assert rows_of(repaired) == rows_of(replayed(t.fact, batch, 3)) != rows_of(history.scd2_snapshot(spark, root, 3))
    facts = WeeklyTable(spark, f"{work}/raw/raw_player_stats")
    for week in (1, 2, 3):
        stored = facts.read(week, week).count()
        assert stored == (reload.corrected_week(t.fact, week) if week == batch else t.fact.where(F.col("batch_id") == week)).count()
    summary = VersionedTable(spark, f"{work}/summaries/batch={batch:04d}").read()
    points = {1: 17, 2: 18, 3: 26}[batch]
    assert sum(float(r.avg_total_points) for r in summary.where("team_name = 'Alphas'").collect()) == points

    versions = VersionedTable(spark, f"{work}/history/weeks")
    written = versions.current()["version"]
    again = reload.reload_week(spark, root, work, batch, through=3)
    assert rows_of(again) == rows_of(repaired)
    assert VersionedTable(spark, f"{work}/history/weeks").current()["version"] == written


def test_later_weeks_follow_a_repaired_history(spark, workdir):
    root, work = os.path.join(workdir, "tables"), os.path.join(workdir, "wh")
    t = write_tables(spark, root, WEEKS)
    reload.reload_week(spark, root, work, batch=1, through=2)
    history.apply_snapshot_week(spark, t.fact, 3, f"{work}/history")
    assert rows_of(history.read_history(spark, f"{work}/history")) == rows_of(replayed(t.fact, 1, 3))


def test_several_weeks_of_the_given_tables(spark, workdir, sf0001):
    """Weeks reloaded one after another equal one replay with all of them corrected."""
    fact = read_table(spark, sf0001, "raw_player_stats")
    for batch in (27, 1, 52):
        repaired = reload.reload_week(spark, sf0001, workdir, batch)
    corrected = [reload.corrected_week(fact, b) for b in (1, 27, 52)]
    weekly = m.weekly_facts(fact.where(~F.col("batch_id").isin(1, 27, 52)), 52)
    for week in corrected:
        weekly = weekly.unionByName(week)
    assert as_set(repaired) == as_set(history.versions_of(weekly).select(*history.SNAPSHOT_COLUMNS))
