"""The weekly run end to end on made-up API responses: idempotent reruns, and a batch
whose responses are all rejected stops before anything is replaced."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from statmart import schemas
from statmart.plans import history, refresh
from statmart.sources.store import VersionedTable

HEADERS = ["PLAYER_ID", "PLAYER_NAME", "NICKNAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "W_PCT", "MIN",
           "FG_PCT", "FG3_PCT", "FT_PCT", "REB", "AST", "TOV", "STL", "BLK", "PTS", "PLUS_MINUS"]
COACH_HEADERS = ["TEAM_ID", "SEASON", "COACH_ID", "FIRST_NAME", "LAST_NAME", "COACH_TYPE"]


def stats_payload(rows):
    return json.dumps({"resultSets": [{"name": "LeaguePlayerStats", "headers": HEADERS, "rowSet": rows}]})


def roster_payload(team, coaches):
    return json.dumps({"resultSets": [{"name": "Coaches", "headers": COACH_HEADERS, "rowSet": coaches}]})


def write_inputs(spark, root):
    # Made-up players, teams and coaches of two batches; batch 2 holds only broken JSON.
    t = dt.datetime(2026, 1, 1)
    stats = [
        (1, 1, t, "league_player_stats", stats_payload([
            [1, "Ada, \"A\" Stone", None, 10, "AAA", 25.0, 0.75, 20.0, 0.5, 0.3, 0.8, 5, 4, 2, 1, 0, 12, 3],
            [2, "Ben Ortiz", "", 10, "AAA", 31.0, 0.5, 10.0, 0.5, 0.3, 0.8, 2, 1, 3, 0, 1, 4, -1],
            [3, "Cy Park", "  ", 20, "BBB", 22.0, 0.25, 0.0, 0.5, 0.3, 0.8, 0, 0, 0, 0, 0, 0, 0],
        ])),
        (2, 2, t, "league_player_stats", '{"resultSets": [{"name": "LeaguePlayerStats", "headers": '),
    ]
    rosters = [
        (10, 1, 10, t, roster_payload(10, [[10, "2026-27", 100, "Kim", "Rao", "Head Coach"],
                                            [10, "2026-27", 101, "Jo", "Wu", "Assistant Coach"]])),
        (11, 1, 20, t, roster_payload(20, [[20, "2026-27", 200, "Lou", None, "Head Coach"]])),
    ]
    spark.createDataFrame(stats, schemas.STAT_PAYLOADS).write.parquet(os.path.join(root, "stat_payloads.parquet"))
    spark.createDataFrame(rosters, schemas.ROSTER_PAYLOADS).write.parquet(os.path.join(root, "roster_payloads.parquet"))
    spark.createDataFrame([("AAA", "Alphas"), ("BBB", "Betas")], schemas.TEAM_NAMES) \
        .write.parquet(os.path.join(root, "team_names.parquet"))


def test_weekly_refresh_reruns_and_refuses_rejected_batches(spark, workdir):
    root, work = os.path.join(workdir, "in"), os.path.join(workdir, "wh")
    write_inputs(spark, root)
    as_of = dt.datetime(2026, 1, 2)
    report = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status)
              for r in refresh.weekly_refresh(spark, root, work, batch=1, as_of=as_of).collect()}
    assert len(report) == 29
    assert report[("raw_fact", "loaded_at", "freshness")] == (0, "pass")
    assert report[("stg_fact", "*", "not_negative")] == (0, "pass")
    assert report[("raw_coaches", "coach_id", "unique")] == (0, "pass")
    fact = VersionedTable(spark, os.path.join(work, "raw", "raw_player_stats"))
    names = {r.player_id: r for r in VersionedTable(spark, os.path.join(work, "raw", "raw_players")).read().collect()}
    assert names[1].player_name == 'Ada, "A" Stone' and names[2].nickname is None and names[3].nickname == "  "
    version = fact.current()["version"]
    summary = VersionedTable(spark, os.path.join(work, "models", "team_summary"))
    assert {(r.team_name, r.coach_name) for r in summary.read().collect()} == {("Alphas", "Kim Rao"), ("Betas", None)}

    again = refresh.weekly_refresh(spark, root, work, batch=1, as_of=as_of).collect()
    assert {(r.table_name, r.column_name, r.check_name): (r.failures, r.status) for r in again} == report
    assert VersionedTable(spark, os.path.join(work, "raw", "raw_player_stats")).current()["version"] == version

    with pytest.raises(refresh.RejectedBatch):
        refresh.weekly_refresh(spark, root, work, batch=2, as_of=as_of)
    assert VersionedTable(spark, os.path.join(work, "raw", "raw_player_stats")).current()["version"] == version
    assert summary.read().count() == 2


def test_weekly_refresh_keeps_odd_rows_and_follows_the_lookup(spark, workdir):
    root, work = os.path.join(workdir, "in"), os.path.join(workdir, "wh")
    t = dt.datetime(2026, 1, 1)
    # Made-up players: one without an id, one whose name has a line break.
    rows = [[None, "No Id", None, 10, "AAA", 25.0, 0.75, 20.0, 0.5, 0.3, 0.8, 5, 4, 2, 1, 0, 12, 3],
            [2, "Ben\nOrtiz", "", 10, "AAA", 31.0, 0.5, 10.0, 0.5, 0.3, 0.8, 2, 1, 3, 0, 1, 4, -1]]
    stats = [(i, i, t, "league_player_stats", stats_payload(rows)) for i in (1, 2)]
    rosters = [(10 + i, i, 10, t, roster_payload(10, [[10, "2026-27", 100, "Kim", "Rao", "Head Coach"]])) for i in (1, 2)]
    spark.createDataFrame(stats, schemas.STAT_PAYLOADS).write.parquet(f"{root}/stat_payloads.parquet")
    spark.createDataFrame(rosters, schemas.ROSTER_PAYLOADS).write.parquet(f"{root}/roster_payloads.parquet")
    for batch, name in ((1, "Alphas"), (2, "Aces")):
        spark.createDataFrame([("AAA", name)], schemas.TEAM_NAMES).write.mode("overwrite").parquet(f"{root}/team_names.parquet")
        refresh.weekly_refresh(spark, root, work, batch=batch)
        players = VersionedTable(spark, f"{work}/raw/raw_players").read().collect()
        assert {(p.player_id, p.player_name) for p in players} == {(None, "No Id"), (2, "Ben\nOrtiz")}
        assert VersionedTable(spark, f"{work}/raw/raw_player_stats").read().count() == 2
        assert [r.team_name for r in VersionedTable(spark, f"{work}/raw/team_names").read().collect()] == [name]


def test_an_earlier_week_is_loaded_again(spark, workdir):
    """The warehouse ends up as if the corrected week had come first."""
    t = dt.datetime(2026, 1, 1)
    rosters = [(10 + i, i, 10, t, roster_payload(10, [[10, "2026-27", 100, "Kim", "Rao", "Head Coach"]])) for i in (1, 2)]

    def inputs(root, points):
        # A made-up player whose points of week 1 are corrected, and one whose row never changes.
        def rows(pts):
            return [[1, "Ada", None, 10, "AAA", 25.0, 0.75, 20.0, 0.5, 0.3, 0.8, 5, 4, 2, 1, 0, pts, 3],
                    [2, "Ben", None, 10, "AAA", 31.0, 0.5, 10.0, 0.5, 0.3, 0.8, 2, 1, 3, 0, 1, 4, -1]]

        stats = [(i, i, t, "league_player_stats", stats_payload(rows(p))) for i, p in zip((1, 2), points, strict=True)]
        for name, data, schema in (("stat_payloads", stats, schemas.STAT_PAYLOADS), ("roster_payloads", rosters, schemas.ROSTER_PAYLOADS),
                                   ("team_names", [("AAA", "Alphas")], schemas.TEAM_NAMES)):
            spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    def versions(work):
        return sorted((r.player_id, float(r.pts), r.valid_from, r.valid_to or dt.datetime.max)
                      for r in history.read_history(spark, f"{work}/history").collect())

    inputs(f"{workdir}/late", (12, 15))
    for batch in (1, 2):
        refresh.weekly_refresh(spark, f"{workdir}/late", f"{workdir}/a", batch=batch)
    assert len(versions(f"{workdir}/a")) == 3
    inputs(f"{workdir}/late", (15, 15))
    again = dt.datetime(2025, 10, 19, 6)
    assert refresh.weekly_refresh(spark, f"{workdir}/late", f"{workdir}/a", batch=1, as_of=again).count() == 29
    for batch, as_of in ((1, again), (2, None)):
        refresh.weekly_refresh(spark, f"{workdir}/late", f"{workdir}/b", batch=batch, as_of=as_of)
    assert [v[:2] for v in versions(f"{workdir}/a")] == [(1, 15.0), (2, 4.0)] and versions(f"{workdir}/a") == versions(f"{workdir}/b")
    summary = VersionedTable(spark, f"{workdir}/a/summaries/batch=0001").read().first()
    assert (summary.team_name, float(summary.avg_total_points)) == ("Alphas", 19.0)
    newest = VersionedTable(spark, f"{workdir}/a/raw/raw_player_stats").read()
    assert {r.batch_id for r in newest.collect()} == {2}
