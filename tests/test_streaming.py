"""Streams: exactly-once arrival of landed files and whole weeks applied in order,
across stops and restarts."""

from __future__ import annotations

import os
import time

from statmart import schemas
from statmart.plans import history
from statmart.streaming import weekly
from statmart.sources import landed
from statmart.sources.store import VersionedTable
from statmart.streaming.arrival import ArrivalIngest, landed_summaries, publish_to_models
from statmart.streaming.commits import CommitLog
from tests.fixtures import T1, T2, T3, base_case, fact_row

FACT_HEADER = "player_id,team_id,w_pct,min,fg_pct,fg3_pct,ft_pct,reb,ast,stl,blk,tov,pts,plus_minus,loaded_at"


def land(root, kind, batch, name, lines, stamp):
    """Write one made-up landed file and give it an arrival time."""
    folder = os.path.join(root, "landing", kind, f"batch={batch:04d}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (stamp, stamp))


def fact_line(player, pts):
    return f"{player},10,0.5,20.0,0.4,0.3,0.8,1.000,2.000,0.000,0.000,1.000,{pts},0.000,"


def test_arrival_ingest_is_exactly_once_across_restarts(spark, workdir):
    incoming = os.path.join(workdir, "in")
    base = int(time.time()) - 1000
    land(incoming, "player_stats", 1, "a.csv", [FACT_HEADER, fact_line(1, "5.000"), "N/A," + fact_line(2, "1")[2:]], base)
    land(incoming, "players", 1, "p.csv", ["PLAYER_ID,NAME,NICK,AGE", "1,Ann,,25"], base + 1)
    released = []
    job = ArrivalIngest(spark, os.path.join(incoming, "landing"), os.path.join(workdir, "out"),
                        os.path.join(workdir, "cp"), on_complete=released.append, files_per_trigger=1)
    job.run()
    assert job.result().count() == 1 and released == []
    # A restart picks up files that landed since, including a copy under a new name.
    land(incoming, "teams", 1, "t.csv", ["TEAM_ID,ABBR", "10,AAA"], base + 2)
    land(incoming, "coaches", 1, "c.csv", ["TEAM_ID,COACH_ID,FIRST,LAST", "10,100,Kim,Rao"], base + 3)
    land(incoming, "player_stats", 1, "a-copy.csv", [FACT_HEADER, fact_line(1, "5.000"), fact_line(3, "7.000"), ""], base + 4)
    land(incoming, "player_stats", 2, "b.csv", [FACT_HEADER, fact_line(4, "2.000")], base + 5)
    job = ArrivalIngest(spark, os.path.join(incoming, "landing"), os.path.join(workdir, "out"),
                        os.path.join(workdir, "cp"), on_complete=released.append, files_per_trigger=2)
    job.run()
    got = sorted((r.file_path.rsplit("/", 1)[1], r.line_no, r.batch_id, r.player_id) for r in job.result().collect())
    assert got == [("a-copy.csv", 2, 1, 1), ("a-copy.csv", 3, 1, 3), ("a.csv", 2, 1, 1), ("b.csv", 2, 2, 4)]
    bad = [(r.file_path.rsplit("/", 1)[1], r.line_no, r.reason) for r in job.quarantined().collect()]
    assert bad == [("a.csv", 3, "type")]
    assert released == [1] and job.released_batches() == [1]
    job.run()
    assert job.result().count() == 4 and released == [1]


def write_weeks(spark, folder, facts):
    df = spark.createDataFrame(facts, schemas.RAW_PLAYER_STATS)
    df.write.partitionBy("batch_id").parquet(folder)
    base = int(time.time()) - 1000
    for name in sorted(os.listdir(folder)):
        if name.startswith("batch_id="):
            b = int(name.split("=")[1])
            for f in os.listdir(os.path.join(folder, name)):
                os.utime(os.path.join(folder, name, f), (base + b, base + b))


FACTS = [
    fact_row(1, 10, "0.7", 20, pts=12, loaded_at=T1, batch=1, line_no=2),
    fact_row(1, 10, "0.7", 20, pts=12, loaded_at=T1, batch=1, line_no=2),
    fact_row(None, 10, "0.7", 0, pts=-1, loaded_at=None, batch=1, line_no=3),
    fact_row(1, 10, "0.7", 20, pts=15, loaded_at=T2, batch=2, line_no=2),
    fact_row(2, None, "0.5", 10, pts=4, loaded_at=T3, batch=2, line_no=3),
    fact_row(1, 10, "0.7", 20, pts=16, loaded_at=T3, batch=3, line_no=2),
]


def test_weekly_streams_match_batch_results(spark, workdir):
    loads = os.path.join(workdir, "loads")
    write_weeks(spark, loads, FACTS)
    counts = weekly.check_counts(spark, loads, os.path.join(workdir, "c"), os.path.join(workdir, "c-cp"))
    got = {r.batch_id: (r.null_player, r.null_team, r.repeated_player, r.negative_rows, r.zero_minutes)
           for r in counts.collect()}
    assert got == {1: (1, 0, 1, 1, 1), 2: (0, 1, 0, 0, 0), 3: (0, 0, 0, 0, 0)}
    monitor = weekly.load_monitor(spark, loads, os.path.join(workdir, "m"), os.path.join(workdir, "m-cp"))
    rows = {r.batch_id: (r.rows, r.unstamped, r.late) for r in monitor.collect()}
    assert rows == {1: (3, 1, 0), 2: (2, 0, 1), 3: (1, 0, 0)}
    snap = weekly.snapshot_stream(spark, loads, os.path.join(workdir, "s"), os.path.join(workdir, "s-cp"))
    fact = spark.createDataFrame(FACTS, schemas.RAW_PLAYER_STATS)
    from statmart.plans import models as m
    from statmart.operators.incremental import scd2_versions
    bulk = scd2_versions(m.weekly_facts(fact).select(*schemas.FACT_COLUMNS, "batch_id"),
                         history.FACT_KEYS, "batch_id", "loaded_at", schemas.FACT_MEASURES)
    assert {tuple(r) for r in snap.collect()} == {tuple(r) for r in bulk.select(*history.SNAPSHOT_COLUMNS).collect()}


def test_rows_of_a_week_that_arrive_after_a_stop_count(spark, workdir):
    """A week cut in two by a stop gives the same results as the whole week at once."""
    loads, whole = os.path.join(workdir, "loads"), os.path.join(workdir, "whole")
    halves = [FACTS[:3], FACTS[3:4], FACTS[4:]]  # the second week is cut
    spark.createDataFrame(FACTS, schemas.RAW_PLAYER_STATS).write.parquet(whole)
    for jobs in ("c", "s"):
        run = {"c": weekly.check_counts, "s": weekly.snapshot_stream}[jobs]
        source = f"{loads}-{jobs}"
        for rows in halves:
            spark.createDataFrame(rows, schemas.RAW_PLAYER_STATS).write.mode("append").parquet(source)
            cut = run(spark, source, f"{workdir}/{jobs}", f"{workdir}/{jobs}-cp")
        once = run(spark, whole, f"{workdir}/{jobs}1", f"{workdir}/{jobs}1-cp")
        assert sorted(map(str, cut.collect())) == sorted(map(str, once.collect()))


def test_a_complete_batch_reaches_the_models_with_all_four_tables(spark, workdir):
    incoming, warehouse = os.path.join(workdir, "in"), os.path.join(workdir, "wh")
    # Made-up lines of one batch.
    lines = {"player_stats": "1,10,0.7,20,0.5,0.3,0.8,5,4,1,0,2,12,3,", "players": "1,Ada Stone,,25",
             "teams": "10,AAA", "coaches": "10,100,Kim,Rao"}
    for i, (kind, line) in enumerate(sorted(lines.items())):
        folder = os.path.join(incoming, "landing", kind, "batch=0001")
        os.makedirs(folder)
        with open(os.path.join(folder, f"{i}.csv"), "w", encoding="utf-8") as f:
            f.write(f"header\n{line}\n")
    seed = spark.createDataFrame([("AAA", "Alphas")], schemas.TEAM_NAMES)
    job = ArrivalIngest(spark, os.path.join(incoming, "landing"), os.path.join(workdir, "out"), os.path.join(workdir, "cp"))
    job.on_complete = publish_to_models(job, warehouse, seed)
    job.run()
    summary = VersionedTable(spark, f"{warehouse}/models/team_summary")
    assert [(r.team_name, r.coach_name) for r in summary.read().collect()] == [("Alphas", "Kim Rao")]
    version = summary.current()["version"]
    job.on_complete(1)  # as after a stop between the models and the record of the release
    assert VersionedTable(spark, f"{warehouse}/models/team_summary").current()["version"] == version


def test_late_files_replace_the_summary_of_their_batch(spark, workdir):
    """Neither the order of arrival, nor stops, nor a file landed twice show in the result."""
    # Made-up files. The second fact file corrects nothing: the first file by name counts.
    files = [("player_stats", 1, "a.csv", [FACT_HEADER, fact_line(1, "5.000"), "N/A," + fact_line(2, "1")[2:]]),
             ("player_stats", 1, "b.csv", [FACT_HEADER, fact_line(1, "99.000"), fact_line(3, "7.000")]),
             ("players", 1, "p.csv", ["ID,NAME,NICK,AGE", "1,Ann,,25"]),
             ("teams", 1, "t.csv", ["ID,ABBR", "10,AAA"]), ("teams", 1, "u.csv", ["ID,ABBR", "10,BBB"]),
             ("coaches", 1, "c.csv", ["TEAM,COACH,FIRST,LAST", "10,100,Kim,Rao"]),
             ("player_stats", 2, "a.csv", [FACT_HEADER, fact_line(4, "2.000")]), ("teams", 2, "t.csv", ["ID,ABBR", "10,AAA"])]
    seed = spark.createDataFrame([("AAA", "Alphas"), ("BBB", "Betas")], schemas.TEAM_NAMES)

    def arrive(name, *stops):
        seen = []
        for at, landing in enumerate(stops):
            for kind, batch, file, lines in landing:
                land(f"{workdir}/{name}", kind, batch, file, lines, int(time.time()) - 900 + at)
            stream = landed.read_landed_files(spark, f"{workdir}/{name}/landing", stream=True, files_per_trigger=3)
            found = landed_summaries(spark, stream, seed, f"{workdir}/{name}/work")
            seen.append([(r.batch_id, r.team_name, r.coach_name, r.total_players, float(r.avg_total_points)) for r in found.collect()])
        return seen

    want = [(1, "Alphas", "Kim Rao", 2, 12.0)]
    assert arrive("once", files) == [want]
    # The batch is released without its first files, which then join it. One lands twice.
    copy = ("player_stats", 1, "a-copy.csv", files[0][3])
    assert arrive("late", files[6:], [*files[1:3], *files[4:6]], [files[0], files[3], copy], []) == [
        [], [(1, "Betas", "Kim Rao", 2, 106.0)], want, want]
    tables = VersionedTable(spark, f"{workdir}/late/work/warehouse/batch=0001/raw_player_stats")
    assert sorted((r.player_id, float(r.pts)) for r in tables.read().collect()) == [(1, 5.0), (3, 7.0)]


def test_merge_stream_equals_the_replay(spark, workdir):
    write_weeks(spark, f"{workdir}/loads", FACTS)
    t = base_case(spark)
    merged = weekly.merge_stream(spark, f"{workdir}/loads", t, f"{workdir}/m", f"{workdir}/m-cp")
    t.fact = spark.createDataFrame(FACTS, schemas.RAW_PLAYER_STATS)
    assert sorted(map(str, merged.collect())) == sorted(map(str, history.merge_replay_closed_form(t, 3).collect()))


def test_weeks_that_arrive_together_store_open_versions_once(spark, workdir):
    write_weeks(spark, f"{workdir}/loads", FACTS)
    weekly.snapshot_stream(spark, f"{workdir}/loads", f"{workdir}/s", f"{workdir}/s-cp")
    stored = VersionedTable(spark, f"{workdir}/s/history/weeks").versions()
    assert [v["meta"]["week"] for v in stored] == [2]


def test_row_checks_stage_only_what_they_read(spark, workdir):
    write_weeks(spark, f"{workdir}/loads", FACTS)
    weekly.check_counts(spark, f"{workdir}/loads", f"{workdir}/c", f"{workdir}/c-cp")
    assert sorted(CommitLog(spark, f"{workdir}/c/staged").read().columns) == sorted(weekly.CHECKED_COLUMNS)
