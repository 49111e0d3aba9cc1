"""Landed CSV: splitting, validation, file refusal, selection and lossless round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from statmart import schemas
from statmart.plans import ingest
from statmart.sources import landed
from statmart.sources.store import VersionedTable
from tests.fixtures import fact_row

# Made-up landed lines for the tests; some are deliberately malformed.
COACH_LINES = [
    ("landing/coaches/batch=0053/a.csv", 1, "TEAM,COACH,FIRST,LAST"),
    ("landing/coaches/batch=0053/a.csv", 2, '10,100,"Kim, Jr.","O""Neil"'),
    ("landing/coaches/batch=0053/a.csv", 3, "10,101,,Rao"),
    ("landing/coaches/batch=0053/a.csv", 4, ""),
    ("landing/coaches/batch=0053/b.csv", 1, "team_id,coach_id,first_name,last_name"),
    ("landing/coaches/batch=0053/b.csv", 2, "N/A,102,Jo,Wu"),
    ("landing/coaches/batch=0053/b.csv", 3, "12.0,103,Al"),
    ("landing/coaches/batch=0053/b.csv", 4, "11,104,Al,Ng"),
]


@pytest.fixture()
def coach_lines(spark):
    return spark.createDataFrame(COACH_LINES, schemas.LANDED_LINES)


def test_fields_split_outside_quotes_and_unquote(coach_lines):
    v = landed.validate(landed.data_lines(coach_lines), schemas.COACHES_FEED)
    got = {(r.file_path[-5:], r.line_no): (r.fields, r.reason) for r in v.collect()}
    assert got[("a.csv", 2)] == (["10", "100", "Kim, Jr.", 'O"Neil'], None)
    assert got[("a.csv", 3)] == (["10", "101", None, "Rao"], None)
    assert got[("b.csv", 2)][1] == "type"
    assert got[("b.csv", 3)][1] == "width"
    assert ("a.csv", 4) not in got and ("a.csv", 1) not in got


def test_type_rules(spark):
    lines = spark.createDataFrame([
        ("landing/players/batch=0001/p.csv", 2, "1,Ann,,25.0"),
        ("landing/players/batch=0001/p.csv", 3, "2,Bo,,abc"),
        ("landing/players/batch=0001/p.csv", 4, "+3,Cy,  ,NaN"),
        ("landing/players/batch=0001/p.csv", 5, "4,Di,,12d"),
        ("landing/players/batch=0001/p.csv", 6, "5,Ed,,0x1p3"),
        ("landing/players/batch=0001/p.csv", 7, "6,Flo,,-1.5e1"),
        ("landing/player_stats/batch=0001/f.csv", 2, "1,2,0.5,DNP,0.1,0.2,0.3,1,2,3,4,5,6,-7,"),
        ("landing/player_stats/batch=0001/f.csv", 3, "1,2,0.5,12.5,0.1,0.2,0.3,1.0005,2,3,4,5,6,-7,"),
        ("landing/player_stats/batch=0001/f.csv", 4, "1,2,0.5,12.5,0.1,0.2,0.3,1.125,2,3,4,5,6,-7,2025-10-12 10:00:00"),
    ], schemas.LANDED_LINES)
    players = landed.validate(lines.where(F.col("file_path").contains("/players/")), schemas.PLAYERS_FEED)
    assert [r.reason for r in players.orderBy("line_no").collect()] == [None, "type", None, "type", "type", None]
    fact = landed.validate(lines.where(F.col("file_path").contains("/player_stats/")), schemas.FACT_FEED)
    assert [r.reason for r in fact.orderBy("line_no").collect()] == ["type", "type", None]


def test_csv_load_fails_naming_the_bad_line(spark, coach_lines, monkeypatch):
    monkeypatch.setattr(ingest, "read_table", lambda s, r, n: coach_lines)
    with pytest.raises(ValueError, match=r"b\.csv at line 2"):
        ingest.csv_load(spark, "unused", "coaches", 53)


def test_files_with_bad_lines_are_refused_whole_and_tables_kept(spark, coach_lines, workdir):
    rows, rejected, accepted = ingest.parse_files(coach_lines, "coaches", 53)
    assert sorted(r.coach_id for r in rows.collect()) == [100, 101]
    assert [(r.file_path[-5:], r.line_no, r.reason) for r in rejected.collect()] == [("b.csv", 2, "type")]
    assert accepted.count() == 1
    bad_only = coach_lines.where(F.col("file_path").endswith("b.csv"))
    wh = os.path.join(workdir, "wh")
    VersionedTable(spark, f"{wh}/raw_coaches").write(
        spark.createDataFrame([(9, 900, "Old", "Row", "Head Coach", 1)], schemas.RAW_COACHES))
    ingest.load_raw_tables(spark, bad_only, 53, wh)
    assert [r.coach_id for r in VersionedTable(spark, f"{wh}/raw_coaches").read().collect()] == [900]
    ingest.load_raw_tables(spark, coach_lines, 53, wh)
    got = VersionedTable(spark, f"{wh}/raw_coaches").read()
    assert sorted(r.coach_id for r in got.collect()) == [100, 101]
    assert {r.coach_type for r in got.collect()} == {"Head Coach"}


def test_file_select_matches_the_whole_remainder(spark):
    lines = spark.createDataFrame([
        ("landing/player_stats/batch=0054/part-000.csv", 1, "h"),
        ("landing/player_stats/batch=0054/part-000-copy.csv", 1, "h"),
        ("landing/player_stats/batch=0054/sub/part-001.csv", 1, "h"),
        ("landing/player_stats/batch=0054/part-000.csv.bak", 1, "h"),
        ("landing/player_stats/batch=0055/part-000.csv", 1, "h"),
    ], schemas.LANDED_LINES)
    got = landed.select_files(lines, "landing/player_stats/batch=0054/", r"[^/]*[.]csv")
    assert sorted(r.file_path.rsplit("/", 1)[1] for r in got.collect()) == ["part-000-copy.csv", "part-000.csv"]


def test_csv_round_trip_keeps_values(spark, workdir):
    # Made-up names exercising padding, quotes, commas, tabs, line breaks and Unicode.
    rows = [(1, " pad ", "  ", 20.0, 1), (2, 'a, "b"', None, None, 2), (3, "tab\there", "", 21.5, 3),
            (4, "line\nbreak", "Zoë", float("nan"), 4), (5, "x" * 5000, "ok", 30.0, 5)]
    df = spark.createDataFrame(rows, schemas.RAW_PLAYERS)
    path = os.path.join(workdir, "players")
    landed.write_csv(df, path)
    back = {r.player_id: r for r in landed.read_csv(spark, path, schemas.RAW_PLAYERS).collect()}
    assert back[1].player_name == " pad " and back[1].nickname == "  "
    assert back[2].player_name == 'a, "b"' and back[2].nickname is None and back[2].age is None
    assert back[3].player_name == "tab\there" and back[3].nickname is None
    assert back[4].player_name == "line\nbreak" and back[4].nickname == "Zoë"
    assert back[4].age != back[4].age
    assert len(back[5].player_name) == 5000


def test_landed_files_are_numbered_by_line(spark, workdir):
    folder = os.path.join(workdir, "landing", "teams", "batch=0001")
    os.makedirs(folder)
    with open(os.path.join(folder, "t.csv"), "w", encoding="utf-8") as fh:
        fh.write("TEAM_ID,TEAM_ABBREVIATION\n10,AAA\n20,BBB\n")
    rows = landed.read_landed_files(spark, os.path.join(workdir, "landing")).collect()
    assert [(r.line_no, r.line) for r in sorted(rows, key=lambda r: r.line_no)] == [
        (1, "TEAM_ID,TEAM_ABBREVIATION"), (2, "10,AAA"), (3, "20,BBB")]


def test_csv_fields_of_any_length_and_place(spark):
    long = "x" * 200_000
    # Made-up lines: an empty first field, a long quoted one, and doubled quotes.
    lines = [",100,Kim,Rao", f'1,100,"{long}",Rao', '1,100,"a ""b"", c",', '1,100,"a"b,Rao']
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_path string, line_no long, line string")
    rows = landed.validate(df, schemas.COACHES_FEED).orderBy("line_no").collect()
    assert [r.reason for r in rows] == [None, None, None, "width"]
    assert rows[0].fields == [None, "100", "Kim", "Rao"]
    assert rows[1].fields[2] == long and rows[2].fields[2] == 'a "b", c'


def test_csv_round_trip_to_the_letter(spark, workdir):
    rows = [(1, " padded ", dt.datetime(2026, 1, 1, 1, 2, 3, 123456), 0.1), (None, "a\nb", None, float("nan")),
            (2, 'q "u", v', dt.datetime(2026, 1, 1), None), (3, None, None, 1e300)]
    schema = "id long, name string, at timestamp_ntz, x double"
    df = spark.createDataFrame(rows, schema)
    landed.write_csv(df, f"{workdir}/csv")
    text = "\n".join(r.value for r in spark.read.text(f"{workdir}/csv").collect())
    assert '" padded "' in text and text.count("id,name,at,x") >= 1
    back = landed.read_csv(spark, f"{workdir}/csv", df.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))


def test_a_published_batch_does_not_get_a_file_from_every_task(spark, workdir):
    """Rows are dealt out by batch before they are written, so no task holds rows of all batches."""
    rows = [fact_row(p, 10, "0.5", 10, batch=b, line_no=p) for b in (1, 2) for p in range(1, 9)]
    spark.createDataFrame(rows, schemas.RAW_PLAYER_STATS).repartition(4).write.parquet(f"{workdir}/raw_player_stats.parquet")
    published = ingest.landing_publish(spark, workdir, f"{workdir}/out")
    assert sorted((r.batch_id, r.line_no) for r in published.collect()) == [(b, p) for b in (1, 2) for p in range(1, 9)]
    assert len(published.inputFiles()) == 2
