"""Result-set envelopes: rejection, names, positions and types."""

from __future__ import annotations

import json

from statmart import schemas
from statmart.operators.dedup import keep_first
from statmart.sources import payloads

# A made-up roster response for the test.
ENVELOPE = {"resultSets": [
    {"name": "Other", "headers": ["X"], "rowSet": [[1]]},
    {"name": "Coaches",
     "headers": ["TEAM_ID", "COACH_ID", "FIRST_NAME", "LAST_NAME", "COACH_TYPE"],
     "rowSet": [[10, 100, "Kim", None, "Head Coach"],
                [10, 100, "Kim", "Rao", "Head Coach"],
                [10, 102, "Jo", "Wu", "Assistant Coach"],
                [10, 103, "Al", "Ng", "head coach"]]}]}


def _parsed(spark, bodies):
    rows = [(i, 1, body) for i, body in enumerate(bodies)]
    return payloads.parse_envelopes(spark.createDataFrame(rows, "payload_id long, batch_id long, payload string"))


def test_first_and_named_sets(spark):
    parsed = _parsed(spark, [json.dumps(ENVELOPE)])
    first, _ = payloads.first_result_set(parsed, {"x": schemas.ID}, ["payload_id"])
    assert [r.x for r in first.collect()] == [1]
    staff, rejected = payloads.named_result_sets(parsed, "Coaches", schemas.STAFF_FIELDS, ["payload_id"])
    assert staff.count() == 4 and rejected.count() == 0
    heads = keep_first(staff.where("coach_type = 'Head Coach'"), ["coach_id", "team_id"], ["set_pos", "row_pos"])
    assert [(r.team_id, r.coach_id, r.first_name, r.last_name) for r in heads.collect()] == [(10, 100, "Kim", None)]


def test_rejections_and_empty_sets(spark):
    short = {"resultSets": [{"name": "Coaches", "headers": ["TEAM_ID", "COACH_ID"], "rowSet": [[1]]}]}
    empty = {"resultSets": [{"name": "Coaches", "headers": ["TEAM_ID"], "rowSet": []}]}
    missing = {"resultSets": [{"name": "TeamRoster", "headers": ["A"], "rowSet": [[1]]}]}
    parsed = _parsed(spark, ['{"resultSets": [', json.dumps(short), json.dumps(empty), json.dumps(missing)])
    staff, rejected = payloads.named_result_sets(parsed, "Coaches", schemas.STAFF_FIELDS, ["payload_id"])
    assert staff.count() == 0
    assert {(r.payload_id, r.reason) for r in rejected.collect()} == {(0, "malformed json"), (1, "short row")}


def test_cells_follow_their_own_headers_and_parse_numbers(spark):
    body = {"resultSets": [{"name": "LeaguePlayerStats",
                            "headers": ["team_id", "PLAYER_ID", "AGE", "PTS", "PLAYER_NAME"],
                            "rowSet": [["7", "1300000000001", "25.0", 12.5, "Zoë \"Z\""],
                                       [8, None, 30, "3", None]]}]}
    parsed = _parsed(spark, [json.dumps(body)])
    rows, _ = payloads.first_result_set(parsed, schemas.FEED_FIELDS, ["payload_id"])
    got = [(r.team_id, r.player_id, r.age, float(r.pts), r.player_name) for r in rows.orderBy("row_pos").collect()]
    assert got == [(7, 1300000000001, 25.0, 12.5, 'Zoë "Z"'), (8, None, 30.0, 3.0, None)]


def test_only_whole_json_values_are_valid(spark):
    good = '{"resultSets": []}'
    # Made-up payloads: text after the value, single quotes, two values, nothing, a cut value.
    # Then texts that close what the parser wraps around them, and a value that JSON lacks.
    texts = [good, f" {good}\n", f"{good} trailing", "{'resultSets': []}", f"{good}, {good}", "", None, good[:-1],
             f"{good}]}} trailing", f'{good}, {{"__end": "1"}}]}} trailing', '{"resultSets": [{"rowSet": [[NaN]]}]}', "null", "[]"]
    df = spark.createDataFrame(list(enumerate(texts)), "payload_id long, payload string")
    found = {r.payload_id: r.valid for r in payloads.parse_envelopes(df).collect()}
    assert [found[i] for i in range(len(texts))] == [True, True] + [False] * 11
