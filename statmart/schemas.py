"""Column names and types of the raw tables, the staged names and the landing files.

The raw tables carry landing columns (batch, file, line) beside the feed's own columns;
the landed CSV files carry only the feed columns, in this order, because loads map
fields by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
FRACTION = T.DecimalType(6, 3)
MEASURE = T.DecimalType(12, 3)
REAL = T.DoubleType()
TEXT = T.StringType()
STAMP = T.TimestampNTZType()

#: The twelve tracked measures of the fact, in feed order.
FACT_MEASURES = [
    "w_pct", "min", "fg_pct", "fg3_pct", "ft_pct",
    "reb", "ast", "stl", "blk", "tov", "pts", "plus_minus",
]

#: Feed columns of the fact, in landing order.
FACT_COLUMNS = ["player_id", "team_id", *FACT_MEASURES, "loaded_at"]

#: Raw fact column -> staged model name (keys and plus_minus keep their names).
STAGED_NAMES = {
    "w_pct": "win_percentage",
    "min": "minutes_played",
    "fg_pct": "field_goal_pct",
    "fg3_pct": "three_point_pct",
    "ft_pct": "free_throw_pct",
    "reb": "rebounds",
    "ast": "assists",
    "stl": "steals",
    "blk": "blocks",
    "tov": "turnovers",
    "pts": "points",
}

#: The measures that feed the impact score: plus terms, then the minus term.
IMPACT_PLUS = ["points", "rebounds", "assists", "steals", "blocks"]
IMPACT_MINUS = "turnovers"

_FACT_FIELD_TYPES = {
    "player_id": ID, "team_id": ID,
    "w_pct": FRACTION, "min": REAL, "fg_pct": FRACTION, "fg3_pct": FRACTION,
    "ft_pct": FRACTION, "reb": MEASURE, "ast": MEASURE, "stl": MEASURE,
    "blk": MEASURE, "tov": MEASURE, "pts": MEASURE, "plus_minus": MEASURE,
    "loaded_at": STAMP,
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FACT_FEED = _struct([(c, _FACT_FIELD_TYPES[c]) for c in FACT_COLUMNS])
PLAYERS_FEED = _struct([("player_id", ID), ("player_name", TEXT), ("nickname", TEXT), ("age", REAL)])
TEAMS_FEED = _struct([("team_id", ID), ("team_abbreviation", TEXT)])
COACHES_FEED = _struct([("team_id", ID), ("coach_id", ID), ("first_name", TEXT), ("last_name", TEXT)])

RAW_PLAYER_STATS = _struct(
    [(f.name, f.dataType) for f in FACT_FEED.fields]
    + [("batch_id", ID), ("source_file", TEXT), ("line_no", ID)]
)
RAW_PLAYERS = _struct([(f.name, f.dataType) for f in PLAYERS_FEED.fields] + [("line_no", ID)])
RAW_TEAMS = _struct([(f.name, f.dataType) for f in TEAMS_FEED.fields] + [("line_no", ID)])
RAW_COACHES = _struct(
    [(f.name, f.dataType) for f in COACHES_FEED.fields] + [("coach_type", TEXT), ("line_no", ID)]
)
TEAM_NAMES = _struct([("team_abbreviation", TEXT), ("team_name", TEXT)])
LANDED_LINES = _struct([("file_path", TEXT), ("line_no", ID), ("line", TEXT)])
STAT_PAYLOADS = _struct(
    [("payload_id", ID), ("batch_id", ID), ("fetched_at", STAMP), ("endpoint", TEXT), ("payload", TEXT)]
)
ROSTER_PAYLOADS = _struct(
    [("payload_id", ID), ("batch_id", ID), ("team_id", ID), ("fetched_at", STAMP), ("payload", TEXT)]
)

#: Declared schema of every table the library reads by name.
TABLES: dict[str, T.StructType] = {
    "raw_player_stats": RAW_PLAYER_STATS,
    "raw_players": RAW_PLAYERS,
    "raw_teams": RAW_TEAMS,
    "raw_coaches": RAW_COACHES,
    "team_names": TEAM_NAMES,
    "landed_csv_lines": LANDED_LINES,
    "stat_payloads": STAT_PAYLOADS,
    "roster_payloads": ROSTER_PAYLOADS,
}

#: Landing kinds: folder name -> feed schema of its CSV files.
LANDING_KINDS: dict[str, T.StructType] = {
    "player_stats": FACT_FEED,
    "players": PLAYERS_FEED,
    "teams": TEAMS_FEED,
    "coaches": COACHES_FEED,
}

#: Landing kind -> raw table it reloads.
KIND_TABLES = {
    "player_stats": "raw_player_stats",
    "players": "raw_players",
    "teams": "raw_teams",
    "coaches": "raw_coaches",
}

#: Header names of the league statistics payload that become fact, player and team
#: columns (lower-cased on output).
FEED_FIELDS: dict[str, T.DataType] = {
    "player_id": ID, "player_name": TEXT, "nickname": TEXT, "team_id": ID,
    "team_abbreviation": TEXT, "age": REAL,
    **{m: _FACT_FIELD_TYPES[m] for m in FACT_MEASURES},
}

#: Header names of a roster payload's Coaches result set that the staff feed keeps.
STAFF_FIELDS: dict[str, T.DataType] = {
    "team_id": ID, "coach_id": ID, "first_name": TEXT, "last_name": TEXT, "coach_type": TEXT,
}
