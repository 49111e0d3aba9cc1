"""Small hand-made tables for the model tests (invented players, teams and coaches)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from statmart import schemas
from statmart.sources.tables import RawTables

T1 = dt.datetime(2025, 10, 12)
T2 = dt.datetime(2025, 10, 19)
T3 = dt.datetime(2025, 10, 26)


def fact_row(player, team, w_pct, minutes, reb=0, ast=0, stl=0, blk=0, tov=0, pts=0,
             loaded_at=T1, batch=1, line_no=1, plus_minus=0):
    def d(v):
        return None if v is None else Decimal(str(v))

    return (player, team, d(w_pct), None if minutes is None else float(minutes), d("0.5"), d("0.3"),
            d("0.8"), d(reb), d(ast), d(stl), d(blk), d(tov), d(pts), d(plus_minus), loaded_at,
            batch, "landing/player_stats/part.csv", line_no)


def base_case(spark, extra_fact=(), extra_coaches=()) -> RawTables:
    """Five players on three teams, two head coaches, a lookup missing one team."""
    facts = [
        fact_row(1, 10, "0.750", 20, reb=5, ast=4, stl=1, blk=0, tov=2, pts=12, line_no=2),
        fact_row(2, 10, "0.500", 10, reb=2, ast=1, stl=0, blk=1, tov=3, pts=4, line_no=3),
        fact_row(3, 20, "0.250", 0, line_no=4),
        fact_row(4, 20, "0.500", 8, reb=1, tov=2, pts=2, line_no=5),
        fact_row(5, 30, "0.000", 0, line_no=6),
        *extra_fact,
    ]
    players = [(1, "Ada Stone", "Ada", 25.0, 1), (2, "Ben Ortiz", None, 31.0, 2),
               (3, "Cy Park", "  ", 22.0, 3), (4, "Dee Lund", "Dee", 28.0, 4),
               (5, "Eli Moss", "Eli", 19.0, 5)]
    teams = [(10, "AAA", 1), (20, "BBB", 2), (30, "CCC", 3)]
    coaches = [(10, 100, "Kim", "Rao", "Head Coach", 1), (20, 200, "Lou", None, "Head Coach", 2),
               *extra_coaches]
    seed = [("AAA", "Alphas"), ("BBB", "Betas")]
    return RawTables(
        fact=spark.createDataFrame(facts, schemas.RAW_PLAYER_STATS),
        players=spark.createDataFrame(players, schemas.RAW_PLAYERS),
        teams=spark.createDataFrame(teams, schemas.RAW_TEAMS),
        coaches=spark.createDataFrame(coaches, schemas.RAW_COACHES),
        seed=spark.createDataFrame(seed, schemas.TEAM_NAMES),
    )
