"""Star-schema models: weekly fact, dimensions, staging, enrichment and the team summary.

Every function takes DataFrames and returns a lazy DataFrame. Only enrichment sends the small
team dimensions to every executor; the other joins carry no hints: the dimensions grow with
the data, so Spark broadcasts a side only when its measured size is under the session's
threshold and shuffles otherwise; adaptive execution splits skewed partitions (the unattached
pool holds a large share of rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statmart import schemas
from statmart.functions.columns import (
    full_name,
    impact_score,
    is_blank,
    moment,
    per_unit,
    rounded_ratio,
    rounded_sum,
)
from statmart.operators.dedup import keep_first

HEAD_COACH = "Head Coach"

ENRICHED_COLUMNS = [
    "player_id", "player_name", "team_id", "team_abbreviation", "coach_id", "coach_name",
    "win_percentage", "minutes_played", "field_goal_pct", "three_point_pct", "free_throw_pct",
    "rebounds", "assists", "steals", "blocks", "turnovers", "points", "plus_minus", "loaded_at",
]

#: Types of the names that enrichment adds; the other columns keep those of the fact.
_NAME_TYPES = {"player_name": schemas.TEXT, "team_abbreviation": schemas.TEXT, "coach_id": schemas.ID, "coach_name": schemas.TEXT}
_STAGED_TYPES = {schemas.STAGED_NAMES.get(f.name, f.name): f.dataType for f in schemas.FACT_FEED.fields}
ENRICHED_SCHEMA = T.StructType([T.StructField(c, (_NAME_TYPES | _STAGED_TYPES)[c]) for c in ENRICHED_COLUMNS])

PER_MINUTE_CARRIED = [
    "player_id", "team_id", "team_abbreviation", "minutes_played", "win_percentage",
    "points", "assists", "steals", "blocks", "turnovers", "rebounds",
]

#: Rate column -> measure it divides by minutes played (turnovers get no rate).
RATES = {
    "points_per_minute": "points",
    "rebounds_per_minute": "rebounds",
    "assists_per_minute": "assists",
    "steals_per_minute": "steals",
    "blocks_per_minute": "blocks",
}

PLAYER_TEAM_COLUMNS = [
    "player_id", "team_id", "team_abbreviation", "team_name", "coach_name",
    "minutes_played", "win_percentage", "points", "assists", "steals", "blocks",
    "turnovers", "rebounds", "player_impact_score", "loaded_at",
]

#: Summary total column -> measure it sums.
TOTALS = {
    "avg_total_points": "points",
    "avg_total_rebounds": "rebounds",
    "avg_total_assists": "assists",
    "avg_total_steals": "steals",
    "avg_total_blocks": "blocks",
    "avg_total_turnovers": "turnovers",
}

SUMMARY_KEYS = ["team_name", "coach_name"]

#: Scale at which per-minute scores enter exact means.
SCORE_SCALE = 12
_SCORE_DEC = T.DecimalType(30, SCORE_SCALE)


def _stamp(as_of: dt.datetime) -> Column:
    return moment(as_of)


# ---------------------------------------------------------------- weekly fact and dims

def week_fact(fact: DataFrame, batch: int) -> DataFrame:
    """F(B): rows of batch B, the first (lowest line_no) per (player_id, team_id).

    NULL keys count as equal. The batch filter reaches the Parquet scan.
    """
    return keep_first(
        fact.where(F.col("batch_id") == F.lit(batch)),
        ["player_id", "team_id"],
        ["line_no", "source_file"],
    )


def weekly_facts(fact: DataFrame, through: int | None = None) -> DataFrame:
    """F(b) of every batch b (up to ``through``) at once, keyed by batch_id as well."""
    rows = fact if through is None else fact.where(F.col("batch_id") <= F.lit(through))
    return keep_first(rows, ["batch_id", "player_id", "team_id"], ["line_no", "source_file"])


#: Parts that each input split of the fact is dealt into by ``by_player``.
PARTS_PER_SPLIT = 8


def by_player(fact: DataFrame) -> DataFrame:
    """Stored fact rows dealt out by player, in parts whose number follows the size of the table.

    Weekly rows and player windows work within these parts, so neither the size of an input split
    nor a fixed number of shuffle partitions sets how many rows a task sorts.
    """
    return fact.repartition(PARTS_PER_SPLIT * fact.rdd.getNumPartitions(), "player_id")


def first_players(players: DataFrame) -> DataFrame:
    """Player dimension: the first row (lowest line_no) per player_id."""
    return keep_first(players, ["player_id"], ["line_no"])


def first_teams(teams: DataFrame) -> DataFrame:
    """Team dimension: the first row (lowest line_no) per team_id."""
    return keep_first(teams, ["team_id"], ["line_no"])


def head_coach_rows(coaches: DataFrame) -> DataFrame:
    """Staff rows whose coach_type is exactly 'Head Coach' (case and spaces count)."""
    return coaches.where(F.col("coach_type") == F.lit(HEAD_COACH))


def dim_coaches(coaches: DataFrame) -> DataFrame:
    """Head-coach dimension: first row per (coach_id, team_id), NULLs equal."""
    first = keep_first(head_coach_rows(coaches), ["coach_id", "team_id"], ["line_no"])
    return first.select("team_id", "coach_id", "first_name", "last_name")


# ---------------------------------------------------------------- staging

def stage_fact(fact_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Staged fact: keys, renamed measures, plus_minus and loaded_at (values unchanged)."""
    cols = [F.col(c).alias(schemas.STAGED_NAMES.get(c, c)) for c in schemas.FACT_COLUMNS]
    return fact_rows.select(*(keep or []), *cols)


def stg_player_stats(fact: DataFrame, batch: int) -> DataFrame:
    """Every raw fact row of batch B, repeats included, with staged names."""
    return stage_fact(fact.where(F.col("batch_id") == F.lit(batch)))


def stg_players(players: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every raw player row with the query time as loaded_at."""
    return players.select("player_id", "player_name", "nickname", "age", _stamp(as_of).alias("loaded_at"))


def stg_teams(teams: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every raw team row with the query time as loaded_at."""
    return teams.select("team_id", "team_abbreviation", _stamp(as_of).alias("loaded_at"))


def staged_coaches(coaches: DataFrame) -> DataFrame:
    """Head coaches with ``coach_name`` = first || ' ' || last (NULL if a part is NULL)."""
    return dim_coaches(coaches).select(
        "team_id", "coach_id", full_name("first_name", "last_name").alias("coach_name")
    )


def stg_coaches(coaches: DataFrame, as_of: dt.datetime) -> DataFrame:
    return staged_coaches(coaches).withColumn("loaded_at", _stamp(as_of))


def nickname_flag(players: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Flag per player row: ' No Nickname' for NULL or blank, else ' Has Nickname'.

    Both labels begin with a space; downstream reports match on these exact strings.
    """
    flag = F.when(is_blank("nickname"), F.lit(" No Nickname")).otherwise(F.lit(" Has Nickname"))
    return players.select(
        "player_id", "player_name", "nickname", flag.alias("nickname_flag"),
        _stamp(as_of).alias("queried_at"),
    )


# ---------------------------------------------------------------- enrichment

def join_players(fact_rows: DataFrame, players: DataFrame) -> DataFrame:
    """Fact rows with player_name from the player dimension (many rows to one)."""
    return fact_rows.join(first_players(players).select("player_id", "player_name"), "player_id", "left")


#: One team may hold a large share of all rows. Its players are spread over so many parts,
#: and the team dimensions, which are small beside the fact, are repeated for each part.
TEAM_PARTS = 16


def _parted(fact_rows: DataFrame) -> DataFrame:
    return fact_rows.withColumn("team_part", F.pmod(F.xxhash64("player_id"), F.lit(TEAM_PARTS)).cast("int"))


def _join_by_team(parted: DataFrame, dimension: DataFrame) -> DataFrame:
    parts = F.explode(F.sequence(F.lit(0), F.lit(TEAM_PARTS - 1))).alias("team_part")
    return parted.join(dimension.select("*", parts), ["team_id", "team_part"], "left")


def join_teams(fact_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Fact rows with team_abbreviation from the team dimension (many rows to one)."""
    return _join_by_team(_parted(fact_rows), _abbreviations(teams)).drop("team_part")


def _abbreviations(teams: DataFrame) -> DataFrame:
    return first_teams(teams).select("team_id", "team_abbreviation")


def _team_names(teams: DataFrame, coaches: DataFrame) -> DataFrame:
    """Abbreviation and head coaches of every team: a row per coach, or one without."""
    return _abbreviations(teams).join(staged_coaches(coaches).hint("shuffle_hash"), "team_id", "full")


def join_coaches(fact_rows: DataFrame, coaches: DataFrame) -> DataFrame:
    """Fact rows with coach_id and coach_name, one row per head coach of the team."""
    return _join_by_team(_parted(fact_rows), staged_coaches(coaches)).drop("team_part")


def enrich(fact_rows: DataFrame, players: DataFrame, teams: DataFrame, coaches: DataFrame,
           keep: list[str] | None = None) -> DataFrame:
    """Deduplicated fact rows with player, team and head-coach names (staged names).

    Unmatched rows stay and NULL keys never match. ``keep`` carries extra columns such
    as batch_id in front. Both team dimensions are joined with each other first and sent to
    every executor: they hold about one row for a thousand of the fact, which so is not dealt
    out by team, where one team may hold a large share of all rows.
    """
    staged = stage_fact(fact_rows, keep)
    joined = join_players(staged, players).join(F.broadcast(_team_names(teams, coaches)), "team_id", "left")
    return joined.select(*(keep or []), *ENRICHED_COLUMNS)


def enriched_week(fact: DataFrame, players: DataFrame, teams: DataFrame, coaches: DataFrame,
                  batch: int) -> DataFrame:
    """E(B): the enriched rows of week B."""
    return enrich(week_fact(fact, batch), players, teams, coaches)


def score_column() -> Column:
    return impact_score(schemas.IMPACT_PLUS, schemas.IMPACT_MINUS, "minutes_played")


def stats_per_min(enriched: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per enriched row: carried columns, five per-minute rates and the score."""
    rates = [per_unit(m, "minutes_played").alias(r) for r, m in RATES.items()]
    return enriched.select(
        *(keep or []), *PER_MINUTE_CARRIED, *rates,
        score_column().alias("player_impact_score"), "loaded_at",
    )


def per_minute_rates(fact_rows: DataFrame) -> DataFrame:
    """Rates per (player_id, team_id) row of a raw weekly fact (raw measure names)."""
    raw_name = {staged: raw for raw, staged in schemas.STAGED_NAMES.items()}
    return fact_rows.select(
        "player_id", "team_id",
        *[per_unit(raw_name[m], "min").alias(r) for r, m in RATES.items()],
    )


def raw_impact_score(fact_rows: DataFrame) -> DataFrame:
    """Impact score per (player_id, team_id) row of a raw weekly fact."""
    score = impact_score(["pts", "reb", "ast", "stl", "blk"], "tov", "min")
    return fact_rows.select("player_id", "team_id", score.alias("player_impact_score"))


def with_team_name(enriched: DataFrame, seed: DataFrame) -> DataFrame:
    """Each row paired with every lookup row of exactly its abbreviation (else NULL)."""
    return enriched.join(seed.select("team_abbreviation", "team_name"), "team_abbreviation", "left")


def join_metric(enriched: DataFrame, scores: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each enriched row with every score row of the same player (team and coach ignored).

    The player-team model joins on the player alone, so a player with k rows yields
    k * k rows.
    """
    k = keep or []
    s = scores.select(*k, "player_id", F.col("team_id").alias("score_team_id"), "player_impact_score")
    return enriched.join(s, [*k, "player_id"], "left")


def player_team(enriched: DataFrame, seed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Player rows with team name, coach name and the score joined on player alone."""
    k = keep or []
    scores = stats_per_min(enriched, k)
    paired = join_metric(with_team_name(enriched, seed), scores, k)
    return paired.select(*k, *PLAYER_TEAM_COLUMNS)


# ---------------------------------------------------------------- team summary

#: NULL-player rows are spread over this many window partitions (they need no weights).
NULL_SPREAD = 1024


def weighted_rows(enriched: DataFrame, seed: DataFrame, grain: str, keep: list[str]) -> DataFrame:
    """Rows of the summary's input with the weights that stand for the score join.

    With ``grain='player'`` each enriched row stands for k rows of the player-team
    model (k = the player's enriched rows that week) whose scores are all of the
    player's scores; the weight k and the player's score sum and count reproduce every
    mean and sum of the paired rows exactly without building the pairs.
    ``grain='row'`` uses each row's own score once. ``counted`` marks one row of each player
    in a group, so that groups count players without a further aggregation.

    A week holds at most one row per player and team, so a player's window is bounded by
    his teams and their head coaches; rows without a player are spread by their team,
    since they keep weight 1 and a NULL score. All windows share one order, so rows are sorted
    by player once, and rows that are already dealt out by player stay where they are.
    """
    if grain not in ("player", "row"):
        raise ValueError("grain must be 'player' or 'row'")
    # An abbreviation with several names repeats its rows; only the first repeat has a score to give.
    nth = F.row_number().over(Window.partitionBy("team_abbreviation").orderBy("team_name"))
    named = enriched.join(seed.select("team_abbreviation", "team_name", nth.alias("__nth")), "team_abbreviation", "left")
    missing = F.col("player_id").isNull()
    salt = F.when(missing, F.pmod(F.xxhash64("team_id"), F.lit(NULL_SPREAD))).otherwise(F.lit(0))
    score = score_column().cast(_SCORE_DEC)
    player = [*keep, "player_id", "__salt"]
    scored = named.select("*", salt.alias("__salt"), score.alias("__score"))
    in_order = Window.partitionBy(*player).orderBy(*SUMMARY_KEYS)
    group = F.struct(*SUMMARY_KEYS)
    counted = ~missing & ~group.eqNullSafe(F.lag(group).over(in_order))
    if grain == "row":
        k, total, n = F.lit(1), F.col("__score"), F.col("__score").isNotNull().cast("long")
    else:
        own = F.coalesce("__nth", F.lit(1)) == 1
        w = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        k = F.when(missing, F.lit(1)).otherwise(F.count_if(own).over(w))
        total = F.when(~missing, F.sum(F.when(own, F.col("__score"))).over(w))
        n = F.when(missing, F.lit(0)).otherwise(F.count(F.when(own, F.col("__score"))).over(w))
    return scored.select("*", counted.alias("counted"), k.cast("long").alias("k"), total.alias("score_sum"),
                         n.cast("long").alias("score_n")) \
        .drop("__nth", "__salt", "__score")


def summarize(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Exact team summary of weighted rows (see ``weighted_rows``).

    A hot group is combined map-side.
    """
    k = F.col("k")
    w = F.col("win_percentage")
    groups = rows.groupBy(*keys).agg(
        F.count_if("counted").alias("total_players"),
        F.sum(w * k).alias("win_sum"),
        F.sum(F.when(w.isNotNull(), k)).alias("win_n"),
        F.sum("score_sum").alias("imp_sum"),
        F.sum("score_n").alias("imp_n"),
        *[F.sum(F.col(m) * k).alias(m) for m in TOTALS.values()],
    )
    return groups.select(
        *keys,
        F.col("total_players").cast("long").alias("total_players"),
        rounded_ratio(F.col("win_sum"), F.col("win_n"), 3, 2, factor=100).alias("win_pct"),
        rounded_ratio(F.col("imp_sum"), F.col("imp_n"), SCORE_SCALE, 2).alias("avg_player_impact"),
        *[rounded_sum(F.col(m)).alias(out) for out, m in TOTALS.items()],
    )


def summary_order() -> list[Column]:
    """Report order: impact descending with NULL first, then team and coach name."""
    return [
        F.col("avg_player_impact").desc_nulls_first(),
        F.col("team_name").asc_nulls_first(),
        F.col("coach_name").asc_nulls_first(),
    ]


def team_summary(enriched: DataFrame, seed: DataFrame, as_of: dt.datetime,
                 grain: str = "player", keep: list[str] | None = None, ordered: bool = True) -> DataFrame:
    """The team summary mart per (team_name, coach_name), NULL a group value.

    total_players: distinct players; win_pct: 100 * mean win percentage; impact: mean
    score; avg_total_*: sums (the mart's column names, kept for its readers). Rounded to 2 places, halves away
    from zero, from exact values. Ordered by impact (NULL first), then names.
    """
    k = keep or []
    rows = weighted_rows(enriched, seed, grain, k)
    out = summarize(rows, [*k, *SUMMARY_KEYS]).withColumn("loaded_at", _stamp(as_of))
    if ordered:
        out = out.orderBy(*[F.col(c).asc() for c in k], *summary_order())
    return out
