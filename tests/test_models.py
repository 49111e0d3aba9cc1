"""Hand-computed cases of the star-schema models and the team summary."""

from __future__ import annotations

from decimal import Decimal

from statmart.plans import models as m, reports
from statmart.plans.corrections import changed_figures
from tests.fixtures import T1, base_case, fact_row


def summary(t, grain="player"):
    e = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1)
    rows = m.team_summary(e, t.seed, T1, grain=grain).collect()
    return [(r.team_name, r.coach_name, r.total_players, r.win_pct, r.avg_player_impact,
             r.avg_total_points, r.avg_total_rebounds, r.avg_total_turnovers) for r in rows]


def test_base_case_summary_in_report_order(spark):
    assert summary(base_case(spark)) == [
        (None, None, 1, 0.0, None, Decimal("0.00"), Decimal("0.00"), Decimal("0.00")),
        ("Alphas", "Kim Rao", 2, 62.5, 0.75, Decimal("16.00"), Decimal("7.00"), Decimal("5.00")),
        ("Betas", None, 2, 37.5, 0.13, Decimal("2.00"), Decimal("1.00"), Decimal("2.00")),
    ]


def test_player_on_two_teams_multiplies_rows_at_player_grain(spark):
    t = base_case(spark, extra_fact=[fact_row(1, 20, "0.250", 10, pts=5, line_no=7)])
    by_team = {r[0]: r for r in summary(t)}
    assert by_team["Alphas"][2:6] == (2, 66.67, 0.67, Decimal("28.00"))
    assert by_team["Betas"][2:6] == (3, 31.25, 0.54, Decimal("12.00"))
    by_team = {r[0]: r for r in summary(t, grain="row")}
    assert by_team["Alphas"][2:6] == (2, 62.5, 0.75, Decimal("16.00"))
    assert by_team["Betas"][2:6] == (3, 33.33, 0.31, Decimal("7.00"))


def test_two_head_coaches_give_one_row_each(spark):
    t = base_case(spark, extra_coaches=[(10, 101, "Max", "Ito", "Head Coach", 3)])
    rows = [r for r in summary(t) if r[0] == "Alphas"]
    assert sorted(r[1] for r in rows) == ["Kim Rao", "Max Ito"]
    assert all(r[2:6] == (2, 62.5, 0.75, Decimal("32.00")) for r in rows)
    rows = [r for r in summary(t, grain="row") if r[0] == "Alphas"]
    assert all(r[5] == Decimal("16.00") for r in rows)


def test_weighted_summary_equals_the_paired_rows(spark):
    """The summary's weights reproduce aggregates over the explicit player-team pairs."""
    t = base_case(spark, extra_fact=[fact_row(1, 20, "0.250", 10, pts=5, line_no=7)],
                  extra_coaches=[(10, 101, "Max", "Ito", "Head Coach", 3)])
    e = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1)
    pairs = m.player_team(e, t.seed)
    fast = {(r.team_name, r.coach_name): r.avg_total_points for r in m.team_summary(e, t.seed, T1).collect()}
    slow = {(r.team_name, r.coach_name): r["s"] for r in
            pairs.groupBy("team_name", "coach_name").agg({"points": "sum"}).withColumnRenamed("sum(points)", "s").collect()}
    assert {k: float(v) for k, v in fast.items()} == {k: float(v) for k, v in slow.items()}


def test_first_row_per_key_by_line_and_nulls_group(spark):
    t = base_case(spark, extra_fact=[
        fact_row(1, 10, "0.100", 5, pts=99, line_no=9),
        fact_row(None, None, "0.200", 5, line_no=20),
        fact_row(None, None, "0.300", 5, line_no=10),
    ])
    week = {(r.player_id, r.team_id): r for r in m.week_fact(t.fact, 1).collect()}
    assert week[(1, 10)].pts == Decimal("12.000")
    assert week[(None, None)].w_pct == Decimal("0.300")
    assert len(week) == 6


def test_nickname_flag_labels_start_with_a_space(spark):
    t = base_case(spark)
    players = t.players.union(spark.createDataFrame([(6, "Fay Tab", "\t", 20.0, 6)], t.players.schema))
    flags = {r.player_id: r.nickname_flag for r in m.nickname_flag(players, T1).collect()}
    assert flags == {1: " Has Nickname", 2: " No Nickname", 3: " No Nickname",
                     4: " Has Nickname", 5: " Has Nickname", 6: " Has Nickname"}


def test_rates_guard_zero_negative_and_nan_minutes(spark):
    t = base_case(spark, extra_fact=[fact_row(7, 10, "0.1", float("nan"), pts=3, line_no=8),
                                     fact_row(8, 10, "0.1", -1, pts=3, line_no=9)])
    rows = {r.player_id: r for r in m.per_minute_rates(m.week_fact(t.fact, 1)).collect()}
    assert rows[1].points_per_minute == 0.6
    assert rows[3].points_per_minute is None
    assert rows[7].points_per_minute is None
    assert rows[8].points_per_minute is None


def test_coach_name_is_null_when_a_part_is_null(spark):
    names = {r.coach_id: r.coach_name for r in m.staged_coaches(base_case(spark).coaches).collect()}
    assert names == {100: "Kim Rao", 200: None}


def test_summary_holds_one_row_per_group_in_memory(spark):
    """Players are counted while rows are sorted by player, not in a table of all players of a task."""
    t = base_case(spark)
    enriched = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1)
    plan = m.team_summary(enriched, t.seed, T1, ordered=False)._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate(keys=" in line]
    assert grouped and not any("player_id" in line.split("functions=")[0] for line in grouped)


def test_enrichment_joins_stored_rows_twice(spark):
    """Both team dimensions are one side of one join, so each is sent out once."""
    t = base_case(spark)
    plan = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1)._jdf.queryExecution().executedPlan().toString()
    assert sum("Join" in line and "LeftOuter" in line for line in plan.splitlines()) == 2


def test_teams_without_an_abbreviation_or_a_coach_keep_what_they_have(spark):
    t = base_case(spark, extra_fact=[fact_row(6, 40, "0.5", 10, line_no=7), fact_row(7, None, "0.5", 10, line_no=8)],
                  extra_coaches=[(40, 400, "Max", "Ito", "Head Coach", 3), (None, 500, "Pat", "Low", "Head Coach", 4)])
    rows = m.enriched_week(t.fact, t.players, t.teams, t.coaches, 1).collect()
    assert {(r.player_id, r.team_abbreviation, r.coach_name) for r in rows if r.player_id >= 5} == {
        (5, "CCC", None), (6, None, "Max Ito"), (7, None, None)}


def test_parts_follow_the_size_of_the_table(spark):
    rows = spark.range(1000, numPartitions=3).withColumnRenamed("id", "player_id")
    more = spark.range(4000, numPartitions=12).withColumnRenamed("id", "player_id")
    assert m.by_player(more).rdd.getNumPartitions() == 4 * m.by_player(rows).rdd.getNumPartitions()


def test_weekly_rows_stay_where_they_were_dealt_out_by_player(spark, sf0001):
    plan = reports.team_summary_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "player_id" in line]
    assert sum("REPARTITION_BY_NUM" in line for line in dealt) == 1
    assert not any("batch_id" in line for line in dealt)


def test_summary_sorts_rows_by_player_once(spark, sf0001):
    plan = reports.team_summary_history(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if " Window [" in line and "__salt" in line]
    assert len(windows) == 1


def test_published_and_corrected_figures_read_the_fact_once(spark, tmp_path):
    t = base_case(spark, extra_fact=[fact_row(1, 10, "0.750", 20, pts=14, line_no=9)])
    t.fact.write.parquet(f"{tmp_path}/fact")
    stored = spark.read.schema(t.fact.schema).parquet(f"{tmp_path}/fact")
    changed = changed_figures(stored, t.players, t.teams, t.coaches, t.seed)
    assert changed._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {(r.team_name, r.measure) for r in changed.collect()} >= {("Alphas", "avg_total_points")}
