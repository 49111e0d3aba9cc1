"""Plan shape of the main reports: what a large run depends on.

No Python in the hot path, no pair-producing joins, the week filter at the Parquet scan,
keep-first trimmed before its shuffle, and the team summary's weights from a window
rather than a second join.
"""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from statmart import schemas
from statmart.plans import history, models as m, quality, reports


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [reports.team_summary, reports.team_summary_history, reports.player_team,
                                 quality.check_suite_report, history.scd2_snapshot])
def test_no_python_and_no_pair_joins(spark, sf, job):
    text = plan_text(job(spark, sf))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_team_summary_plan(spark, sf):
    text = plan_text(reports.team_summary(spark, sf))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,52)]" in text
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and "Final" in text and partial >= 0
    assert "SortMergeJoin" not in text
    assert text.count("raw_player_stats.parquet]") == 1


def test_leaders_are_cut_before_the_shuffle(spark, sf):
    text = plan_text(reports.player_leaders(spark, sf))
    limits = [part for part in text.split("\n\n") if "WindowGroupLimit" in part and "rank(value" in part]
    assert any("Partial" in part for part in limits)


def test_a_large_team_is_spread_over_partitions(spark):
    """Both sides of the team join are shuffled by team and part, not by team alone."""
    fact = spark.range(1000).selectExpr("id AS player_id", "10L AS team_id")
    teams = spark.createDataFrame([(10, "AAA", 2)], schemas.RAW_TEAMS)
    joined = m.join_teams(fact, teams)
    assert joined.count() == 1000 and joined.where("team_abbreviation = 'AAA'").count() == 1000
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = joined.select("*")._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("hashpartitioning(team_id") - plan.count("team_part") <= 1
