"""Times given as Python values mean the same wherever the job is started."""

from __future__ import annotations

import datetime as dt
import time

from statmart.functions.columns import moment
from statmart.plans import history, reports


def test_times_do_not_follow_the_machines_zone(spark, sf0001, monkeypatch):
    at = dt.datetime(2026, 7, 1, 0, 30, 0, 250)

    def results():
        return [
            spark.range(1).select(moment(at).cast("string")).first()[0],
            str(reports.stg_teams(spark, sf0001).selectExpr("max(loaded_at)").first()[0]),
            history.incremental_filter(spark, sf0001).count(),
        ]

    there = results()
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert results() == there and there[0] == "2026-07-01 00:30:00.00025"
    finally:
        monkeypatch.undo()
        time.tzset()
