"""Trend alerts against a plain comparison of the weekly summaries."""

from __future__ import annotations

from decimal import Decimal

from statmart.plans import reports


def test_trend_alerts_follow_from_the_weekly_summaries(spark, sf0001):
    lines = {(r.batch_id, r.team_name, r.coach_name): (r.win_pct, r.avg_player_impact)
             for r in reports.team_summary_history(spark, sf0001).collect()}
    weeks = sorted({k[0] for k in lines})
    last = dict(zip(weeks[1:], weeks[:-1], strict=True))

    def alerts(*limits):
        found = {}
        for (week, *names), now in lines.items():
            then = lines.get((last.get(week), *names))
            if then is None:
                continue
            moves = [None if a is None or b is None else Decimal(str(a)) - Decimal(str(b)) for a, b in zip(now, then, strict=True)]
            if any(m is not None and abs(m) > Decimal(str(limit)) for m, limit in zip(moves, limits, strict=True)):
                found[week, *names] = [None if m is None else float(m) for m in moves]
        return found

    for limits in ((20, 0.2), (5, 0.05)):
        rows = reports.team_trend_alerts(spark, sf0001, *limits).collect()
        assert {(r.batch_id, r.team_name, r.coach_name): [r.win_pct_change, r.impact_change] for r in rows} == alerts(*limits)
