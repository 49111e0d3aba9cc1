"""Roster timeline."""

from __future__ import annotations

import pytest

from statmart.plans.stints import stints


@pytest.mark.parametrize(("gap", "want"), [
    (0, {(1, 1, 1, 1, 0), (1, 3, 3, 1, 1), (1, 9, 9, 1, 0), (2, 3, 4, 2, 1)}),
    (1, {(1, 1, 3, 2, 1), (1, 9, 9, 1, 0), (2, 3, 4, 2, 1)}),
    (2, {(1, 1, 9, 3, 1), (2, 3, 4, 2, 1)}),
])
def test_spells_end_after_more_missed_weeks_than_allowed(spark, gap, want):
    # Made-up weeks 1, 2, 3, 4, 5 and 9 were loaded; week 3 lists the player with two teams.
    rows = [(1, 7, 1), (1, 7, 1), (2, None, 1), (3, 7, 1), (3, 7, 2), (4, 7, 2), (5, 7, None), (9, 7, 1)]
    fact = spark.createDataFrame(rows, "batch_id long, player_id long, team_id long")
    found = stints(fact, gap).collect()
    assert {(r.team_id, r.first_batch, r.last_batch, r.weeks, r.shared_weeks) for r in found} == want
    assert len(found) == len(want)
