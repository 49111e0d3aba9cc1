"""Player counts from stored sketches."""

from __future__ import annotations

from pyspark.sql import functions as F

from statmart.plans import headcount


def test_counts_of_any_weeks_come_from_the_summaries(spark):
    # Made-up weeks: each lists 30,000 players, of which 10,000 are new; one small team.
    weeks = spark.range(3).selectExpr("id + 1 as batch_id").withColumn(
        "player_id", F.explode(F.sequence(F.col("batch_id") * 10_000, F.col("batch_id") * 10_000 + 29_999)))
    large = weeks.withColumn("team_id", F.when(F.col("player_id") % 2 == 0, 1))
    small = spark.createDataFrame([(1, 7, 2), (1, 8, 2), (2, 7, 2), (2, None, 2), (3, 20_000, 2)], "batch_id long, player_id long, team_id long")
    fact = large.unionByName(small)
    found = {(r.batch_id, r.team_id): r.players_to_date for r in headcount.players_to_date(headcount.player_summaries(fact)).collect()}
    assert [found[b, 2] for b in (1, 2, 3)] == [2, 2, 3]
    for b, n in ((1, 30_000), (2, 40_000), (3, 50_000)):
        assert abs(found[b, None] - n - 2) < 0.05 * n and abs(found[b, 1] - n / 2) < 0.025 * n
    # Repeated rows, their order and further weeks change nothing.
    twice = fact.where("batch_id < 3").union(fact.where("batch_id < 3")).repartition(7, "player_id")
    again = headcount.players_to_date(headcount.player_summaries(twice)).collect()
    assert {(r.batch_id, r.team_id): r.players_to_date for r in again} == {k: v for k, v in found.items() if k[0] < 3}
    last = {r.team_id: r.players for r in headcount.players_between(headcount.player_summaries(fact), 2, 3).collect()}
    assert last[2] == 2 and abs(last[None] - 40_001) < 2_000
