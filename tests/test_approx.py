"""Approximate ranks and cut-offs stay within one percent of the user count."""

from __future__ import annotations

from pyspark.sql import functions as F

from scoreboard.operators import approx, ranking


def _totals(spark):
    # Made-up totals: a heavy tie at 0 and a long tail.
    return spark.range(0, 20000).select(
        F.col("id").alias("userId"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise((F.col("id") * 7919) % 5003).cast("bigint").alias("score"),
    )


def test_approx_rank_within_one_percent_and_monotone(spark):
    totals = _totals(spark)
    n = totals.count()
    exact = ranking.competition_rank(totals, "score", "rank")
    both = approx.approx_rank(exact, "score").collect()
    worst = max(abs(r["approx_rank"] - r["rank"]) for r in both)
    assert worst <= 0.01 * n
    by_score = {}
    for r in both:
        by_score.setdefault(r["score"], set()).add(r["approx_rank"])
    assert all(len(v) == 1 for v in by_score.values())
    ordered = sorted((s, next(iter(v))) for s, v in by_score.items())
    assert all(a[1] >= b[1] for a, b in zip(ordered, ordered[1:]))


def test_quantiles_meet_the_rank_bounds(spark):
    totals = _totals(spark)
    values = [r["score"] for r in totals.collect()]
    n = len(values)
    present = set(values)
    for row in approx.score_quantiles(totals, [0.5, 0.9, 0.99]).collect():
        p, s = row["p"], row["score"]
        assert s in present
        assert sum(1 for v in values if v < s) <= p * n + 0.01 * n
        assert sum(1 for v in values if v <= s) >= p * n - 0.01 * n


def test_empty_leaderboard(spark):
    empty = spark.createDataFrame([], "userId BIGINT, score BIGINT")
    assert approx.approx_rank(empty).count() == 0
    assert approx.score_quantiles(empty, [0.5]).count() == 0
