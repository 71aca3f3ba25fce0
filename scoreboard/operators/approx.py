"""Approximate leaderboard statistics for very many users.

Both functions use Spark's mergeable quantile sketch (``percentile_approx``):
each task summarises its users, the summaries merge, and only a fixed number
of cut-off values (never the users) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.session import materialize

# Relative rank error of the sketch is 1 / ACCURACY.
ACCURACY = 10_000
# Grid of quantiles used to estimate ranks: steps of 1 / RANK_GRID.
RANK_GRID = 1_000


def score_quantiles(totals: DataFrame, probabilities: Sequence[float], score: str = "score") -> DataFrame:
    """One row per probability p: p and a total at that percentile.

    The total is a value that occurs among the users, chosen with a rank
    error of at most n / ACCURACY.
    """
    ps = [float(p) for p in probabilities]
    cut = totals.agg(F.percentile_approx(F.col(score), F.array(*[F.lit(p) for p in ps]), ACCURACY).alias("v"))
    return cut.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("score"))).alias("q")
    ).select(F.col("q.p").cast(T.DoubleType()).alias("p"), F.col("q.score").cast(T.LongType()).alias(score))


def approx_rank(totals: DataFrame, score: str = "score", name: str = "approx_rank") -> DataFrame:
    """Add an estimated rank within n / 100 of ``1 + users with a higher score``.

    The sketch gives the totals at quantiles k / RANK_GRID. A user's rank is
    estimated from the largest quantile level whose total does not exceed the
    user's, so equal totals share an estimate and a higher total never gets a
    larger one. Per row this is a binary search among the cut-offs (Spark's
    ``Bucketizer``); no join and no sort of the users is needed. The error is
    at most n / RANK_GRID + n / ACCURACY.
    """
    levels = [k / RANK_GRID for k in range(1, RANK_GRID + 1)]
    totals = materialize(totals)  # the cut-offs and the result both read them
    summary = totals.where(F.col(score).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(score), F.array(*[F.lit(p) for p in levels]), ACCURACY).alias("v"),
    ).first()
    n = int(summary["n"])
    if n == 0:
        return totals.withColumn(name, F.lit(None).cast(T.LongType()))
    cuts = [float(v) for v in summary["v"]]
    # Highest level reached at each distinct cut-off value.
    level_at = {}
    for level, value in zip(levels, cuts):
        level_at[value] = level
    bounds = sorted(level_at)
    splits = [float("-inf"), *bounds, float("inf")]
    below = [0.0, *[level_at[b] for b in bounds]]
    bucketed = Bucketizer(splits=splits, inputCol="_score", outputCol="_bucket", handleInvalid="keep").transform(
        totals.withColumn("_score", F.col(score).cast(T.DoubleType()))
    )
    share = F.element_at(F.array(*[F.lit(x) for x in below]), F.col("_bucket").cast(T.IntegerType()) + 1)
    estimate = F.lit(1) + F.round(F.lit(float(n)) * (F.lit(1.0) - share)).cast(T.LongType())
    clamped = F.least(F.greatest(estimate, F.lit(1).cast(T.LongType())), F.lit(n).cast(T.LongType()))
    return bucketed.withColumn(
        name, F.when(F.col(score).isNull(), F.lit(n).cast(T.LongType())).otherwise(clamped)
    ).drop("_score", "_bucket")
