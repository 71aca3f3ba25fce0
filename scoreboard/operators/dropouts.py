"""Each active user's chance of submitting nothing in the next two weeks.

Time is cut into periods of 14 days that end with the latest day. How users went
on from earlier periods teaches a logistic model of three measures; it is fitted by
Newton's method, one job of sums for each step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.session import materialize

PERIOD = 14
STEPS = 100
#: Attempts that one task counts, about.
TASK_ROWS = 200_000


def cases(attempts: DataFrame, period: int = PERIOD, task_rows: int = TASK_ROWS) -> DataFrame:
    """userId, period (0 is the latest), attempts, active_days, idle_days and whether the user then stopped.

    Distinct attempts are held in memory while they are counted, so the number of
    tasks that count them grows with the attempts.
    """
    rows = attempts.where(F.col("userId").isNotNull()).select("userId", "submitId", F.to_date("submittedAt").alias("day"))
    latest, number = rows.agg(F.max("day"), F.count("*")).first()
    back = F.datediff(F.lit(latest), "day")
    dealt = rows.select("userId", F.floor(back / period).cast("int").alias("period"), "submitId", back.cast("long").alias("back")).repartition(
        number // task_rows + 1, "userId", "period"
    )
    # Attempts and days are made distinct together, which needs no other exchange.
    both = dealt.withColumn("is_day", F.explode(F.array(F.lit(False), F.lit(True))))
    value = F.when(F.col("is_day"), F.col("back")).otherwise(F.col("submitId"))
    distinct = both.select("userId", "period", "is_day", value.alias("value")).distinct()
    found = distinct.groupBy("userId", "period").agg(
        F.count_if(~F.col("is_day")).alias("attempts"),
        F.count_if("is_day").alias("active_days"),
        F.min(F.when(F.col("is_day"), F.col("value"))).alias("back"),
    )
    later = F.lag("period").over(Window.partitionBy("userId").orderBy("period"))
    return found.select(
        "userId",
        "period",
        "attempts",
        "active_days",
        (F.col("back") - F.col("period") * period).cast("long").alias("idle_days"),
        (~later.eqNullSafe(F.col("period") - 1)).alias("stopped"),
    )


def _features() -> list[Column]:
    return [F.lit(1.0), F.log("attempts"), F.col("active_days").cast("double"), F.col("idle_days").cast("double")]


def _score(weights: np.ndarray) -> Column:
    return sum((float(w) * x for w, x in zip(weights, _features())), F.lit(0.0))


def fit(known: DataFrame) -> np.ndarray:
    """Weights that minimise minus the log-likelihood plus half the sum of their squares."""
    features = _features()
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    weights, step, before = np.zeros(len(features)), np.zeros(len(features)), np.inf
    for _ in range(STEPS):
        z = _score(weights + step)
        chance, stopped = 1 / (1 + F.exp(-z)), F.col("stopped").cast("double")
        loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z))) - stopped * z
        sums = known.agg(
            F.sum(loss),
            *[F.sum((chance - stopped) * x) for x in features],
            *[F.sum(chance * (1 - chance) * features[i] * features[j]) for i, j in pairs],
        ).first()
        values = np.array([value or 0.0 for value in sums])
        at = weights + step
        total = values[0] + at @ at / 2
        if total > before + 1e-9 * abs(before) and np.abs(step).max() > 1e-9:
            step /= 2  # too far: try half the way
            continue
        weights, before = at, total
        slope, curve = values[1 : 1 + len(at)] + at, np.eye(len(at))
        for (i, j), value in zip(pairs, values[1 + len(at) :]):
            curve[i, j] += value
            curve[j, i] = curve[i, j]
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-11:
            break
    return weights


def dropout_warnings(attempts: DataFrame, period: int = PERIOD) -> DataFrame:
    """userId, attempts, active_days, idle_days, stop_chance for each user active in the latest period."""
    found = materialize(cases(attempts, period))
    chance = 1 / (1 + F.exp(-_score(fit(found.where("period > 0")))))
    return found.where("period = 0").select("userId", "attempts", "active_days", "idle_days", chance.alias("stop_chance"))
