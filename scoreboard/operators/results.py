"""Which problems users tried and solved, from raw attempts.

A result is a raw best-score group: one user's attempts at a problem in one exam
or in practice, in one course. It is solved if its best score equals one of the
problem's full marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard import schemas


def user_results(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """Per known user and problem with a full mark: results ``tried`` and ``solved``.

    Results are counted per best score before the full marks are joined, so a
    problem that everyone tries brings few rows to the join.
    """
    groups = submissions.where(F.col("userId").isNotNull()).groupBy(*schemas.SCORE_KEYS).agg(F.max("resultScore").alias("best"))
    counts = groups.groupBy("userId", "problemId", "best").agg(F.count("*").alias("n"))
    marks = problems.where(F.col("defaultScore").isNotNull()).groupBy("problemId").agg(F.collect_set("defaultScore").alias("marks"))
    reached = F.array_contains("marks", F.col("best"))
    return (
        counts.join(marks, "problemId")
        .groupBy("userId", "problemId")
        .agg(F.sum("n").alias("tried"), F.sum(F.when(reached, F.col("n")).otherwise(0)).alias("solved"))
    )
