"""How well each exam problem tells strong users from weak ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard import schemas


def exam_item_analysis(submissions: DataFrame) -> DataFrame:
    """examId, problemId, takers, tried, mean_points, discrimination.

    ``discrimination`` is the correlation, over everyone who took the exam, of the
    points on a problem with those on the rest of the exam. It follows from sums
    over the rows that exist; nobody's untried problems are ever listed. Sums are
    exact decimals, so equal points for everyone give NULL and not rounding noise.
    """
    in_exam = submissions.where((F.col("examId") != schemas.PRACTICE_EXAM_ID) & F.col("userId").isNotNull())
    best = in_exam.groupBy(*schemas.SCORE_KEYS).agg(F.coalesce(F.max("resultScore"), F.lit(schemas.UNGRADED_SCORE)).alias("best"))
    points = best.groupBy("examId", "userId", "problemId").agg(F.sum("best").alias("x"))
    totals = points.groupBy("examId", "userId").agg(F.sum("x").alias("t"))

    def exact(value: Column) -> Column:
        return F.sum(value.cast("decimal(18,0)")).cast("decimal(19,0)")

    x, t = F.col("x"), F.col("t")
    exams = totals.groupBy("examId").agg(F.count("*").alias("takers"), exact(t).alias("st"), exact(t * t).alias("stt"))
    items = points.join(totals, ["examId", "userId"]).groupBy("examId", "problemId").agg(
        F.count("*").alias("tried"), exact(x).alias("sx"), exact(x * x).alias("sxx"), exact(x * t).alias("sxt")
    )
    n, sx, sy = F.col("takers").cast("decimal(12,0)"), F.col("sx"), F.col("st") - F.col("sx")
    sxy, syy = F.col("sxt") - F.col("sxx"), F.col("stt") - 2 * F.col("sxt") + F.col("sxx")
    shared, own, rest = n * sxy - sx * sy, n * F.col("sxx") - sx * sx, n * syy - sy * sy
    correlation = shared.cast("double") / (F.sqrt(own.cast("double")) * F.sqrt(rest.cast("double")))
    return items.join(exams, "examId").select(
        "examId",
        "problemId",
        "takers",
        "tried",
        (sx.cast("double") / F.col("takers")).alias("mean_points"),
        F.when((own > 0) & (rest > 0), correlation).alias("discrimination"),
    )
