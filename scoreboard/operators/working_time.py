"""How long users work on problems, judged by the sessions their attempts form."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.operators.row_ids import with_row_id
from scoreboard.session import materialize

#: Moments further apart than this belong to different sessions.
PAUSE = 30 * 60


def sessions(attempts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """userId, at, problemId (the smallest tried then), session (when it began) and spent, in microseconds.

    Moments are put in order within each user's day, so that a user with very many
    attempts is shared out; a row per day carries the session over midnight.
    """
    at = F.unix_micros("submittedAt")
    moments = attempts.where(F.col("userId").isNotNull()).groupBy("userId", at.alias("at")).agg(F.min("problemId").alias("problemId"))
    day = F.floor(F.col("at") / F.lit(86_400_000_000)).alias("day")
    in_day, long = Window.partitionBy("userId", "day").orderBy("at"), F.lit(pause * 1_000_000)
    placed = moments.select("*", day).withColumn("before", F.lag("at").over(in_day))
    begins = F.when(F.col("at") - F.col("before") > long, F.col("at"))
    days = placed.groupBy("userId", "day").agg(F.min("at").alias("opens"), F.max("at").alias("closes"), F.max(begins).alias("begins"))
    by_day = Window.partitionBy("userId").orderBy("day")
    days = days.withColumn("yesterday", F.lag("closes").over(by_day))
    fresh = F.col("yesterday").isNull() | (F.col("opens") - F.col("yesterday") > long)
    days = days.withColumn("opened", F.when(fresh, F.col("opens")))
    last = F.max(F.greatest("begins", "opened")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("userId", "day", "yesterday", F.coalesce("opened", last).alias("opening"))
    before = F.coalesce("before", "yesterday")
    gap = F.col("at") - before
    began = F.max(begins).over(in_day.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("began", began).join(days, ["userId", "day"]).select(
        "userId",
        "at",
        "problemId",
        F.coalesce("began", "opening").alias("session"),
        F.when(gap <= long, gap).otherwise(0).alias("spent"),
    )


def problem_work_time(attempts: DataFrame, pause: int = PAUSE) -> DataFrame:
    """problemId, users, sessions, hours, median_minutes.

    The time between neighbouring moments of a session belongs to the problem
    tried at the later one. Medians come from positions in a sorted table, so no
    task holds all users of a popular problem.
    """
    found = materialize(sessions(attempts, pause))
    times = materialize(
        found.where("spent > 0").groupBy("problemId", "userId").agg(F.sum("spent").alias("time")).select("problemId", "time")
    )
    numbered = materialize(with_row_id(times, ["problemId", "time"], "place"))
    middle = numbered.groupBy("problemId").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("time").alias("total"))
    middle = middle.select("problemId", "total", F.expr("first + (n - 1) div 2").alias("low"), F.expr("first + n div 2").alias("high"))
    medians = (
        numbered.join(middle, "problemId")
        .where((F.col("place") == F.col("low")) | (F.col("place") == F.col("high")))
        .groupBy("problemId")
        .agg(F.avg("time").alias("median"), F.first("total").alias("total"))
    )
    tried = attempts.where(F.col("userId").isNotNull()).select("userId", F.unix_micros("submittedAt").alias("at"), F.col("problemId").alias("tried"))
    visits = tried.join(found, ["userId", "at"]).select("tried", "userId", "session").distinct()
    counts = visits.groupBy("tried", "userId").agg(F.count("*").alias("n")).groupBy("tried").agg(F.count("*").alias("users"), F.sum("n").alias("sessions"))
    return counts.withColumnRenamed("tried", "problemId").join(medians, "problemId", "left").select(
        "problemId",
        "users",
        "sessions",
        (F.coalesce("total", F.lit(0)) / 3_600_000_000).alias("hours"),
        (F.col("median") / 60_000_000).alias("median_minutes"),
    )
