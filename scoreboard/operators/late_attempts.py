"""What attempts that arrive after the day they were made do to leaderboard totals.

The change log has two times: when a change was received, and when its attempt was
made. Each attempt is turned into spans of days, each with the change that stood at
their ends. The state as of any day is then the spans that hold it; no day needs a
pass over the log of its own. Spans of one group with the same days count as one,
with their highest score, so a group with very many attempts stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreboard import schemas
from scoreboard.functions.columns import shown_id
from scoreboard.session import materialize

KEYS = list(schemas.SCORE_KEYS)


def standing_spans(changes: DataFrame) -> DataFrame:
    """Spans of days on whose ends an attempt stands: ids, score, ``first``, ``until`` (excluded, or null) and ``late``.

    ``late`` marks the span that begins on the day the attempt arrived, if it was made earlier.
    """
    change = F.struct("changeId", "kind", "submittedOn", *KEYS, "resultScore")
    daily = changes.groupBy("submitId", F.to_date("receivedAt").alias("first")).agg(F.max_by(change, "changeId").alias("change"))
    attempt = Window.partitionBy("submitId").orderBy("first")
    earlier = attempt.rowsBetween(Window.unboundedPreceding, -1)
    newest = daily.select(
        "*", F.max("change.changeId").over(earlier).alias("known"), F.min("first").over(Window.partitionBy("submitId")).alias("arrived")
    ).where(F.col("known").isNull() | (F.col("change.changeId") > F.col("known")))
    spans = newest.withColumn("until", F.lead("first").over(attempt)).where(F.col("change.kind") != "delete")
    late = (F.col("first") == F.col("arrived")) & (F.col("change.submittedOn") < F.col("first"))
    return spans.select("first", "until", late.alias("late"), *[F.col(f"change.{key}").alias(key) for key in KEYS], "change.resultScore")


def late_attempt_effects(changes: DataFrame) -> DataFrame:
    """day, late_attempts, changed_totals, points: one row per day on which late attempts arrived."""
    spans = standing_spans(changes).groupBy(*KEYS, "first", "until", "late").agg(F.max("resultScore").alias("best"), F.count("*").alias("n"))
    spans = materialize(spans)
    counts = spans.where("late").groupBy(F.col("first").alias("day")).agg(F.sum("n").alias("late_attempts"))

    practice = spans.where(F.coalesce("examId", F.lit(schemas.PRACTICE_EXAM_ID)) == schemas.PRACTICE_EXAM_ID)
    touched = practice.where("late").select(F.col("first").alias("day"), *[F.col(key).alias(f"_{key}") for key in KEYS]).distinct()
    on_day = (F.col("first") <= F.col("day")) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    fresh = F.col("late") & (F.col("first") == F.col("day"))
    same_group = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in KEYS]
    states = touched.join(practice, [*same_group, on_day]).groupBy("day", *KEYS)
    worth = states.agg(F.coalesce(F.max("best"), F.lit(schemas.UNGRADED_SCORE)).alias("with"), F.max(F.when(~fresh, F.coalesce("best", F.lit(schemas.UNGRADED_SCORE)))).alias("without"))
    user = shown_id("userId")
    points = F.sum(F.col("with") - F.coalesce("without", F.lit(0)))
    users = materialize(worth.groupBy("day", user.alias("user")).agg(points.alias("points")))

    # A total that only late attempts make counts as changed, even if it is 0.
    even = users.where("points = 0").select("day", "user")
    others = practice.groupBy(user.alias("user"), "first", "until", "late").agg(F.count("*").alias("n"))
    had_total = even.join(others, ["user"]).where(on_day & ~fresh).select("day", "user").distinct().withColumn("had", F.lit(True))
    changed = F.count(F.when((F.col("points") != 0) | F.col("had").isNull(), 1))
    effects = users.join(had_total, ["day", "user"], "left").groupBy("day").agg(changed.alias("changed"), F.sum("points").alias("points"))
    zero = F.lit(0).cast("long")
    return counts.join(effects, "day", "left").select(
        "day", "late_attempts", F.coalesce("changed", zero).alias("changed_totals"), F.coalesce("points", zero).alias("points")
    )
