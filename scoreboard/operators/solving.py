"""Attempt and completion counts per active course listing (``problemsolvingresult``).

``submittedUser`` counts best-score rows, not distinct users, exam rows
included. ``finishedUser`` counts pairs of a best-score row and a catalogue
row of the same problem whose full mark equals the best score exactly, so a
problem imported twice can count twice and a score above the full mark never
counts.

Best scores are first reduced to a *score profile*: the number of rows per
(problemId, courseId, maxScore). Both counts come from that profile, so the
joins with the catalogue and the listings touch one row per distinct
(problem, course, score) instead of one per user. The reduction is a
two-phase aggregate, so a problem that holds a third of all attempts is
combined inside each task before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.functions.columns import active_flag
from scoreboard.operators.joins import split_hot_join
from scoreboard.session import materialize

PAIR = ("problemId", "courseId")


def active_only(course_problems: DataFrame) -> DataFrame:
    """Listings whose isActive is exactly 1; repeated (problem, course) pairs are all kept."""
    return course_problems.where(active_flag(course_problems, "isActive"))


def score_profile(scores: DataFrame) -> DataFrame:
    """Number of best-score rows per (problemId, courseId, maxScore) as ``rows``."""
    return scores.groupBy(*PAIR, "maxScore").agg(F.count(F.lit(1)).alias("rows"))


def attach_full_mark(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """Best-score rows with each catalogue row's defaultScore for their problem.

    Rows whose problem is not in the catalogue vanish; a problem imported
    twice doubles its rows. A problem holding a large share of all rows
    joins map-side (see :func:`~scoreboard.operators.joins.split_hot_join`).
    """
    marks = problems.select("problemId", "defaultScore")
    return split_hot_join(scores, marks, ["problemId"]).select(*scores.columns, "defaultScore")


def full_marks_only(scored: DataFrame) -> DataFrame:
    """Rows whose score equals the full mark exactly (NULL marks never match)."""
    return scored.where(F.col("maxScore") == F.col("defaultScore"))


def submitted_counts(scores: DataFrame) -> DataFrame:
    """problemId, courseId, submittedUser = number of best-score rows."""
    return submitted_from_profile(score_profile(scores))


def submitted_from_profile(profile: DataFrame) -> DataFrame:
    return profile.groupBy(*PAIR).agg(F.sum("rows").cast(T.LongType()).alias("submittedUser"))


def finished_from_profile(profile: DataFrame, problems: DataFrame) -> DataFrame:
    """problemId, courseId, finishedUser from a score profile and the catalogue.

    An equi-join on (problemId, maxScore = defaultScore): each catalogue row
    that carries the full mark adds the profile's row count once.
    """
    marks = problems.select(
        F.col("problemId").alias("_pid"), F.col("defaultScore").alias("_mark")
    ).where(F.col("_mark").isNotNull())
    hits = profile.join(
        marks,
        (profile["problemId"] == marks["_pid"]) & (profile["maxScore"] == marks["_mark"]),
        "inner",
    )
    return hits.groupBy(*PAIR).agg(F.sum("rows").cast(T.LongType()).alias("finishedUser"))


def finished_counts(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """problemId, courseId, finishedUser for pairs with at least one full-mark pair."""
    return finished_from_profile(score_profile(scores), problems)


def combine_counts(submitted: DataFrame, finished: DataFrame) -> DataFrame:
    """Attempt and finish counts per pair; pairs nobody finished get 0."""
    return submitted.join(finished, list(PAIR), "left").select(
        *PAIR,
        "submittedUser",
        F.coalesce(F.col("finishedUser"), F.lit(0).cast(T.LongType())).alias("finishedUser"),
    )


def attach_listing(counts: DataFrame, course_problems: DataFrame) -> DataFrame:
    """Counts with the ids of the active listings of their pair.

    Pairs without an active listing vanish; a pair listed twice gives two
    rows with the same counts; active listings without counts give nothing.
    """
    listings = active_only(course_problems).select("courseProblemId", *PAIR)
    joined = counts.join(listings, list(PAIR), "inner")
    return joined.select("courseProblemId", *PAIR, *[c for c in counts.columns if c not in PAIR])


def pair_counts(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """problemId, courseId, submittedUser, finishedUser for every pair among best scores.

    The profile feeds both counts. Spark would compute it twice (the finish
    branch gets extra inferred filters, so the two plans differ), so it is
    written once; it has one row per (problem, course, score), far fewer
    than the best scores.
    """
    profile = materialize(score_profile(scores))
    return combine_counts(submitted_from_profile(profile), finished_from_profile(profile, problems))


def solve_stats(scores: DataFrame, problems: DataFrame, course_problems: DataFrame) -> DataFrame:
    """courseProblemId, problemId, courseId, submittedUser, finishedUser per active tried listing."""
    return attach_listing(pair_counts(scores, problems), course_problems).select(
        "courseProblemId", *PAIR, "submittedUser", "finishedUser"
    )


def listing_solve_rate(stats: DataFrame) -> DataFrame:
    """Solve statistics plus finishedUser / submittedUser as a double."""
    return stats.withColumn(
        "solve_rate", F.col("finishedUser").cast(T.DoubleType()) / F.col("submittedUser").cast(T.DoubleType())
    )


def course_solve_summary(stats: DataFrame) -> DataFrame:
    """Per course: listings tried, best-score rows and full-mark rows over its listings."""
    return stats.groupBy("courseId").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("submittedUser").cast(T.LongType()).alias("submitted"),
        F.sum("finishedUser").cast(T.LongType()).alias("finished"),
    )
