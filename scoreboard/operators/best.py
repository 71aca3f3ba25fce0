"""Best score per user, problem, exam and course (the ``userproblemscore`` rows).

Grouping uses the stored keys, so NULL is a group of its own and a NULL exam
and a literal -1 exam stay two groups even though both are shown as -1. The
defaults are filled only after grouping. The aggregation is a two-phase hash
aggregate: each task combines its own rows first, so a user or problem that
holds a large share of all attempts never reaches one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.functions.columns import (
    coerce_ints,
    fill_defaults,
    max_score,
    representative_id,
)
from scoreboard.schemas import PRACTICE_EXAM_ID, SCORE_KEYS, UNGRADED_SCORE

SHOWN_COLUMNS = ("userId", "problemId", "examId", "courseId", "maxScore", "submitId")
# Order in which the surrogate key Id numbers best-score rows.
ID_ORDER = ("userId", "problemId", "examId", "courseId", "submitId", "maxScore")


def raw_best_scores(submissions: DataFrame) -> DataFrame:
    """One row per stored (userId, problemId, examId, courseId), NULL keys kept.

    ``maxScore`` is the highest graded score (NULL if none was graded) and
    ``submitId`` the smallest attempt id of the group. Repeated rows and
    rejudged attempts only feed the maximum.
    """
    return submissions.groupBy(*SCORE_KEYS).agg(
        max_score("resultScore").alias("maxScore"),
        representative_id("submitId").alias("submitId"),
    )


def max_scores(submissions: DataFrame) -> DataFrame:
    """Highest graded score per raw group, keys and score exactly as stored."""
    return submissions.groupBy(*SCORE_KEYS).agg(max_score("resultScore").alias("maxScore"))


def representative_ids(submissions: DataFrame) -> DataFrame:
    """Smallest attempt id per raw group, keys exactly as stored."""
    return submissions.groupBy(*SCORE_KEYS).agg(representative_id("submitId").alias("submitId"))


def with_score_defaults(raw: DataFrame) -> DataFrame:
    """Fill -1 for a missing exam and for an ungraded group; other ids stay as stored."""
    return fill_defaults(raw, {"examId": PRACTICE_EXAM_ID, "maxScore": UNGRADED_SCORE})


def shown_best_scores(raw: DataFrame) -> DataFrame:
    """Raw groups as stored in ``userproblemscore``: defaults, then NULL ids as 0."""
    filled = with_score_defaults(raw)
    return coerce_ints(filled, ["userId", "problemId", "examId", "courseId", "maxScore", "submitId"]).select(
        *SHOWN_COLUMNS
    )


def best_scores(submissions: DataFrame) -> DataFrame:
    """userId, problemId, examId, courseId, maxScore, submitId per raw group."""
    return shown_best_scores(raw_best_scores(submissions))


def is_practice(exam: str = "examId") -> Column:
    return F.col(exam) == F.lit(PRACTICE_EXAM_ID)


def practice_only(scores: DataFrame) -> DataFrame:
    """Best-score rows made outside any exam (shown examId -1)."""
    return scores.where(is_practice())


def exam_only(scores: DataFrame) -> DataFrame:
    """Best-score rows that belong to an exam (shown examId other than -1)."""
    return scores.where(~is_practice())


def merge_raw_best_scores(state: DataFrame, increment: DataFrame) -> DataFrame:
    """Fold newer attempts into a stored raw best-score state.

    ``state`` holds raw groups (NULL keys kept, NULL maxScore when ungraded);
    ``increment`` holds new submissions. Max and min are associative, so the
    result equals the raw best scores over all attempts at once. Only the
    increment is aggregated from attempts; the state is merged group-wise.
    """
    fresh = raw_best_scores(increment)
    both = state.select(*SCORE_KEYS, "maxScore", "submitId").unionByName(fresh)
    return both.groupBy(*SCORE_KEYS).agg(F.max("maxScore").alias("maxScore"), F.min("submitId").alias("submitId"))
