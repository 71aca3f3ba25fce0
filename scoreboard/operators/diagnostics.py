"""Reports on rows the summary jobs count only by default rules.

Each report explains a rule of the result tables that surprises readers:
attempts attributed by default ids, scores counted twice on the leaderboard,
listings and users that keyed refreshes leave stale, and catalogue problems
that distort finish counts. Reports read the same inputs as the jobs and
never change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.functions.columns import active_flag, shown_id
from scoreboard.operators.best import is_practice, practice_only
from scoreboard.operators.joins import bounded_broadcast, rows_without_match, split_hot_join
from scoreboard.operators.merge import stale_rows
from scoreboard.session import materialize

_LONG = T.LongType()


def quarantine_report(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """submitId, reason for every attempt attributed only by a default value.

    Reasons: ``no_user`` (NULL userId), ``no_course`` (NULL courseId),
    ``unknown_problem`` (NULL problemId or none in the catalogue) and
    ``exam_minus_one`` (a literal exam -1, shown like practice). Repeated
    rows collapse; a row with several faults gives several rows.
    """
    # Problem ids that attempts name but the catalogue lacks: the distinct ids
    # are reduced before the anti join, and the (small) result is broadcast
    # once its size is known.
    tried = submissions.where(F.col("problemId").isNotNull()).select("problemId").distinct()
    known = problems.select("problemId").distinct()
    unknown = bounded_broadcast(
        tried.join(known, "problemId", "left_anti").select("problemId", F.lit(True).alias("_unknown"))
    )
    flagged = submissions.select("submitId", "userId", "problemId", "examId", "courseId").join(
        unknown, "problemId", "left"
    )
    reasons = F.array(
        F.when(F.col("userId").isNull(), F.lit("no_user")),
        F.when(F.col("courseId").isNull(), F.lit("no_course")),
        F.when(F.col("problemId").isNull() | F.col("_unknown"), F.lit("unknown_problem")),
        F.when(F.col("examId") == F.lit(-1), F.lit("exam_minus_one")),
    )
    return (
        flagged.select("submitId", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
        .distinct()
    )


def multi_course_scores(scores: DataFrame) -> DataFrame:
    """userId, problemId, courses, rows, points for practice scores in two or more courses."""
    return (
        practice_only(scores)
        .groupBy("userId", "problemId")
        .agg(
            F.countDistinct("courseId").cast(_LONG).alias("courses"),
            F.count(F.lit(1)).cast(_LONG).alias("rows"),
            F.sum(F.col("maxScore").cast(_LONG)).alias("points"),
        )
        .where(F.col("courses") >= 2)
    )


def exam_only_users(scores: DataFrame) -> DataFrame:
    """userId, exam_rows, exams for users whose best scores are all exam rows."""
    return (
        scores.groupBy("userId")
        .agg(
            F.sum(F.when(is_practice(), 1).otherwise(0)).alias("_practice"),
            F.count(F.lit(1)).cast(_LONG).alias("exam_rows"),
            F.countDistinct("examId").cast(_LONG).alias("exams"),
        )
        .where(F.col("_practice") == 0)
        .select("userId", "exam_rows", "exams")
    )


def user_progress(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """userId, groups, finished, ungraded per user of the best scores.

    A row is finished when at least one catalogue row of its problem has a
    full mark equal to its score; duplicate catalogue rows count it once.
    """
    marks = (
        problems.where(F.col("defaultScore").isNotNull())
        .select("problemId", F.col("defaultScore").alias("maxScore"))
        .distinct()
        .withColumn("_full", F.lit(1))
    )
    flagged = split_hot_join(scores, marks, ["problemId", "maxScore"], "left")
    return flagged.groupBy("userId").agg(
        F.count(F.lit(1)).cast(_LONG).alias("groups"),
        F.count("_full").cast(_LONG).alias("finished"),
        F.sum(F.when(F.col("maxScore") == F.lit(-1), 1).otherwise(0)).cast(_LONG).alias("ungraded"),
    )


def unlisted_scores(scores: DataFrame, course_problems: DataFrame) -> DataFrame:
    """Best-score rows that no active listing offers (same problem and course)."""
    listed = course_problems.where(active_flag(course_problems, "isActive"))
    return rows_without_match(scores, listed, ["problemId", "courseId"])


def orphan_problem_scores(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """Best-score rows whose problem is missing from the catalogue."""
    return rows_without_match(scores, problems, ["problemId"])


def over_full_marks(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """Best-score rows above a (non-NULL) full mark of their problem, with that mark."""
    marks = problems.where(F.col("defaultScore").isNotNull()).select("problemId", "defaultScore")
    return (
        split_hot_join(scores, marks, ["problemId"])
        .where(F.col("maxScore") > F.col("defaultScore"))
        .select(*scores.columns, "defaultScore")
    )


def duplicate_listings(course_problems: DataFrame) -> DataFrame:
    """problemId, courseId, listings, active_listings for pairs listed twice or more."""
    return (
        course_problems.groupBy("problemId", "courseId")
        .agg(
            F.count(F.lit(1)).cast(_LONG).alias("listings"),
            F.sum(F.when(active_flag(course_problems, "isActive"), 1).otherwise(0)).cast(_LONG).alias(
                "active_listings"
            ),
        )
        .where(F.col("listings") >= 2)
    )


def problem_full_mark_conflicts(problems: DataFrame) -> DataFrame:
    """problemId, copies, marks, min_mark, max_mark for problems imported twice or more."""
    return (
        problems.groupBy("problemId")
        .agg(
            F.count(F.lit(1)).cast(_LONG).alias("copies"),
            F.countDistinct("defaultScore").cast(_LONG).alias("marks"),
            F.min("defaultScore").alias("min_mark"),
            F.max("defaultScore").alias("max_mark"),
        )
        .where(F.col("copies") >= 2)
    )


def practice_users(submissions: DataFrame) -> DataFrame:
    """Distinct userIds (NULL shown as 0) with an attempt outside any exam."""
    return (
        submissions.where(F.col("examId").isNull() | (F.col("examId") == F.lit(-1)))
        .select(shown_id("userId").alias("userId"))
        .distinct()
    )


def stale_rankings(submissions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Stored leaderboard rows whose users have no practice scores now."""
    return stale_rows(rankings, practice_users(submissions), ["userId"])


def refreshed_listings(submissions: DataFrame, course_problems: DataFrame) -> DataFrame:
    """courseProblemIds an upserting refresh would recompute.

    Active listings whose (problemId, courseId) some attempt has, a NULL
    course taken as 0. The attempts are reduced to distinct pairs first.
    """
    pairs = submissions.select("problemId", shown_id("courseId").alias("courseId")).distinct()
    active = course_problems.where(active_flag(course_problems, "isActive")).select(
        "courseProblemId", "problemId", "courseId"
    )
    return active.join(pairs, ["problemId", "courseId"], "left_semi").select("courseProblemId")


def stale_solve_stats(submissions: DataFrame, course_problems: DataFrame, stats: DataFrame) -> DataFrame:
    """Stored solve-statistics rows a keyed refresh would leave untouched."""
    return stale_rows(stats, refreshed_listings(submissions, course_problems), ["courseProblemId"])


def rank_changes(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """userId, old and new score and rank, and rank_gain = old_rank - new_rank."""
    old = stored.select("userId", F.col("score").alias("old_score"), F.col("rank").alias("old_rank"))
    new = fresh.select(
        F.col("userId").alias("_uid"), F.col("score").alias("new_score"), F.col("rank").alias("new_rank")
    )
    both = old.join(new, old["userId"].eqNullSafe(new["_uid"]), "full_outer")
    return both.select(
        F.coalesce(F.col("userId"), F.col("_uid")).alias("userId"),
        "old_score",
        "old_rank",
        "new_score",
        "new_rank",
        (F.col("old_rank") - F.col("new_rank")).alias("rank_gain"),
    )


def solve_stats_changes(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Per listing: stored and fresh counts, for listings in either table.

    courseProblemId, old_submitted, old_finished, new_submitted, new_finished;
    the old pair is NULL for a listing the table lacks, the new pair NULL for
    a listing a keyed refresh would leave as it is.
    """
    old = stored.select(
        "courseProblemId", F.col("submittedUser").alias("old_submitted"), F.col("finishedUser").alias("old_finished")
    )
    new = fresh.select(
        F.col("courseProblemId").alias("_id"),
        F.col("submittedUser").alias("new_submitted"),
        F.col("finishedUser").alias("new_finished"),
    )
    both = old.join(new, old["courseProblemId"].eqNullSafe(new["_id"]), "full_outer")
    return both.select(
        F.coalesce(F.col("courseProblemId"), F.col("_id")).alias("courseProblemId"),
        "old_submitted",
        "old_finished",
        "new_submitted",
        "new_finished",
    )


def rejudged_attempts(submissions: DataFrame) -> DataFrame:
    """Attempt ids stored more than once with different scores (a rejudge).

    submitId, copies, low_score, high_score, ungraded_copies. Best scores keep
    the highest score ever seen, so a rejudge that lowered a score does not
    lower the best score.
    """
    per_id = submissions.groupBy("submitId").agg(
        F.count(F.lit(1)).cast(_LONG).alias("copies"),
        F.min("resultScore").alias("low_score"),
        F.max("resultScore").alias("high_score"),
        F.count("resultScore").alias("_graded"),
    )
    changed = (F.col("low_score") != F.col("high_score")) | (
        (F.col("_graded") > 0) & (F.col("_graded") < F.col("copies"))
    )
    return per_id.where(changed).select(
        "submitId", "copies", "low_score", "high_score", (F.col("copies") - F.col("_graded")).cast(_LONG).alias("ungraded_copies")
    )


def problem_difficulty(scores: DataFrame, problems: DataFrame) -> DataFrame:
    """Per problem tried: rows, finished, ungraded, users and solve_rate.

    rows counts best-score rows (every exam and course); finished those whose
    score equals a full mark of the problem in the catalogue (once per row);
    ungraded those never graded; users the distinct users. Rows are reduced
    to (problem, score) counts before meeting the catalogue, so a problem
    holding a third of all rows is combined inside each task first.
    """
    scores = materialize(scores)
    marks = (
        problems.where(F.col("defaultScore").isNotNull())
        .select("problemId", F.col("defaultScore").alias("maxScore"))
        .distinct()
        .withColumn("_full", F.lit(True))
    )
    by_score = scores.groupBy("problemId", "maxScore").agg(F.count(F.lit(1)).alias("_n"))
    counted = (
        by_score.join(marks, ["problemId", "maxScore"], "left")
        .groupBy("problemId")
        .agg(
            F.sum("_n").cast(_LONG).alias("rows"),
            F.sum(F.when(F.col("_full"), F.col("_n")).otherwise(0)).cast(_LONG).alias("finished"),
            F.sum(F.when(F.col("maxScore") == F.lit(-1), F.col("_n")).otherwise(0)).cast(_LONG).alias("ungraded"),
        )
    )
    users = scores.groupBy("problemId").agg(F.countDistinct("userId").cast(_LONG).alias("users"))
    return counted.join(users, "problemId", "inner").select(
        "problemId",
        "rows",
        "finished",
        "ungraded",
        "users",
        (F.col("finished").cast(T.DoubleType()) / F.col("rows").cast(T.DoubleType())).alias("solve_rate"),
    )
