"""Reports on single attempts: how many a full mark takes, languages, test cases, rejudges.

Everything is grouped by the stored keys, NULL being a value of its own. Rows
are reduced to counts before they meet the catalogue, so a problem that holds a
third of all attempts is combined inside each task first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.functions.columns import shown_exam, shown_id
from scoreboard.schemas import SCORE_KEYS, UNGRADED_SCORE

# Unicode's White_Space characters, the no-break space included.
WHITE_SPACE = r"(?U)\s+"


def _with_finish(groups: DataFrame, problems: DataFrame) -> DataFrame:
    """``groups`` (``problemId``, ``best``, ...) with ``finished``: best is a full mark of the problem."""
    marks = problems.where("defaultScore is not null").select("problemId", F.col("defaultScore").alias("best")).distinct()
    joined = groups.join(marks.withColumn("_full", F.lit(True)), ["problemId", "best"], "left")
    return joined.withColumn("finished", F.col("_full").isNotNull()).drop("_full")


def _rows_where(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("long")


def attempts_to_full_mark(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """problemId, tried, finished, first_try, mean_attempts, median_attempts.

    A group of attempts (one user, problem, exam and course) is finished if its
    best score is a full mark of its problem. It needed the attempts up to the
    first one with that score, in order of time. Repeated and rejudged rows are
    no further attempts. Attempts of deleted accounts are left out, as they mix
    several people. Mean and median are NULL for problems nobody finished.
    """
    attempts = (
        submissions.where("userId is not null")
        .groupBy(*SCORE_KEYS, "submitId")
        .agg(F.min("submittedAt").alias("first_at"), F.max("resultScore").alias("score"))
    )
    in_order = Window.partitionBy(*SCORE_KEYS).orderBy("first_at", "submitId")
    # The highest score, and of the attempts that have it the earliest.
    top = F.max(F.struct("score", -F.col("number")))
    groups = (
        attempts.withColumn("number", F.row_number().over(in_order))
        .groupBy(*SCORE_KEYS)
        .agg(top.alias("top"))
        .groupBy("problemId", F.col("top.score").alias("best"), (-F.col("top.col2")).alias("needed"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counted = _with_finish(groups, problems).withColumn("needed", F.when(F.col("finished"), F.col("needed")))
    finished = _rows_where(F.col("finished"))
    return counted.groupBy("problemId").agg(
        F.sum("rows").cast("long").alias("tried"),
        finished.alias("finished"),
        _rows_where(F.col("needed") == 1).alias("first_try"),
        F.try_divide(F.sum(F.col("needed") * F.col("rows")).cast("double"), finished).alias("mean_attempts"),
        F.percentile("needed", 0.5, F.col("rows")).alias("median_attempts"),
    )


def language_solve_rates(submissions: DataFrame, problems: DataFrame) -> DataFrame:
    """language, tried, finished, solve_rate.

    Languages are compared in lower case and without white space. Each group of
    attempts (user, problem, exam, course) counts once for every language used.
    """
    language = F.regexp_replace(F.lower("language"), WHITE_SPACE, "")
    groups = (
        submissions.groupBy(*SCORE_KEYS, language.alias("language"))
        .agg(F.max("resultScore").alias("best"))
        .groupBy("language", "problemId", "best")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    counted = (
        _with_finish(groups, problems)
        .groupBy("language")
        .agg(F.sum("rows").cast("long").alias("tried"), _rows_where(F.col("finished")).alias("finished"))
    )
    return counted.withColumn("solve_rate", F.col("finished").cast("double") / F.col("tried"))


def test_case_report(submissions: DataFrame) -> DataFrame:
    """problemId, test_no, judged, passed, pass_rate, only_failure.

    A test is passed if it gave points. ``only_failure`` counts the judgements
    in which it alone failed. Repeated rows count once; a rejudge with other
    points counts again.
    """
    judgements = submissions.where("testScores is not null").select("submitId", "problemId", "testScores").distinct()
    failures = F.size(F.filter("testScores", lambda points: F.coalesce(points, F.lit(0)) <= 0))
    tests = judgements.select("problemId", failures.alias("failures"), F.posexplode("testScores").alias("place", "points"))
    passed = F.coalesce(F.col("points"), F.lit(0)) > 0
    counted = tests.groupBy("problemId", (F.col("place") + 1).alias("test_no")).agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(passed).alias("passed"),
        F.count_if(~passed & (F.col("failures") == 1)).alias("only_failure"),
    )
    rate = F.col("passed").cast("double") / F.col("judged")
    return counted.select("problemId", "test_no", "judged", "passed", rate.alias("pass_rate"), "only_failure")


def rejudge_effects(changes: DataFrame) -> DataFrame:
    """Best scores that rest on a score which a later rejudge replaced.

    userId, problemId, examId, courseId, stored_max, corrected_max, submitId:
    the best score over all changes, the best over each attempt's latest
    change, and the smallest attempt that once had ``stored_max``. Deletions
    don't count as a change of score.
    """
    latest = F.max("changeId").over(Window.partitionBy("submitId"))
    scored = changes.where("kind is distinct from 'delete'").withColumn("stands", F.col("changeId") == latest)
    top = F.max(F.struct("resultScore", -F.col("submitId")))
    ungraded = F.lit(UNGRADED_SCORE)
    groups = scored.groupBy(*SCORE_KEYS).agg(
        top.alias("top"),
        F.coalesce(F.max(F.when(F.col("stands"), F.col("resultScore"))), ungraded).alias("corrected_max"),
    )
    return groups.select(
        shown_id("userId").alias("userId"),
        "problemId",
        shown_exam("examId").alias("examId"),
        shown_id("courseId").alias("courseId"),
        F.coalesce("top.resultScore", ungraded).alias("stored_max"),
        "corrected_max",
        (-F.col("top.col2")).alias("submitId"),
    ).where("stored_max <> corrected_max")
