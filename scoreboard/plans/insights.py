"""Read-only queries about how users learn and how well problems measure it.

Like :mod:`scoreboard.plans.reports`, each takes a session and a folder of source
tables; the ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.operators import (
    compiler_messages,
    dropouts,
    exams,
    late_attempts,
    ratings,
    recommending,
    results,
    working_time,
)
from scoreboard.sources.readers import SourceTables


def skill_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and problems on one rating scale: hard problems count for more."""
    tables = SourceTables(spark, source_dir)
    return ratings.skill_ratings(results.user_results(tables.submissions(), tables.problems()))


RECOMMEND_PROBLEMS_SQL = """
WITH g AS (
    SELECT userId, problemId, MAX(resultScore) AS best FROM submissions WHERE userId IS NOT NULL
    GROUP BY userId, problemId, examId, courseId
), f AS (
    SELECT DISTINCT userId, problemId FROM g
    WHERE EXISTS (SELECT 1 FROM problems p WHERE p.problemId = g.problemId AND p.defaultScore = g.best)
), c AS (
    SELECT DISTINCT s.userId, l.problemId FROM submissions s JOIN courseproblems l ON l.courseId = s.courseId
    WHERE l.isActive = 1 AND s.userId IS NOT NULL
), o AS (
    SELECT a.userId, b.userId AS peer, COUNT(*) AS n FROM f a JOIN f b ON a.problemId = b.problemId GROUP BY ALL
), r AS (
    SELECT c.userId, c.problemId, SUM(o.n) AS score
    FROM c ANTI JOIN f ON f.userId = c.userId AND f.problemId = c.problemId
    JOIN o ON o.userId = c.userId JOIN f p ON p.userId = o.peer AND p.problemId = c.problemId
    GROUP BY c.userId, c.problemId
), n AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY userId ORDER BY score DESC, problemId) AS position FROM r
)
SELECT userId, CAST(position AS INTEGER) AS position, problemId, CAST(score AS BIGINT) AS score FROM n WHERE position <= 10
"""


def recommend_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten problems for each user to try next, by what users with the same finished problems finished."""
    tables = SourceTables(spark, source_dir)
    attempts = tables.submissions()
    return recommending.recommend_problems(attempts, tables.course_problems(), results.user_results(attempts, tables.problems()))


LATE_ATTEMPT_EFFECTS_SQL = """
WITH c AS (SELECT *, CAST(receivedAt AS DATE) AS received FROM submission_changes),
days AS (SELECT DISTINCT received AS day FROM c),
arrivals AS (SELECT submitId, MIN(received) AS arrived FROM c GROUP BY submitId),
state AS (
    SELECT day, c.*, arrived = day AND submittedOn < day AS late
    FROM days JOIN c ON received <= day JOIN arrivals USING (submitId)
    QUALIFY ROW_NUMBER() OVER (PARTITION BY day, submitId ORDER BY changeId DESC) = 1
), standing AS (SELECT * FROM state WHERE kind <> 'delete'),
g AS (
    SELECT day, COALESCE(userId, 0) AS u, COALESCE(MAX(resultScore), -1) AS score,
           CASE WHEN COUNT(*) FILTER (WHERE NOT late) > 0 THEN COALESCE(MAX(resultScore) FILTER (WHERE NOT late), -1) END AS early
    FROM standing WHERE COALESCE(examId, -1) = -1 GROUP BY day, userId, problemId, examId, courseId
), t AS (SELECT day, u, SUM(score) AS score, SUM(early) AS early FROM g GROUP BY day, u),
l AS (SELECT day, COUNT(*) AS late_attempts FROM standing WHERE late GROUP BY day)
SELECT day, late_attempts,
       COUNT(*) FILTER (WHERE t.score IS DISTINCT FROM t.early AND t.u IS NOT NULL) AS changed_totals,
       CAST(COALESCE(SUM(t.score - COALESCE(t.early, 0)), 0) AS BIGINT) AS points
FROM l LEFT JOIN t USING (day) GROUP BY day, late_attempts
"""


def late_attempt_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: attempts that arrived after the day they were made, and the totals they changed."""
    return late_attempts.late_attempt_effects(SourceTables(spark, source_dir).timed_changes())


EXAM_ITEM_ANALYSIS_SQL = """
WITH b AS (
    SELECT examId, userId, problemId, COALESCE(MAX(resultScore), -1) AS best FROM submissions
    WHERE examId <> -1 AND userId IS NOT NULL GROUP BY examId, userId, problemId, courseId
), p AS (SELECT examId, userId, problemId, SUM(best) AS points FROM b GROUP BY ALL),
t AS (SELECT examId, userId, SUM(points) AS total FROM p GROUP BY ALL),
i AS (SELECT DISTINCT examId, problemId FROM p),
a AS (
    SELECT i.examId, i.problemId, p.userId IS NOT NULL AS tried, COALESCE(points, 0) AS points, total - COALESCE(points, 0) AS rest
    FROM i JOIN t USING (examId) LEFT JOIN p ON p.examId = i.examId AND p.problemId = i.problemId AND p.userId = t.userId
)
SELECT examId, problemId, COUNT(*) AS takers, COUNT(*) FILTER (WHERE tried) AS tried, AVG(points) AS mean_points,
       CASE WHEN MIN(points) < MAX(points) AND MIN(rest) < MAX(rest) THEN CORR(points, rest) END AS discrimination
FROM a GROUP BY examId, problemId
"""


def exam_item_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exam and problem: whether those who do well in the rest of the exam do well on it too."""
    return exams.exam_item_analysis(SourceTables(spark, source_dir).submissions())


PROBLEM_WORK_TIME_SQL = """
WITH m AS (
    SELECT userId, submittedAt, MIN(problemId) AS problemId FROM submissions WHERE userId IS NOT NULL GROUP BY userId, submittedAt
), g AS (SELECT *, epoch_us(submittedAt) - LAG(epoch_us(submittedAt)) OVER (PARTITION BY userId ORDER BY submittedAt) AS gap FROM m),
s AS (
    SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap > 1800000000) OVER (PARTITION BY userId ORDER BY submittedAt) AS session FROM g
), t AS (SELECT problemId, userId, SUM(gap) AS spent FROM s WHERE gap <= 1800000000 GROUP BY problemId, userId),
h AS (SELECT problemId, SUM(spent) / 3600000000.0 AS hours, MEDIAN(spent) / 60000000.0 AS median_minutes FROM t GROUP BY problemId),
v AS (
    SELECT a.problemId, COUNT(DISTINCT a.userId) AS users, COUNT(DISTINCT (a.userId, session)) AS sessions
    FROM submissions a JOIN s ON s.userId = a.userId AND s.submittedAt = a.submittedAt GROUP BY a.problemId
)
SELECT problemId, users, sessions, CAST(COALESCE(hours, 0) AS DOUBLE) AS hours, CAST(median_minutes AS DOUBLE) AS median_minutes
FROM v LEFT JOIN h USING (problemId)
"""


def problem_work_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per problem: who worked on it, in how many sessions and for how long."""
    return working_time.problem_work_time(SourceTables(spark, source_dir).submissions_with_time())


def dropout_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each recently active user's chance of submitting nothing in the next two weeks."""
    return dropouts.dropout_warnings(SourceTables(spark, source_dir).submissions_with_time())


def compiler_message_templates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per problem: the compiler messages users met, whatever the names and numbers in them."""
    return compiler_messages.compiler_message_templates(SourceTables(spark, source_dir).judge_logs())
