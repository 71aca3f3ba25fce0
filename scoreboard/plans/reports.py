"""Read-only queries over a folder of source tables.

Each function takes a session and a folder holding ``submissions``,
``problems``, ``courseproblems``, ``prior_solve_stats`` and ``prior_rankings``
as ``<name>.parquet`` and returns a DataFrame; nothing is written. The
``*_SQL`` constants state the same results in plain SQL over tables of those
names, for tests that compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreboard.functions import columns as cols
from scoreboard.operators import approx, attempts, best, diagnostics, ranking, row_ids, solving
from scoreboard.sources.readers import SourceTables

# ---------------------------------------------------------------------------
# Best scores
# ---------------------------------------------------------------------------

RAW_GROUPS_SQL = """
SELECT userId, problemId, examId, courseId,
       MAX(resultScore) AS maxScore, MIN(submitId) AS submitId
FROM submissions
GROUP BY userId, problemId, examId, courseId
"""

BEST_SCORES_SQL = f"""
SELECT CAST(COALESCE(userId, 0) AS BIGINT) AS userId,
       CAST(COALESCE(problemId, 0) AS BIGINT) AS problemId,
       CAST(COALESCE(examId, -1) AS BIGINT) AS examId,
       CAST(COALESCE(courseId, 0) AS BIGINT) AS courseId,
       CAST(COALESCE(maxScore, -1) AS INTEGER) AS maxScore,
       CAST(submitId AS BIGINT) AS submitId
FROM ({RAW_GROUPS_SQL}) g
"""


def best_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best score per user, problem, exam and course, with one attempt id."""
    return best.best_scores(SourceTables(spark, source_dir).submissions())


def read_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The submissions source under its declared schema."""
    return SourceTables(spark, source_dir).submissions()


READ_SUBMISSIONS_SQL = """
SELECT CAST(submitId AS BIGINT) AS submitId, CAST(userId AS BIGINT) AS userId,
       CAST(problemId AS BIGINT) AS problemId, CAST(examId AS BIGINT) AS examId,
       CAST(courseId AS BIGINT) AS courseId, CAST(resultScore AS INTEGER) AS resultScore
FROM submissions
"""

MAX_SCORE_SQL = f"SELECT userId, problemId, examId, courseId, CAST(maxScore AS INTEGER) AS maxScore FROM ({RAW_GROUPS_SQL}) g"


def max_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest graded score per raw group, keys as stored."""
    return best.max_scores(SourceTables(spark, source_dir).submissions())


REPRESENTATIVE_ID_SQL = f"SELECT userId, problemId, examId, courseId, submitId FROM ({RAW_GROUPS_SQL}) g"


def representative_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest attempt id per raw group, keys as stored."""
    return best.representative_ids(SourceTables(spark, source_dir).submissions())


FILL_DEFAULTS_SQL = f"""
SELECT userId, problemId, COALESCE(examId, -1) AS examId, courseId,
       CAST(COALESCE(maxScore, -1) AS INTEGER) AS maxScore
FROM ({RAW_GROUPS_SQL}) g
"""


def fill_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw groups with -1 for a missing exam and for an ungraded group."""
    raw = best.max_scores(SourceTables(spark, source_dir).submissions())
    return best.with_score_defaults(raw).select("userId", "problemId", "examId", "courseId", "maxScore")


COERCE_INTS_SQL = f"""
SELECT COALESCE(userId, 0) AS userId, COALESCE(problemId, 0) AS problemId,
       COALESCE(examId, 0) AS examId, COALESCE(courseId, 0) AS courseId,
       CAST(COALESCE(maxScore, 0) AS INTEGER) AS maxScore
FROM ({RAW_GROUPS_SQL}) g
"""


def coerce_ints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw groups with every NULL id and score stored as 0."""
    raw = best.max_scores(SourceTables(spark, source_dir).submissions())
    return cols.coerce_ints(raw, ["userId", "problemId", "examId", "courseId", "maxScore"])


PRACTICE_ONLY_SQL = f"SELECT * FROM ({BEST_SCORES_SQL}) b WHERE examId = -1"


def practice_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-score rows outside any exam."""
    return best.practice_only(best.best_scores(SourceTables(spark, source_dir).submissions()))


WITH_ROW_ID_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY userId, problemId, examId, courseId, submitId, maxScore) AS BIGINT) AS Id,
       userId, problemId, examId, courseId, maxScore, submitId
FROM ({BEST_SCORES_SQL}) b
"""


def with_row_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best scores numbered 1..N in ascending (userId, problemId, examId, courseId, submitId, maxScore)."""
    scores = best.best_scores(SourceTables(spark, source_dir).submissions())
    return row_ids.with_row_id(scores, best.ID_ORDER, "Id")


# ---------------------------------------------------------------------------
# Leaderboards
# ---------------------------------------------------------------------------

TOTAL_SCORES_SQL = f"""
SELECT userId, CAST(SUM(maxScore) AS BIGINT) AS totalScore
FROM ({BEST_SCORES_SQL}) b WHERE examId = -1 GROUP BY userId
"""

PROJECT_OUTPUT_SQL = f"SELECT userId, totalScore AS score FROM ({TOTAL_SCORES_SQL}) t"

LEADERBOARD_SQL = f"""
SELECT userId, score, CAST(RANK() OVER (ORDER BY score DESC) AS BIGINT) AS rank
FROM ({PROJECT_OUTPUT_SQL}) t
"""

LEADERBOARD_FROM_SUBMISSIONS_SQL = f"SELECT * FROM ({LEADERBOARD_SQL}) l ORDER BY score DESC, userId"


def total_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """userId, totalScore: the sum of each user's best practice scores."""
    return ranking.total_scores(best.best_scores(SourceTables(spark, source_dir).submissions()))


def project_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Practice totals under the leaderboard's names: userId, score."""
    totals = ranking.total_scores(best.best_scores(SourceTables(spark, source_dir).submissions()))
    return ranking.project_output(totals, [("userId", "userId"), ("totalScore", "score")])


def leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """userId, score, rank for every user with practice scores (row order free)."""
    return ranking.leaderboard(best.best_scores(SourceTables(spark, source_dir).submissions()))


def leaderboard_from_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The practice leaderboard sorted for display: score descending, then userId."""
    return ranking.order_by_score(leaderboard(spark, source_dir))


COMPETITION_RANK_SQL = """
SELECT userId, score, CAST(RANK() OVER (ORDER BY score DESC NULLS LAST) AS BIGINT) AS rank
FROM prior_rankings
"""


def competition_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored leaderboard re-ranked by score over the whole table."""
    stored = SourceTables(spark, source_dir).prior_rankings()
    return ranking.competition_rank(stored.drop("rank"), "score", "rank").select("userId", "score", "rank")


ORDER_BY_SCORE_SQL = "SELECT userId, score, rank FROM prior_rankings ORDER BY score DESC NULLS LAST, userId"


def order_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored leaderboard from the highest score down."""
    return ranking.order_by_score(SourceTables(spark, source_dir).prior_rankings())


SCORE_HISTOGRAM_SQL = f"""
SELECT score, users,
       CAST(1 + COALESCE(SUM(users) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS BIGINT) AS rank
FROM (SELECT score, CAST(COUNT(*) AS BIGINT) AS users FROM ({PROJECT_OUTPUT_SQL}) t GROUP BY score) h
"""


def score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """score, users, rank: how many users share each practice total."""
    totals = project_output(spark, source_dir)
    return ranking.score_histogram(totals, "score").select("score", "users", "rank")


COURSE_LEADERBOARD_SQL = f"""
SELECT courseId, userId, score,
       CAST(RANK() OVER (PARTITION BY courseId ORDER BY score DESC) AS BIGINT) AS rank
FROM (SELECT courseId, userId, CAST(SUM(maxScore) AS BIGINT) AS score
      FROM ({BEST_SCORES_SQL}) b WHERE examId = -1 GROUP BY courseId, userId) t
"""


def course_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """courseId, userId, score, rank: practice leaderboards of every course."""
    return ranking.course_leaderboard(best.best_scores(SourceTables(spark, source_dir).submissions()))


EXAM_LEADERBOARD_SQL = f"""
SELECT examId, userId, score,
       CAST(RANK() OVER (PARTITION BY examId ORDER BY score DESC) AS BIGINT) AS rank
FROM (SELECT examId, userId, CAST(SUM(maxScore) AS BIGINT) AS score
      FROM ({BEST_SCORES_SQL}) b WHERE examId <> -1 GROUP BY examId, userId) t
"""


def exam_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """examId, userId, score, rank: the leaderboard of every exam."""
    return ranking.exam_leaderboard(best.best_scores(SourceTables(spark, source_dir).submissions()))


TOP_K = 100

LEADERBOARD_TOP_K_SQL = f"SELECT * FROM ({LEADERBOARD_SQL}) l WHERE rank <= {TOP_K} ORDER BY score DESC, userId"


def leaderboard_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user ranked 100 or better, ties at the border included, sorted."""
    return ranking.top_of_leaderboard(best.best_scores(SourceTables(spark, source_dir).submissions()), TOP_K)


QUANTILE_LEVELS = (0.5, 0.9, 0.99)


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """p, score: approximate leaderboard cut-offs at the median, 90th and 99th percentile."""
    return approx.score_quantiles(project_output(spark, source_dir), QUANTILE_LEVELS)


def approx_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """userId, score, approx_rank within one percent of the user count."""
    return approx.approx_rank(project_output(spark, source_dir)).select("userId", "score", "approx_rank")


RANK_CHANGES_SQL = f"""
SELECT COALESCE(o.userId, n.userId) AS userId, o.score AS old_score, o.rank AS old_rank,
       n.score AS new_score, n.rank AS new_rank, o.rank - n.rank AS rank_gain
FROM prior_rankings o FULL OUTER JOIN ({LEADERBOARD_SQL}) n ON o.userId = n.userId
"""


def rank_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's stored and fresh score and rank, and the rank gained."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.rank_changes(leaderboard(spark, source_dir), tables.prior_rankings())


STALE_RANKINGS_SQL = """
SELECT * FROM prior_rankings r
WHERE r.userId NOT IN (SELECT COALESCE(userId, 0) FROM submissions WHERE examId IS NULL OR examId = -1)
"""


def stale_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored leaderboard rows of users without practice scores now."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.stale_rankings(tables.submissions(), tables.prior_rankings())


MULTI_COURSE_SCORES_SQL = f"""
SELECT userId, problemId, CAST(COUNT(DISTINCT courseId) AS BIGINT) AS courses,
       CAST(COUNT(*) AS BIGINT) AS "rows", CAST(SUM(maxScore) AS BIGINT) AS points
FROM ({BEST_SCORES_SQL}) b WHERE examId = -1
GROUP BY userId, problemId HAVING COUNT(DISTINCT courseId) >= 2
"""


def multi_course_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """User and problem pairs with practice scores in two or more courses."""
    return diagnostics.multi_course_scores(best.best_scores(SourceTables(spark, source_dir).submissions()))


EXAM_ONLY_USERS_SQL = f"""
SELECT userId, CAST(COUNT(*) AS BIGINT) AS exam_rows, CAST(COUNT(DISTINCT examId) AS BIGINT) AS exams
FROM ({BEST_SCORES_SQL}) b GROUP BY userId HAVING SUM(CASE WHEN examId = -1 THEN 1 ELSE 0 END) = 0
"""


def exam_only_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose best scores are all exam rows."""
    return diagnostics.exam_only_users(best.best_scores(SourceTables(spark, source_dir).submissions()))


USER_PROGRESS_SQL = f"""
SELECT userId, CAST(COUNT(*) AS BIGINT) AS "groups",
       CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM problems p WHERE p.problemId = b.problemId
                                  AND p.defaultScore = b.maxScore) THEN 1 ELSE 0 END) AS BIGINT) AS finished,
       CAST(SUM(CASE WHEN maxScore = -1 THEN 1 ELSE 0 END) AS BIGINT) AS ungraded
FROM ({BEST_SCORES_SQL}) b GROUP BY userId
"""


def user_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: best-score groups, how many reached full marks, how many were never graded."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.user_progress(best.best_scores(tables.submissions()), tables.problems())


# ---------------------------------------------------------------------------
# Solve statistics
# ---------------------------------------------------------------------------

ACTIVE_ONLY_SQL = "SELECT courseProblemId, problemId, courseId, isActive FROM courseproblems WHERE isActive = 1"

ATTACH_FULL_MARK_SQL = f"""
SELECT b.*, p.defaultScore FROM ({BEST_SCORES_SQL}) b JOIN problems p ON p.problemId = b.problemId
"""

FULL_MARKS_ONLY_SQL = f"SELECT * FROM ({ATTACH_FULL_MARK_SQL}) a WHERE maxScore = defaultScore"

SUBMITTED_COUNTS_SQL = f"""
SELECT problemId, courseId, CAST(COUNT(*) AS BIGINT) AS submittedUser
FROM ({BEST_SCORES_SQL}) b GROUP BY problemId, courseId
"""

FINISHED_COUNTS_SQL = f"""
SELECT problemId, courseId, CAST(COUNT(*) AS BIGINT) AS finishedUser
FROM ({FULL_MARKS_ONLY_SQL}) f GROUP BY problemId, courseId
"""

COMBINE_COUNTS_SQL = f"""
SELECT s.problemId, s.courseId, s.submittedUser, CAST(COALESCE(f.finishedUser, 0) AS BIGINT) AS finishedUser
FROM ({SUBMITTED_COUNTS_SQL}) s
LEFT JOIN ({FINISHED_COUNTS_SQL}) f ON s.problemId = f.problemId AND s.courseId = f.courseId
"""

ATTACH_LISTING_SQL = f"""
SELECT l.courseProblemId, s.problemId, s.courseId, s.submittedUser
FROM ({SUBMITTED_COUNTS_SQL}) s
JOIN ({ACTIVE_ONLY_SQL}) l ON l.problemId = s.problemId AND l.courseId = s.courseId
"""

SOLVE_STATS_SQL = f"""
SELECT l.courseProblemId, c.problemId, c.courseId, c.submittedUser, c.finishedUser
FROM ({COMBINE_COUNTS_SQL}) c
JOIN ({ACTIVE_ONLY_SQL}) l ON l.problemId = c.problemId AND l.courseId = c.courseId
"""

LISTING_SOLVE_RATE_SQL = f"""
SELECT *, CAST(finishedUser AS DOUBLE) / CAST(submittedUser AS DOUBLE) AS solve_rate FROM ({SOLVE_STATS_SQL}) s
"""

COURSE_SOLVE_SUMMARY_SQL = f"""
SELECT courseId, CAST(COUNT(*) AS BIGINT) AS listings, CAST(SUM(submittedUser) AS BIGINT) AS submitted,
       CAST(SUM(finishedUser) AS BIGINT) AS finished
FROM ({SOLVE_STATS_SQL}) s GROUP BY courseId
"""


def active_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose isActive is exactly 1."""
    return solving.active_only(SourceTables(spark, source_dir).course_problems())


def attach_full_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-score rows with their problem's full mark (one row per catalogue row)."""
    tables = SourceTables(spark, source_dir)
    return solving.attach_full_mark(best.best_scores(tables.submissions()), tables.problems())


def full_marks_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-score rows paired with a catalogue row whose full mark they hit exactly."""
    return solving.full_marks_only(attach_full_mark(spark, source_dir))


def submitted_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-score rows per problem and course, exam rows included."""
    return solving.submitted_counts(best.best_scores(SourceTables(spark, source_dir).submissions()))


def finished_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full-mark pairs per problem and course."""
    tables = SourceTables(spark, source_dir)
    return solving.finished_counts(best.best_scores(tables.submissions()), tables.problems())


def combine_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt and finish counts per problem and course; 0 where nobody finished."""
    tables = SourceTables(spark, source_dir)
    return solving.pair_counts(best.best_scores(tables.submissions()), tables.problems())


def attach_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt counts with the ids of the active listings of their problem and course."""
    tables = SourceTables(spark, source_dir)
    counts = solving.submitted_counts(best.best_scores(tables.submissions()))
    return solving.attach_listing(counts, tables.course_problems())


def solve_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """courseProblemId, problemId, courseId, submittedUser, finishedUser per active tried listing."""
    tables = SourceTables(spark, source_dir)
    return solving.solve_stats(best.best_scores(tables.submissions()), tables.problems(), tables.course_problems())


def listing_solve_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Solve statistics with the share of full-mark rows."""
    return solving.listing_solve_rate(solve_stats(spark, source_dir))


def course_solve_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course: active listings tried, best-score rows and full-mark rows."""
    return solving.course_solve_summary(solve_stats(spark, source_dir))


STALE_SOLVE_STATS_SQL = """
SELECT * FROM prior_solve_stats s
WHERE s.courseProblemId NOT IN (
    SELECT l.courseProblemId FROM courseproblems l
    WHERE l.isActive = 1 AND EXISTS (SELECT 1 FROM submissions x
                                     WHERE x.problemId = l.problemId AND COALESCE(x.courseId, 0) = l.courseId))
"""


def stale_solve_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored solve-statistics rows a keyed refresh would leave untouched."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.stale_solve_stats(tables.submissions(), tables.course_problems(), tables.prior_solve_stats())


UNLISTED_SCORES_SQL = f"""
SELECT b.* FROM ({BEST_SCORES_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM courseproblems l
                  WHERE l.isActive = 1 AND l.problemId = b.problemId AND l.courseId = b.courseId)
"""


def unlisted_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-score rows no active listing offers."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.unlisted_scores(best.best_scores(tables.submissions()), tables.course_problems())


ORPHAN_PROBLEM_SCORES_SQL = f"""
SELECT b.* FROM ({BEST_SCORES_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM problems p WHERE p.problemId = b.problemId)
"""


def orphan_problem_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-score rows of problems missing from the catalogue."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.orphan_problem_scores(best.best_scores(tables.submissions()), tables.problems())


OVER_FULL_MARKS_SQL = f"SELECT * FROM ({ATTACH_FULL_MARK_SQL}) a WHERE maxScore > defaultScore"


def over_full_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best scores above their problem's full mark, with that mark."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.over_full_marks(best.best_scores(tables.submissions()), tables.problems())


DUPLICATE_LISTINGS_SQL = """
SELECT problemId, courseId, CAST(COUNT(*) AS BIGINT) AS listings,
       CAST(SUM(CASE WHEN isActive = 1 THEN 1 ELSE 0 END) AS BIGINT) AS active_listings
FROM courseproblems GROUP BY problemId, courseId HAVING COUNT(*) >= 2
"""


def duplicate_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problem and course pairs listed more than once."""
    return diagnostics.duplicate_listings(SourceTables(spark, source_dir).course_problems())


PROBLEM_FULL_MARK_CONFLICTS_SQL = """
SELECT problemId, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT defaultScore) AS BIGINT) AS marks,
       MIN(defaultScore) AS min_mark, MAX(defaultScore) AS max_mark
FROM problems GROUP BY problemId HAVING COUNT(*) >= 2
"""


def problem_full_mark_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems imported more than once, with the full marks they carry."""
    return diagnostics.problem_full_mark_conflicts(SourceTables(spark, source_dir).problems())


QUARANTINE_SUBMISSIONS_SQL = """
SELECT DISTINCT submitId, reason FROM (
    SELECT submitId, 'no_user' AS reason FROM submissions WHERE userId IS NULL
    UNION ALL SELECT submitId, 'no_course' FROM submissions WHERE courseId IS NULL
    UNION ALL SELECT submitId, 'unknown_problem' FROM submissions s
        WHERE s.problemId IS NULL OR NOT EXISTS (SELECT 1 FROM problems p WHERE p.problemId = s.problemId)
    UNION ALL SELECT submitId, 'exam_minus_one' FROM submissions WHERE examId = -1
) r
"""


def quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """submitId, reason for attempts attributed only by default values."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.quarantine_report(tables.submissions(), tables.problems())


SOLVE_STATS_CHANGES_SQL = f"""
SELECT COALESCE(o.courseProblemId, n.courseProblemId) AS courseProblemId,
       o.submittedUser AS old_submitted, o.finishedUser AS old_finished,
       n.submittedUser AS new_submitted, n.finishedUser AS new_finished
FROM prior_solve_stats o FULL OUTER JOIN ({SOLVE_STATS_SQL}) n ON o.courseProblemId = n.courseProblemId
"""


def solve_stats_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored versus fresh attempt and finish counts per listing."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.solve_stats_changes(solve_stats(spark, source_dir), tables.prior_solve_stats())


REJUDGED_ATTEMPTS_SQL = """
SELECT submitId, CAST(COUNT(*) AS BIGINT) AS copies, MIN(resultScore) AS low_score, MAX(resultScore) AS high_score,
       CAST(COUNT(*) - COUNT(resultScore) AS BIGINT) AS ungraded_copies
FROM submissions GROUP BY submitId
HAVING MIN(resultScore) <> MAX(resultScore) OR (COUNT(resultScore) > 0 AND COUNT(resultScore) < COUNT(*))
"""


def rejudged_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt ids stored more than once with different scores."""
    return diagnostics.rejudged_attempts(SourceTables(spark, source_dir).submissions())


PROBLEM_DIFFICULTY_SQL = f"""
SELECT problemId, CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM problems p WHERE p.problemId = b.problemId
                                  AND p.defaultScore = b.maxScore) THEN 1 ELSE 0 END) AS BIGINT) AS finished,
       CAST(SUM(CASE WHEN maxScore = -1 THEN 1 ELSE 0 END) AS BIGINT) AS ungraded,
       CAST(COUNT(DISTINCT userId) AS BIGINT) AS users,
       CAST(SUM(CASE WHEN EXISTS (SELECT 1 FROM problems p WHERE p.problemId = b.problemId
                                  AND p.defaultScore = b.maxScore) THEN 1 ELSE 0 END) AS DOUBLE)
           / CAST(COUNT(*) AS DOUBLE) AS solve_rate
FROM ({BEST_SCORES_SQL}) b GROUP BY problemId
"""


def problem_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per problem: best-score rows, full-mark rows, ungraded rows, users and solve rate."""
    tables = SourceTables(spark, source_dir)
    return diagnostics.problem_difficulty(best.best_scores(tables.submissions()), tables.problems())


# ---------------------------------------------------------------------------
# Single attempts
# ---------------------------------------------------------------------------

ATTEMPTS_TO_FULL_MARK_SQL = """
WITH a AS (
    SELECT userId, problemId, examId, courseId, submitId, MIN(submittedAt) AS first_at, MAX(resultScore) AS score
    FROM submissions WHERE userId IS NOT NULL GROUP BY ALL
), n AS (
    SELECT *, MAX(score) OVER (PARTITION BY userId, problemId, examId, courseId) AS best,
           ROW_NUMBER() OVER (PARTITION BY userId, problemId, examId, courseId ORDER BY first_at, submitId) AS number
    FROM a
), g AS (
    SELECT problemId, best, MIN(number) FILTER (WHERE score = best) AS needed
    FROM n GROUP BY userId, problemId, examId, courseId, best
), d AS (
    SELECT *, EXISTS (SELECT 1 FROM problems p WHERE p.problemId = g.problemId AND p.defaultScore = g.best) AS done FROM g
)
SELECT problemId, COUNT(*) AS tried, COUNT(*) FILTER (WHERE done) AS finished,
       COUNT(*) FILTER (WHERE done AND needed = 1) AS first_try,
       AVG(needed) FILTER (WHERE done) AS mean_attempts, MEDIAN(needed) FILTER (WHERE done) AS median_attempts
FROM d GROUP BY problemId
"""


def attempts_to_full_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per problem: how many attempts a full mark takes, and how many users never get it."""
    tables = SourceTables(spark, source_dir)
    return attempts.attempts_to_full_mark(tables.submissions_with_time(), tables.problems())


LANGUAGE_SOLVE_RATES_SQL = r"""
WITH s AS (
    SELECT *, regexp_replace(lower(language),
        '[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g') AS name
    FROM submissions
), g AS (
    SELECT name, problemId, MAX(resultScore) AS best FROM s GROUP BY userId, problemId, examId, courseId, name
), d AS (
    SELECT name, EXISTS (SELECT 1 FROM problems p WHERE p.problemId = g.problemId AND p.defaultScore = g.best) AS done FROM g
)
SELECT name AS language, COUNT(*) AS tried, COUNT(*) FILTER (WHERE done) AS finished,
       COUNT(*) FILTER (WHERE done) / COUNT(*)::DOUBLE AS solve_rate
FROM d GROUP BY name
"""


def language_solve_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per programming language, however it was typed: tried and finished groups and their ratio."""
    tables = SourceTables(spark, source_dir)
    return attempts.language_solve_rates(tables.submissions_with_language(), tables.problems())


TEST_CASE_REPORT_SQL = """
WITH j AS (SELECT DISTINCT submitId, problemId, testScores FROM submissions WHERE testScores IS NOT NULL),
t AS (
    SELECT problemId, UNNEST(testScores) AS points, UNNEST(range(1, len(testScores) + 1)) AS test_no,
           len(list_filter(testScores, lambda x: COALESCE(x, 0) <= 0)) AS failures
    FROM j
)
SELECT problemId, CAST(test_no AS INTEGER) AS test_no, COUNT(*) AS judged, COUNT(*) FILTER (WHERE points > 0) AS passed,
       COUNT(*) FILTER (WHERE points > 0) / COUNT(*)::DOUBLE AS pass_rate,
       COUNT(*) FILTER (WHERE COALESCE(points, 0) <= 0 AND failures = 1) AS only_failure
FROM t GROUP BY problemId, test_no
"""


def test_case_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per problem and test case: how often it is passed, and how often it alone fails."""
    return attempts.test_case_report(SourceTables(spark, source_dir).test_scores())


REJUDGE_EFFECTS_SQL = """
WITH c AS (
    SELECT *, changeId = MAX(changeId) OVER (PARTITION BY submitId) AS stands
    FROM submission_changes WHERE kind <> 'delete'
), g AS (
    SELECT userId, problemId, examId, courseId, COALESCE(MAX(resultScore), -1) AS stored_max,
           COALESCE(MAX(resultScore) FILTER (WHERE stands), -1) AS corrected_max
    FROM c GROUP BY userId, problemId, examId, courseId
)
SELECT COALESCE(userId, 0) AS userId, problemId, COALESCE(examId, -1) AS examId, COALESCE(courseId, 0) AS courseId,
       stored_max, corrected_max,
       (SELECT MIN(submitId) FROM c WHERE c.userId IS NOT DISTINCT FROM g.userId AND c.problemId = g.problemId
        AND c.examId IS NOT DISTINCT FROM g.examId AND c.courseId IS NOT DISTINCT FROM g.courseId
        AND c.resultScore = g.stored_max) AS submitId
FROM g WHERE stored_max <> corrected_max
"""


def rejudge_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best scores that rest on a score which a later rejudge replaced."""
    return attempts.rejudge_effects(SourceTables(spark, source_dir).submission_changes())
