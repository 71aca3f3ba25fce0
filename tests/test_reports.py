"""Every report on hand-worked rows: the attempts of fixture A, and small made-up tables beside them."""

from __future__ import annotations

from collections import Counter

import pytest

from scoreboard.operators import best, diagnostics, ranking, solving
from tests.helpers import PROBLEMS_DDL, SUBMISSIONS_DDL, fixture_a, rows

RANKING_DDL = "userId BIGINT, score BIGINT, rank BIGINT"
STATS_DDL = "courseProblemId BIGINT, problemId BIGINT, courseId BIGINT, submittedUser BIGINT, finishedUser BIGINT"


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_a(spark)


@pytest.fixture(scope="module")
def scores(tables):
    return best.best_scores(tables[0])


def test_quarantine_gives_every_reason_of_a_row_once(spark, tables):
    submissions, problems, _ = tables
    faulty = spark.createDataFrame([(15, None, 99, -1, None, 5)] * 2, SUBMISSIONS_DDL)
    single = [(14, "no_user"), (10, "no_course"), (11, "unknown_problem"), (13, "exam_minus_one")]
    every = [(15, reason) for _, reason in single]
    assert rows(diagnostics.quarantine_report(submissions.unionByName(faulty), problems)) == Counter(single + every)


def test_scores_in_several_courses_and_users_only_in_exams(scores):
    assert rows(diagnostics.multi_course_scores(scores)) == Counter([(2, 10, 2, 2, 150)])
    assert rows(diagnostics.exam_only_users(scores)) == Counter([(4, 1, 1)])


def test_user_progress(tables, scores):
    expected = [(0, 1, 0, 0), (1, 3, 2, 1), (2, 2, 1, 0), (3, 2, 1, 0), (4, 1, 1, 0), (5, 1, 0, 1), (6, 2, 1, 0)]
    assert rows(diagnostics.user_progress(scores, tables[1])) == Counter(expected)


def test_scores_that_other_tables_do_not_cover(tables, scores):
    _, problems, listings = tables
    assert rows(diagnostics.unlisted_scores(scores, listings)) == Counter([(3, 12, -1, 100, 90, 8), (4, 10, 7, 0, 100, 10)])
    assert rows(diagnostics.orphan_problem_scores(scores, problems)) == Counter([(5, 13, -1, 100, -1, 11)])
    assert rows(diagnostics.over_full_marks(scores, problems)) == Counter([(3, 11, -1, 100, 60, 7, 50)])


def test_repeated_listings_and_catalogue_rows(spark, tables):
    assert rows(diagnostics.duplicate_listings(tables[2])) == Counter([(10, 100, 2, 2), (11, 100, 2, 1), (10, 200, 2, 1)])
    catalogue = [(10, 100), (10, 80), (11, 50), (11, 50), (12, None), (12, 90), (13, 1), (14, None), (14, None)]
    found = diagnostics.problem_full_mark_conflicts(spark.createDataFrame(catalogue, PROBLEMS_DDL))
    assert rows(found) == Counter([(10, 2, 2, 80, 100), (11, 2, 1, 50, 50), (12, 2, 1, 90, 90), (14, 2, 0, None, None)])


def test_rows_that_a_keyed_refresh_leaves_alone(spark, tables):
    submissions, _, listings = tables
    # User 4 only took an exam, user 9 has no attempts; listings 3 and 6 are inactive or untried.
    stored = spark.createDataFrame([(0, 5, 4), (1, 120, 1), (4, 100, 2), (9, 7, 3)], RANKING_DDL)
    assert rows(diagnostics.stale_rankings(submissions, stored)) == Counter([(4, 100, 2), (9, 7, 3)])
    stats = spark.createDataFrame([(1, 10, 100, 9, 9), (3, 12, 100, 4, 2), (4, 10, 200, 1, 1), (6, 14, 100, 3, 0)], STATS_DDL)
    assert rows(diagnostics.stale_solve_stats(submissions, listings, stats)) == Counter([(3, 12, 100, 4, 2), (6, 14, 100, 3, 0)])


def test_changes_against_stored_tables(spark, tables, scores):
    stored = spark.createDataFrame([(1, 120, 1), (9, 5, 2)], RANKING_DDL)
    fresh = spark.createDataFrame([(2, 150, 1), (1, 99, 3)], RANKING_DDL)
    expected = [(1, 120, 1, 99, 3, -2), (2, None, None, 150, 1, None), (9, 5, 2, None, None, None)]
    assert rows(diagnostics.rank_changes(fresh, stored)) == Counter(expected)
    stats = spark.createDataFrame([(1, 10, 100, 2, 1), (3, 12, 100, 4, 2)], STATS_DDL)
    found = diagnostics.solve_stats_changes(solving.solve_stats(scores, *tables[1:]), stats)
    new = [(2, None, None, 4, 1), (4, None, None, 2, 0), (5, None, None, 1, 0), (7, None, None, 3, 3)]
    assert rows(found) == Counter([(1, 2, 1, 3, 3), (3, 4, 2, None, None), *new])


def test_rejudged_attempts(spark):
    copies = [(1, 40), (1, 100), (2, 50), (2, 50), (3, None), (3, 70), (4, None), (4, None), (5, 10)]
    submissions = spark.createDataFrame([(i, 1, 10, None, 100, score) for i, score in copies], SUBMISSIONS_DDL)
    assert rows(diagnostics.rejudged_attempts(submissions)) == Counter([(1, 2, 40, 100, 0), (3, 2, 70, 70, 1)])


def test_problem_difficulty_counts_a_score_once(spark, tables, scores):
    twice = tables[1].unionByName(spark.createDataFrame([(10, 100), (10, 50)], PROBLEMS_DDL))
    expected = [(11, 4, 1, 1, 3, 0.25), (12, 1, 1, 0, 1, 1.0), (13, 1, 0, 1, 1, 0.0)]
    assert rows(diagnostics.problem_difficulty(scores, tables[1])) == Counter([(10, 6, 4, 0, 4, 4 / 6), *expected])
    assert rows(diagnostics.problem_difficulty(scores, twice)) == Counter([(10, 6, 5, 0, 4, 5 / 6), *expected])


def test_leaderboards_of_courses_and_exams(spark, scores):
    first = [(100, 3, 150, 1), (100, 2, 100, 2), (100, 1, 99, 3), (100, 6, 70, 4), (100, 5, -1, 5)]
    assert rows(ranking.course_leaderboard(scores)) == Counter([*first, (200, 2, 50, 1), (200, 0, 0, 2)])
    assert rows(ranking.exam_leaderboard(scores)) == Counter([(7, 1, 100, 1), (7, 4, 100, 1)])
    totals = spark.createDataFrame([(u, s) for u, s in enumerate((150, 150, 99, 70, 0, -1))], "userId BIGINT, score BIGINT")
    shared = [(150, 2, 1), (99, 1, 3), (70, 1, 4), (0, 1, 5), (-1, 1, 6)]
    assert rows(ranking.score_histogram(totals), "score", "users", "rank") == Counter(shared)
    top = [tuple(r) for r in ranking.top_of_leaderboard(scores, 3).collect()]
    assert top == [(2, 150, 1), (3, 150, 1), (1, 99, 3)]
    assert [r.userId for r in ranking.top_of_leaderboard(scores, 1).collect()] == [2, 3]


def test_solve_rates_of_listings_and_courses(spark, tables, scores):
    # A second catalogue row of problem 11 lets its 60 points count as finished, too.
    problems = tables[1].unionByName(spark.createDataFrame([(11, 60)], PROBLEMS_DDL))
    stats = solving.solve_stats(scores, problems, tables[2])
    rates = {(1, 1.0), (2, 0.5), (4, 0.0), (5, 0.0), (7, 1.0)}
    assert {tuple(r) for r in solving.listing_solve_rate(stats).select("courseProblemId", "solve_rate").collect()} == rates
    assert rows(solving.course_solve_summary(stats)) == Counter([(100, 4, 11, 8), (200, 1, 2, 0)])
