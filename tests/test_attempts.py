"""Reports on single attempts, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from scoreboard.operators import attempts
from tests.helpers import PROBLEMS_DDL, SUBMISSIONS_DDL


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_attempts_up_to_the_first_best_score(spark):
    at = lambda hour: dt.datetime(2026, 9, 1, hour)
    submissions = spark.createDataFrame(
        [
            (1, 1, 10, None, 5, 40, at(1)),
            (2, 1, 10, None, 5, 100, at(2)),  # the second attempt reaches the mark
            (2, 1, 10, None, 5, 100, at(2)),  # a repeated row is no attempt
            (3, 1, 10, None, 5, 100, at(3)),
            (4, 1, 10, -1, 5, 100, at(4)),  # exam -1 is not the NULL exam: first try
            (5, 2, 10, None, None, 120, at(5)),  # above the mark: never finished
            (6, None, 10, None, 5, 100, at(6)),  # deleted account
            (7, 3, 11, None, 5, None, at(7)),  # never graded
        ],
        SUBMISSIONS_DDL + ", submittedAt TIMESTAMP",
    )
    problems = spark.createDataFrame([(10, 100), (10, 100), (11, None)], PROBLEMS_DDL)
    found = _rows(attempts.attempts_to_full_mark(submissions, problems))
    assert found == [(10, 3, 2, 1, 1.5, 1.5), (11, 1, 0, 0, None, None)]


def test_languages_differ_only_by_more_than_case_and_white_space(spark):
    submissions = spark.createDataFrame(
        [
            (1, 1, 10, None, 5, 100, "PYTHON 3"),
            (2, 1, 10, None, 5, 0, "python3 "),
            (3, None, 10, None, 5, 50, " Python 3"),
            (4, 1, 10, None, 5, 0, "C++"),
            (5, 1, 10, None, 5, None, " \t"),
        ],
        SUBMISSIONS_DDL + ", language STRING",
    )
    problems = spark.createDataFrame([(10, 100), (10, 50)], PROBLEMS_DDL)
    found = _rows(attempts.language_solve_rates(submissions, problems))
    assert found == [("", 1, 0, 0.0), ("c++", 1, 0, 0.0), ("python3", 2, 2, 1.0)]


def test_a_test_that_alone_fails(spark):
    submissions = spark.createDataFrame(
        [(1, 10, [5, 0]), (1, 10, [5, 0]), (1, 10, [5, 5]), (2, 10, [None, 0]), (3, 10, [0]), (4, 10, []), (5, 10, None)],
        "submitId LONG, problemId LONG, testScores ARRAY<INT>",
    )
    assert _rows(attempts.test_case_report(submissions)) == [(10, 1, 4, 2, 0.5, 1), (10, 2, 3, 1, 1 / 3, 1)]


def test_best_scores_that_a_rejudge_replaced(spark):
    changes = spark.createDataFrame(
        [
            (3, "rejudge", 1, 1, 10, None, 5, 60),  # before the change it follows
            (1, "submit", 1, 1, 10, None, 5, 100),
            (2, "submit", 2, 1, 10, None, 5, 70),
            (4, "delete", 2, 1, 10, None, 5, None),  # ignored
            (5, "submit", 3, None, 10, -1, None, 30),
            (6, "rejudge", 3, None, 10, -1, None, None),  # no longer graded
            (7, "submit", 4, 2, 10, None, 5, 10),
            (8, "rejudge", 4, 2, 10, None, 5, 20),  # raised: nothing to correct
        ],
        "changeId LONG, kind STRING, " + SUBMISSIONS_DDL,
    )
    assert _rows(attempts.rejudge_effects(changes)) == [(0, 10, -1, 0, 30, -1, 3), (1, 10, -1, 5, 100, 70, 1)]
