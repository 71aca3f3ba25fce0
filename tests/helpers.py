"""Small builders for hand-written test tables."""

from __future__ import annotations

from collections import Counter

from scoreboard import schemas

SUBMISSIONS_DDL = "submitId BIGINT, userId BIGINT, problemId BIGINT, examId BIGINT, courseId BIGINT, resultScore INT"
PROBLEMS_DDL = "problemId BIGINT, defaultScore INT"
LISTINGS_DDL = "courseProblemId BIGINT, problemId BIGINT, courseId BIGINT, isActive INT"


def rows(df, *columns):
    """Rows of ``df`` (optionally projected) as a multiset of tuples."""
    if columns:
        df = df.select(*columns)
    return Counter(tuple(r) for r in df.collect())


def fixture_a(spark):
    """Fixture A: one full run (hand-written rows covering every default rule)."""
    submissions = spark.createDataFrame(
        [
            (1, 1, 10, None, 100, 40),
            (2, 1, 10, None, 100, 100),
            (3, 1, 10, 7, 100, 100),
            (4, 1, 11, None, 100, None),
            (5, 2, 10, None, 100, 100),
            (6, 2, 10, None, 200, 50),
            (7, 3, 11, None, 100, 60),
            (8, 3, 12, None, 100, 90),
            (9, 3, 12, None, 100, None),
            (10, 4, 10, 7, None, 100),
            (11, 5, 13, None, 100, None),
            (12, 6, 11, None, 100, 50),
            (13, 6, 11, -1, 100, 20),
            (14, None, 10, None, 200, 0),
        ],
        SUBMISSIONS_DDL,
    )
    problems = spark.createDataFrame([(10, 100), (11, 50), (12, 90), (14, 100)], PROBLEMS_DDL)
    listings = spark.createDataFrame(
        [
            (1, 10, 100, 1),
            (2, 11, 100, 1),
            (3, 12, 100, 0),
            (4, 10, 200, 1),
            (5, 13, 100, 1),
            (6, 14, 100, 1),
            (7, 10, 100, 1),
            (8, 11, 100, None),
            (9, 10, 200, 2),
        ],
        LISTINGS_DDL,
    )
    return submissions, problems, listings


EXPECTED_A_SCORES = [
    (1, 0, 10, -1, 200, 0, 14),
    (2, 1, 10, -1, 100, 100, 1),
    (3, 1, 10, 7, 100, 100, 3),
    (4, 1, 11, -1, 100, -1, 4),
    (5, 2, 10, -1, 100, 100, 5),
    (6, 2, 10, -1, 200, 50, 6),
    (7, 3, 11, -1, 100, 60, 7),
    (8, 3, 12, -1, 100, 90, 8),
    (9, 4, 10, 7, 0, 100, 10),
    (10, 5, 13, -1, 100, -1, 11),
    (11, 6, 11, -1, 100, 50, 12),
    (12, 6, 11, -1, 100, 20, 13),
]

EXPECTED_A_SOLVE = [
    (1, 10, 100, 3, 3),
    (2, 11, 100, 4, 1),
    (4, 10, 200, 2, 0),
    (5, 13, 100, 1, 0),
    (7, 10, 100, 3, 3),
]

EXPECTED_A_RANKING = [(2, 150, 1), (3, 150, 1), (1, 99, 3), (6, 70, 4), (0, 0, 5), (5, -1, 6)]

__all__ = ["schemas"]
