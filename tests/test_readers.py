"""Sources are held to their declared schema."""

from __future__ import annotations

import pytest

from scoreboard import schemas
from scoreboard.sources.readers import SchemaMismatch, conform


def test_names_match_case_insensitively_and_extras_are_dropped(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 1, "x")], "courseproblemid INT, PROBLEMID INT, courseId INT, isActive INT, title STRING"
    )
    out = conform(df, schemas.COURSE_PROBLEMS)
    assert out.columns == ["courseProblemId", "problemId", "courseId", "isActive"]
    assert out.schema["courseProblemId"].dataType == schemas.COURSE_PROBLEMS["courseProblemId"].dataType


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1, 2)], "submitId BIGINT, userId BIGINT")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.SUBMISSIONS)


def test_text_column_is_an_error(spark):
    df = spark.createDataFrame([("a", 2)], "problemId STRING, defaultScore INT")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.PROBLEMS)


def test_value_that_does_not_fit_fails_when_read(spark):
    df = spark.createDataFrame([(1, 3_000_000_000)], "problemId BIGINT, defaultScore BIGINT")
    with pytest.raises(Exception):
        conform(df, schemas.PROBLEMS).collect()
    ok = spark.createDataFrame([(1, 100)], "problemId BIGINT, defaultScore BIGINT")
    assert conform(ok, schemas.PROBLEMS).collect()[0]["defaultScore"] == 100
