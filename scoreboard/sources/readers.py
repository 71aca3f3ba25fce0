"""Readers that hold every source to a declared schema.

A source is read with the column set and types a job needs. Names match
case-insensitively (``courseproblemId`` is ``courseProblemId``); extra source
columns are ignored and never scanned. A missing column, or a column whose
type cannot hold the declared one, raises instead of turning into NULLs, and
a value that does not fit the declared type raises when it is read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard import schemas

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType, T.FloatType, T.DoubleType)
_INTEGRAL_ORDER = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaMismatch(ValueError):
    """A source lacks a required column or stores it in an unusable type."""


def _fits_without_check(source: T.DataType, target: T.DataType) -> bool:
    """True when every value of ``source`` is exactly representable in ``target``."""
    if type(source) is type(target):
        return True
    if isinstance(target, T.TimestampType) and isinstance(source, (T.TimestampNTZType, T.DateType)):
        # Wall-clock times are read in the session time zone (UTC for the jobs).
        return True
    s, t = _INTEGRAL_ORDER.get(type(source)), _INTEGRAL_ORDER.get(type(target))
    return s is not None and t is not None and s <= t


def _conformed(name: str, source: T.DataType, field: T.StructField) -> Column:
    target = field.dataType
    col = F.col(name)
    if _fits_without_check(source, target):
        return col.cast(target).alias(field.name)
    if isinstance(target, T.BooleanType) and isinstance(source, T.BooleanType):
        return col.alias(field.name)
    if not isinstance(source, _NUMERIC) or not isinstance(target, _NUMERIC):
        raise SchemaMismatch(f"column {name} has type {source.simpleString()}, expected {target.simpleString()}")
    # A narrowing or fractional source: keep the value only if it survives the
    # round trip, otherwise fail the task with a clear message.
    narrowed = F.try_cast(col, target) if hasattr(F, "try_cast") else col.cast(target)
    return (
        F.when(col.isNull(), F.lit(None).cast(target))
        .when(narrowed.isNotNull() & (narrowed.cast(source) == col), narrowed)
        .otherwise(
            F.raise_error(
                F.concat(F.lit(f"value of {name} does not fit {target.simpleString()}: "), col.cast("string"))
            ).cast(target)
        )
        .alias(field.name)
    )


def conform(df: DataFrame, schema: T.StructType, optional: tuple[str, ...] = ()) -> DataFrame:
    """Select ``schema``'s columns from ``df``, matched case-insensitively and cast.

    Columns named in ``optional`` may be missing and then read as NULL; every
    other missing column raises :class:`SchemaMismatch`.
    """
    by_lower = {}
    for field in df.schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    cols = []
    missing = []
    for field in schema.fields:
        found = by_lower.get(field.name.lower())
        if found is None:
            if field.name in optional:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            missing.append(field.name)
            continue
        if isinstance(field.dataType, T.IntegerType) and field.name == "isActive" and isinstance(
            found.dataType, T.BooleanType
        ):
            # A boolean activity flag keeps its type; active_flag reads both.
            cols.append(F.col(found.name).alias(field.name))
            continue
        cols.append(_conformed(found.name, found.dataType, field))
    if missing:
        raise SchemaMismatch(f"missing required column(s): {', '.join(missing)}")
    return df.select(*cols)


def table_path(source_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table with a declared schema (column pruning keeps only its columns)."""
    return conform(spark.read.parquet(path), schema)


def read_submissions(spark: SparkSession, path: str) -> DataFrame:
    """Attempts: submitId, userId, problemId, examId, courseId, resultScore."""
    return read_parquet(spark, path, schemas.SUBMISSIONS)


def read_submissions_with_time(spark: SparkSession, path: str) -> DataFrame:
    """Attempts with their event time ``submittedAt``."""
    return read_parquet(spark, path, schemas.SUBMISSIONS_WITH_TIME)


def read_problems(spark: SparkSession, path: str) -> DataFrame:
    """Problem catalogue: problemId and its full mark defaultScore."""
    return read_parquet(spark, path, schemas.PROBLEMS)


def read_course_problems(spark: SparkSession, path: str) -> DataFrame:
    """Course listings: courseProblemId, problemId, courseId, isActive."""
    return read_parquet(spark, path, schemas.COURSE_PROBLEMS)


def read_solve_stats(spark: SparkSession, path: str) -> DataFrame:
    """A stored problemsolvingresult table."""
    return read_parquet(spark, path, schemas.PROBLEM_SOLVING_RESULT)


def read_rankings(spark: SparkSession, path: str) -> DataFrame:
    """A stored rankingtable."""
    return read_parquet(spark, path, schemas.RANKING_TABLE)


class SourceTables:
    """The input tables of one site, stored as ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def submissions(self) -> DataFrame:
        return read_submissions(self.spark, self.path("submissions"))

    def submissions_with_time(self) -> DataFrame:
        return read_submissions_with_time(self.spark, self.path("submissions"))

    def submissions_with_language(self) -> DataFrame:
        return read_parquet(self.spark, self.path("submissions"), schemas.SUBMISSIONS_WITH_LANGUAGE)

    def test_scores(self) -> DataFrame:
        return read_parquet(self.spark, self.path("submissions"), schemas.TEST_SCORES)

    def judge_logs(self) -> DataFrame:
        return read_parquet(self.spark, self.path("submissions"), schemas.JUDGE_LOGS)

    def submission_changes(self) -> DataFrame:
        return read_parquet(self.spark, self.path("submission_changes"), schemas.SUBMISSION_CHANGES)

    def timed_changes(self) -> DataFrame:
        return read_parquet(self.spark, self.path("submission_changes"), schemas.TIMED_CHANGES)

    def problems(self) -> DataFrame:
        return read_problems(self.spark, self.path("problems"))

    def course_problems(self) -> DataFrame:
        return read_course_problems(self.spark, self.path("courseproblems"))

    def prior_solve_stats(self) -> DataFrame:
        return read_solve_stats(self.spark, self.path("prior_solve_stats"))

    def prior_rankings(self) -> DataFrame:
        return read_rankings(self.spark, self.path("prior_rankings"))
