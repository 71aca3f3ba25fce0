"""Column expressions for best scores, defaults and output integers.

Every expression here is a built-in Spark function, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.schemas import MISSING_ID, PRACTICE_EXAM_ID


def max_score(score: str = "resultScore") -> Column:
    """Highest non-NULL score of a group; NULL when no attempt was graded."""
    return F.max(score)


def representative_id(submit_id: str = "submitId") -> Column:
    """One attempt id per group: the smallest, so that reruns agree.

    Any attempt of the group would be a valid choice; it need not be the one
    that scored best.
    """
    return F.min(submit_id)


def shown_exam(exam: str = "examId") -> Column:
    """Exam id as the result tables show it: a practice attempt has exam -1."""
    return F.coalesce(F.col(exam), F.lit(PRACTICE_EXAM_ID).cast(T.LongType()))


def shown_id(column: str) -> Column:
    """An id as the result tables store it: NULL becomes 0."""
    return F.coalesce(F.col(column), F.lit(MISSING_ID).cast(T.LongType()))


def fill_defaults(df: DataFrame, defaults: Mapping[str, int]) -> DataFrame:
    """Replace NULLs in the named columns by the given values, keeping types."""
    out = df
    for name, value in defaults.items():
        dtype = df.schema[name].dataType
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(dtype)))
    return out


def coerce_ints(df: DataFrame, columns: Sequence[str] | Mapping[str, T.DataType]) -> DataFrame:
    """Make each named column a non-NULL integer, NULL becoming 0.

    ``columns`` is a list of names, which keep their integral type, or a
    mapping from name to the integral type to cast to. Applied as the last
    step of a job, after the -1 defaults.
    """
    if isinstance(columns, Mapping):
        targets = dict(columns)
    else:
        targets = {name: df.schema[name].dataType for name in columns}
    out = df
    for name, dtype in targets.items():
        out = out.withColumn(name, F.coalesce(F.col(name).cast(dtype), F.lit(0).cast(dtype)))
    return out


def active_flag(df: DataFrame, column: str = "isActive") -> Column:
    """True where a listing's flag is exactly 1 (or boolean true).

    NULL, 0, 2 and any other value mean inactive: the condition is NULL or
    false for them, which a filter or ``when`` treats alike. It is a plain
    comparison so that Parquet and JDBC scans can apply it themselves. A flag
    that arrives as a boolean (a TINYINT(1) read over JDBC) counts true as 1.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.BooleanType):
        return F.col(column) == F.lit(True)
    if isinstance(dtype, T.StringType):
        return F.trim(F.col(column)) == F.lit("1")
    return F.col(column) == F.lit(1)
