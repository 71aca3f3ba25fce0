"""One vocabulary for reading and writing tables, whatever holds them.

A *source* is a Parquet location or a :class:`~scoreboard.sources.jdbc.JdbcTable`;
a *target* is a :class:`~scoreboard.sources.tables.ParquetTable` or a
:class:`~scoreboard.sources.jdbc.JdbcTable`. Both target kinds replace their
content atomically and upsert by key without a moment of missing rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from scoreboard.sources.readers import conform, read_parquet
from scoreboard.sources.tables import ParquetTable


class ResultTable(Protocol):
    """What jobs need from a result table; Parquet and database tables both offer it."""

    def exists(self) -> bool: ...

    def create_if_absent(self) -> bool: ...

    def read(self) -> DataFrame: ...

    def count(self) -> int: ...

    def replace(self, df: DataFrame) -> object: ...

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> object: ...


def read_table(spark: SparkSession, source, schema: T.StructType) -> DataFrame:
    """Scan a source under a declared schema: a Parquet path, a result table or a database table."""
    if isinstance(source, str):
        return read_parquet(spark, source, schema)
    return conform(source.read(), schema)


def ensure_table(target: ResultTable) -> bool:
    """Create the target empty with its schema if absent; True if it was created."""
    return target.create_if_absent()


def replace_table(df: DataFrame, target: ResultTable) -> DataFrame:
    """Make ``df`` the target's whole content; returns the target read back."""
    target.replace(df)
    return target.read()


def write_upsert(updates: DataFrame, target: ResultTable, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into the target by ``keys``; returns the target read back.

    Repeated keys among the updates raise instead of picking one row.
    """
    target.upsert(updates, list(keys))
    return target.read()


__all__ = ["ParquetTable", "ResultTable", "ensure_table", "read_table", "replace_table", "write_upsert"]
