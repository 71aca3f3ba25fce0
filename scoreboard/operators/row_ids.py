"""Repeatable surrogate keys 1..N in a total order, without a one-task window.

``row_number()`` over an unpartitioned window would sort every row in one
task. Instead the rows are range-partitioned by the order columns and sorted
within each partition; a row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
partition), and each partition's offset is the row count of all partitions
before it: one row per partition, broadcast with a bound equal to the
partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.session import materialize

_ROW_BITS = 33


def with_row_id(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "Id",
    partitions: int | None = None,
) -> DataFrame:
    """Prepend ``name`` numbering the rows 1..N in ascending ``order_by`` order.

    Equal sort keys are interchangeable rows, so the same input gives the same
    ids however it is partitioned. NULLs sort first. Without ``partitions``
    adaptive execution sizes the ranges by data volume (merging neighbouring
    ranges keeps them in order, so positions stay correct).
    """
    keys = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    sorted_parts = ranged.sortWithinPartitions(*keys)
    positioned = sorted_parts.withColumn("_pos", F.monotonically_increasing_id())
    positioned = positioned.withColumn("_part", F.shiftright(F.col("_pos"), _ROW_BITS)).withColumn(
        "_local", F.col("_pos").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    # Positions are tied to this exact partitioning, so it is written once
    # before the counts and the numbering read it.
    positioned = materialize(positioned)
    sizes = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = positioned.join(F.broadcast(offsets), "_part", "inner")
    return numbered.select(
        (F.col("_offset") + F.col("_local") + F.lit(1)).cast(T.LongType()).alias(name),
        *[F.col(c) for c in df.columns],
    )
