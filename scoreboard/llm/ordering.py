"""Running totals over a table in order, without sending it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 256


def running_total(rows: DataFrame, value: str, order: str, group: str | None = None, name: str = "start", ties: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before each row, by ``order``, within ``group``.

    ``order`` is a number; null comes last. Approximate quantiles of ``order``
    cut the table into ranges. Sums within a range and sums of whole ranges
    (at most ``RANGES`` for each group) add up to the total. Rows that share
    ``order`` stand in the order of ``ties``, if given, each after the other.
    """
    cuts = rows.select(F.percentile_approx(order, [i / RANGES for i in range(1, RANGES)], 10_000)).first()[0]
    cuts = sorted(set(cuts or []))
    place = F.lit(len(cuts) + 1)
    if cuts:
        known = F.size(F.filter(F.lit(cuts), lambda cut: cut <= F.col(order)))
        place = F.when(F.col(order).isNull(), place).otherwise(known)
    ranged = rows.withColumn("_range", place)
    keys = [F.lit(0).alias("_group") if group is None else F.col(group).alias("_group"), "_range"]
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(*keys)
        .agg(F.sum(value).alias("_sum"))
        .select("_group", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    inside = (
        Window.partitionBy(*([group] if group else []), "_range")
        .orderBy(F.col(order).asc_nulls_last(), *([ties] if ties else []))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_before", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    match = local["_range"] == offsets["_range"]
    if group is not None:
        match &= local[group].eqNullSafe(offsets["_group"])
    return local.join(offsets.drop(), match, "left").select(
        *[local[c] for c in rows.columns], (F.col("_before") + F.col("_offset")).cast("long").alias(name)
    )
