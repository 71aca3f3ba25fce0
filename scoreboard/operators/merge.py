"""Keyed merge of fresh rows into an existing table.

Rows of the current table whose key has a fresh row are replaced, fresh rows
with new keys are added, and every other current row is kept as it is. Keys
compare NULL equal to NULL. A key that occurs twice among the fresh rows is an
error: rows have no order, so "the last one wins" would be arbitrary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class DuplicateKeyError(ValueError):
    """The fresh rows of an upsert repeat a key."""


def _on(left: str, right: str, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
    return cond


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with how often (a two-phase aggregate)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if ``keys`` repeat in ``df``."""
    sample = repeated_keys(df, keys).limit(3).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise DuplicateKeyError(f"repeated key(s) in the updates: {shown}")


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """The merged table: current rows without a fresh row, plus all fresh rows.

    ``updates`` is aligned to ``current``'s columns by name. Applying the
    same updates twice gives the same table as applying them once.
    """
    keys = list(keys)
    if check:
        require_unique(updates, keys)
    kept = current.alias("c").join(updates.alias("u"), _on("c", "u", keys), "left_anti")
    return kept.select(*current.columns).unionByName(updates.select(*current.columns))


def upsert_counts(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: kept, replaced and added, as :func:`upsert` would produce them.

    A single full outer join on the keys; each side carries a marker column
    that shows whether it took part.
    """
    keys = list(keys)
    c = current.select(*keys, F.lit(1).alias("_in_current"))
    u = updates.select(*keys, F.lit(1).alias("_in_updates"))
    both = c.alias("c").join(u.alias("u"), _on("c", "u", keys), "full_outer")
    in_c = F.col("c._in_current").isNotNull()
    in_u = F.col("u._in_updates").isNotNull()
    return both.agg(
        F.sum(F.when(in_c & ~in_u, 1).otherwise(0)).cast(T.LongType()).alias("kept"),
        F.sum(F.when(in_c & in_u, 1).otherwise(0)).cast(T.LongType()).alias("replaced"),
        F.sum(F.when(~in_c & in_u, 1).otherwise(0)).cast(T.LongType()).alias("added"),
    ).select(
        F.coalesce("kept", F.lit(0).cast(T.LongType())).alias("kept"),
        F.coalesce("replaced", F.lit(0).cast(T.LongType())).alias("replaced"),
        F.coalesce("added", F.lit(0).cast(T.LongType())).alias("added"),
    )


def stale_rows(current: DataFrame, fresh_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows whose key has no fresh row: what a keyed refresh leaves untouched."""
    keys = list(keys)
    return (
        current.alias("c")
        .join(fresh_keys.select(*keys).alias("f"), _on("c", "f", keys), "left_anti")
        .select(*current.columns)
    )
