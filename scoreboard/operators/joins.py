"""Join helpers: broadcast only what has a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.session import materialize

# Rows a side may have to be broadcast by :func:`bounded_broadcast`.
BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` written once, hinted for broadcast if it has at most ``max_rows`` rows.

    Past the bound the side is returned without a hint, and the join shuffles
    both sides (adaptive execution still splits skewed partitions).
    """
    written = materialize(df)
    return F.broadcast(written) if written.count() <= (BROADCAST_ROWS if max_rows is None else max_rows) else written


# A join key held by more rows of the large side than this is "hot".
HOT_ROWS = 100_000


def split_hot_join(
    big: DataFrame, small: DataFrame, on: list[str], how: str = "inner", hot_rows: int | None = None
) -> DataFrame:
    """Join ``big`` with ``small`` on ``on`` without sending a hot key to one task.

    ``small`` is counted first and broadcast if it has at most
    ``BROADCAST_ROWS`` rows; ``big`` is then neither written nor shuffled.
    Otherwise, keys that ``big`` holds more than ``hot_rows`` times are found with a
    two-phase count; there are at most ``rows(big) / hot_rows`` of them. Rows
    of ``big`` with a hot key join map-side against the (measured) rows of
    ``small`` for those keys; only the other rows are shuffled for an
    ordinary join. ``how`` is ``"inner"`` or ``"left"``.
    """
    small = materialize(small)
    if small.count() <= BROADCAST_ROWS:
        return big.join(F.broadcast(small), on, how)
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    big = materialize(big)
    hot_keys = materialize(
        big.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(hot_rows)).select(*on)
    )
    hot_small = bounded_broadcast(small.join(F.broadcast(hot_keys), on, "left_semi"))
    hot_part = big.join(F.broadcast(hot_keys), on, "left_semi").join(hot_small, on, how)
    cold_part = big.join(F.broadcast(hot_keys), on, "left_anti").join(small, on, how)
    return hot_part.unionByName(cold_part)


def rows_without_match(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``big`` whose key is not among those of ``small``.

    Keys of ``small`` are counted first and broadcast if there are at most
    ``BROADCAST_ROWS``. Otherwise ``big`` is written once and the unmatched
    keys are decided on its distinct ones, so that a key holding a third of
    all rows is never shuffled to one task.
    """
    known = materialize(small.select(*on).distinct())
    if known.count() <= BROADCAST_ROWS:
        return big.join(F.broadcast(known), on, "left_anti").select(*big.columns)
    big = materialize(big)
    unmatched = bounded_broadcast(big.select(*on).distinct().join(known, on, "left_anti"))
    return big.join(unmatched, on, "left_semi").select(*big.columns)
