"""Practice totals and competition ranks (the ``rankingtable`` rows).

A rank is ``1 + number of members with a strictly higher score``: ties share
a rank and leave a gap after them (1, 1, 3). A plain ``rank()`` over a window
without a partition would send every user to one task, so ranks are taken from
a histogram of scores instead:

1. members are counted per distinct (group, score), a two-phase aggregate;
2. the histogram is range-partitioned into slices by (group, score desc); a
   window inside each slice sums the counts above each score, and a second,
   tiny window over the per-slice totals gives each slice's offset;
3. the ranked histogram is joined back to the members on (group, score).

No step holds more than one slice of distinct scores in a task. The join back
broadcasts the ranked histogram only when its row count, measured after it is
written, is below ``BROADCAST_ROWS``. Beyond that, scores shared by more than
``HOT_MEMBERS`` members (a set bounded by members / ``HOT_MEMBERS``) are still
broadcast and joined map-side, and only the remaining members are shuffled,
so no partition receives a hot score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard.operators.best import exam_only, practice_only
from scoreboard.session import materialize

# Largest ranked histogram (rows of group keys, score and rank) that is
# broadcast to every executor; about 24 MB at three long columns.
BROADCAST_ROWS = 1_000_000
# Largest histogram ranked by one window in one task; larger ones are sliced.
SINGLE_TASK_ROWS = 200_000
# A score shared by more members than this is "hot": when the ranked histogram
# is too large to broadcast, hot scores still join map-side. There are at most
# members / HOT_MEMBERS of them, which bounds that broadcast.
HOT_MEMBERS = 100_000


def _null_safe_on(left: str, right: str, columns: Sequence[str]) -> Column:
    """Join condition on equal columns of two aliased DataFrames, NULL equal to NULL."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return cond


def total_scores(scores: DataFrame, name: str = "totalScore") -> DataFrame:
    """Per user, the sum of best practice scores (ungraded groups count -1)."""
    return (
        practice_only(scores)
        .groupBy("userId")
        .agg(F.sum(F.col("maxScore").cast(T.LongType())).alias(name))
    )


def project_output(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Pick and rename columns: ``[(source, output), ...]`` in output order."""
    return df.select(*(F.col(src).alias(dst) for src, dst in columns))


def rank_histogram(
    hist: DataFrame,
    score: str,
    count: str,
    partition_by: Sequence[str] = (),
    name: str = "rank",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1 + members with a higher score in the same group.

    ``hist`` has one row per (group, score) and the number of members at that
    score in ``count``. NULL scores rank after every non-NULL score.
    """
    groups = list(partition_by)
    descending = F.col(score).desc_nulls_last()
    order = [*[F.col(g).asc_nulls_first() for g in groups], descending]
    # Without a slice count adaptive execution sizes the ranges; merged
    # neighbouring ranges stay in order, so slice ids stay ordered too.
    ranged = (hist.repartitionByRange(slices, *order) if slices else hist.repartitionByRange(*order)).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Slice ids must not change between the two uses below, so the sliced
    # histogram is written once.
    ranged = materialize(ranged)

    above = Window.partitionBy("_slice", *groups).orderBy(descending).rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = ranged.withColumn("_above_in_slice", F.coalesce(F.sum(count).over(above), F.lit(0)))

    totals = ranged.groupBy("_slice", *groups).agg(F.sum(count).alias("_slice_total"))
    earlier = (Window.partitionBy(*groups) if groups else Window).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        "_slice", *groups, F.coalesce(F.sum("_slice_total").over(earlier), F.lit(0)).alias("_above_before")
    )
    joined = within.alias("w").join(offsets.alias("o"), _null_safe_on("w", "o", ["_slice", *groups]), "inner")
    return joined.select(
        *[F.col(f"w.{c}") for c in hist.columns],
        (F.lit(1) + F.col("o._above_before") + F.col("w._above_in_slice")).cast(T.LongType()).alias(name),
    )


def rank_small_histogram(
    hist: DataFrame, score: str, count: str, partition_by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """:func:`rank_histogram` for a histogram whose row count is known to be small.

    One running sum per group over distinct scores; without groups the window
    runs in one task, which the caller bounds by counting the rows first.
    """
    groups = list(partition_by)
    above = (Window.partitionBy(*groups) if groups else Window).orderBy(F.col(score).desc_nulls_last())
    higher = F.coalesce(F.sum(count).over(above.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return hist.withColumn(name, (F.lit(1) + higher).cast(T.LongType()))


def ranked_histogram(
    hist: DataFrame, score: str, count: str, partition_by: Sequence[str] = (), name: str = "rank"
) -> tuple[DataFrame, int]:
    """Rank a histogram, choosing the method by its measured size; returns it and its row count.

    The histogram is written once and counted: up to ``SINGLE_TASK_ROWS``
    rows one running-sum window suffices, beyond that it is sliced
    (:func:`rank_histogram`).
    """
    hist = materialize(hist)
    rows = hist.count()
    if rows <= SINGLE_TASK_ROWS:
        return rank_small_histogram(hist, score, count, partition_by, name), rows
    return materialize(rank_histogram(hist, score, count, partition_by, name)), rows


def _ranked_histogram(members: DataFrame, score: str, groups: list[str]) -> tuple[DataFrame, int]:
    """Histogram of ``members`` with ranks, written once, and its row count."""
    hist = members.groupBy(*groups, score).agg(F.count(F.lit(1)).alias("users"))
    return ranked_histogram(hist, score, "users", groups)


def score_histogram(df: DataFrame, score: str = "score", partition_by: Sequence[str] = ()) -> DataFrame:
    """Number of members per distinct (group, score) with the rank that score earns."""
    ranked, _ = _ranked_histogram(df, score, list(partition_by))
    return ranked


def competition_rank(
    df: DataFrame,
    score: str = "score",
    name: str = "rank",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a shared-tie rank over the whole table, or within each group.

    Ordered by ``score`` alone, descending, NULL last: any tie-breaker would
    break ties. The input is written once to the checkpoint folder, since
    both the histogram and the join back read it.
    """
    groups = list(partition_by)
    members = materialize(df.drop(name) if name in df.columns else df)
    ranked, rows = _ranked_histogram(members, score, groups)
    return join_ranks(members, ranked, [*groups, score], rows, name)


def join_ranks(
    members: DataFrame, ranked: DataFrame, keys: list[str], ranked_rows: int, name: str = "rank", count: str = "users"
) -> DataFrame:
    """Attach ``name`` from a ranked histogram (with member counts) to its members.

    Up to ``BROADCAST_ROWS`` histogram rows the whole histogram is broadcast.
    Past that, scores shared by more than ``HOT_MEMBERS`` members (at most
    members / ``HOT_MEMBERS`` rows, a proven bound) are broadcast and joined
    map-side, and only the remaining members are shuffled, so no partition
    receives a hot score.
    """
    if ranked_rows <= BROADCAST_ROWS:
        return _attach_rank(members, F.broadcast(ranked.drop(count)), keys, name)
    ranked = materialize(ranked)
    hot = F.broadcast(ranked.where(F.col(count) > F.lit(HOT_MEMBERS)).drop(count))
    cold = ranked.where(F.col(count) <= F.lit(HOT_MEMBERS)).drop(count)
    on_hot = _attach_rank(members, hot, keys, name)
    rest = members.alias("m").join(hot.alias("r"), _null_safe_on("m", "r", keys), "left_anti")
    return on_hot.unionByName(_attach_rank(rest, cold, keys, name))


def _attach_rank(members: DataFrame, ranked: DataFrame, keys: list[str], name: str) -> DataFrame:
    joined = members.alias("m").join(ranked.alias("r"), _null_safe_on("m", "r", keys), "inner")
    return joined.select(*[F.col(f"m.{c}") for c in members.columns], F.col(f"r.{name}"))


def leaderboard(scores: DataFrame) -> DataFrame:
    """userId, score, rank for every user with practice best scores.

    Users with only exam rows are absent. A NULL total (only possible when
    best scores come from elsewhere) ranks last and is then stored as 0.
    """
    totals = project_output(total_scores(scores), [("userId", "userId"), ("totalScore", "score")])
    ranked = competition_rank(totals, "score", "rank")
    return ranked.select(
        F.coalesce(F.col("userId"), F.lit(0).cast(T.LongType())).alias("userId"),
        F.coalesce(F.col("score"), F.lit(0).cast(T.LongType())).alias("score"),
        F.col("rank"),
    )


def order_by_score(df: DataFrame, score: str = "score", key: str = "userId") -> DataFrame:
    """Highest score first, NULL scores last, then by key; nothing is dropped.

    A global sort: Spark range-partitions the rows, so no task holds them all.
    """
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(key).asc_nulls_last())


def top_of_leaderboard(scores: DataFrame, k: int = 100) -> DataFrame:
    """userId, score, rank for every user ranked ``k`` or better, sorted for display.

    Ranks come from the histogram of all totals; only users at or above the
    lowest total that still ranks ``k`` or better are joined with it, so the
    join touches about ``k`` users (plus ties) instead of all of them. The
    ranked scores kept have at most ``k`` rows, a proven broadcast bound.
    """
    totals = materialize(project_output(total_scores(scores), [("userId", "userId"), ("totalScore", "score")]))
    ranked, _ = _ranked_histogram(totals, "score", [])
    best_ranks = materialize(ranked.where(F.col("rank") <= F.lit(k)).select("score", "rank"))
    cutoff = best_ranks.agg(F.min("score")).first()[0]
    if cutoff is None:
        return totals.select("userId", "score", F.lit(None).cast(T.LongType()).alias("rank")).limit(0)
    top = totals.where(F.col("score") >= F.lit(cutoff))
    joined = top.join(F.broadcast(best_ranks), "score", "inner")
    return order_by_score(
        joined.select(
            F.coalesce(F.col("userId"), F.lit(0).cast(T.LongType())).alias("userId"), "score", "rank"
        )
    )


def course_leaderboard(scores: DataFrame) -> DataFrame:
    """courseId, userId, score, rank: practice totals and ranks within each course."""
    totals = (
        practice_only(scores)
        .groupBy("courseId", "userId")
        .agg(F.sum(F.col("maxScore").cast(T.LongType())).alias("score"))
    )
    return competition_rank(totals, "score", "rank", ["courseId"]).select("courseId", "userId", "score", "rank")


def exam_leaderboard(scores: DataFrame) -> DataFrame:
    """examId, userId, score, rank: exam totals (all courses) and ranks per exam."""
    totals = (
        exam_only(scores)
        .groupBy("examId", "userId")
        .agg(F.sum(F.col("maxScore").cast(T.LongType())).alias("score"))
    )
    return competition_rank(totals, "score", "rank", ["examId"]).select("examId", "userId", "score", "rank")
