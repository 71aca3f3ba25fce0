"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Vectors are made whole numbers, so that scores and ties are exact. The table is
dealt into slices of bounded size; each slice becomes a cover tree, and every
group of anchors meets every slice once. What the slices find is merged for each
anchor. Positives are sought first, among rows of the anchor's label only; their
scores then set the windows in which negatives are sought.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.llm.cover_tree import HIGHEST, LOWEST, CoverTree
from scoreboard.session import materialize

POSITIVES, NEGATIVES = 5, 3
#: Percent of the positive's score that a negative's must lie between.
LOW, HIGH = 50, 95
#: A component counts in steps of one over this.
SCALE = 256
#: Rows of a slice and anchors of a group, at most, about.
SLICE = 16_384


def _usable(embeddings: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """Rows with identifier, label and a vector of finite numbers; of rows with one identifier the smallest."""
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    row = F.struct(F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    return rows.groupBy(F.col(id_column).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def _parts(rows: DataFrame, key: Column, size: int, name: str) -> DataFrame:
    """How many parts of at most ``size`` rows, about, each key's rows make."""
    return rows.groupBy(key.alias("part")).agg(F.ceil(F.count("*") / size).cast("int").alias(name))


def _vectors(table: pa.Table) -> np.ndarray:
    """Vectors as whole numbers in float64; shorter ones end in zeros."""
    lists = table["vector"].combine_chunks()
    size = np.asarray(lists.value_lengths(), dtype=np.int64)
    out = np.zeros((len(size), int(size.max(initial=0))))
    inside = np.arange(out.shape[1]) < size[:, None]
    out[inside] = np.floor(SCALE * np.asarray(lists.flatten(), dtype=np.float64))
    return out


def _windows(scores: list[list[int] | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest negative score for each positive's score; an empty window where there is none."""
    width = max((len(s) for s in scores if s), default=1)
    low, high = np.full((len(scores), width), HIGHEST), np.full((len(scores), width), LOWEST)
    for i, row in enumerate(scores):
        for j, score in enumerate(row or []):
            low[i, j], high[i, j] = -(-LOW * score // 100), HIGH * score // 100
    return low, high


def _search(candidates: DataFrame, anchors: DataFrame, same: bool, k: int, slice_rows: int) -> DataFrame:
    """The best ``k`` candidates for each anchor and window: anchor, window, id, score.

    For ``same``, rows meet anchors of their label; otherwise all anchors, in one window for each of ``scores``.
    """
    key = F.col("label") if same else F.lit(0)
    slices, groups = _parts(candidates, key, slice_rows, "slices"), _parts(anchors, key, SLICE, "groups")
    sizes = slices.join(groups, "part")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (
            rows.withColumn("part", key)
            .join(sizes, "part")
            .withColumn(own, F.pmod(F.xxhash64("id"), F.col(own + "s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))
            .drop("slices", "groups")
        )

    def run(anchor: pa.Table, candidate: pa.Table) -> pa.Table:
        found = {"anchor": [], "window": [], "id": [], "score": []}
        if len(anchor) and len(candidate):
            left, right = _vectors(anchor), _vectors(candidate)
            width = max(left.shape[1], right.shape[1])
            left, right = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (left, right))
            ids, label = np.asarray(anchor["id"]), np.asarray(anchor["label"])
            if same:
                low, high = np.full((len(ids), 1), LOWEST), np.full((len(ids), 1), HIGHEST)
            else:
                low, high = _windows(anchor["scores"].to_pylist())
            tree = CoverTree(right, np.asarray(candidate["id"]), np.asarray(candidate["label"]))
            best = tree.search(left, ids, label, same, low, high, k)
            found = {"anchor": ids[best.slot // low.shape[1]], "window": best.slot % low.shape[1], "id": best.id, "score": best.score}
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    keys = ["part", "slice", "group"]
    left, right = dealt(anchors, "group", "slice"), dealt(candidates, "slice", "group")
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Up to ``NEGATIVES`` hard negatives for each anchor and each of its ``POSITIVES`` best positives.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. A score is the inner product of the vectors in steps of
    1/256, rounded down; higher ones come first, then smaller identifiers.
    Positives share the anchor's label. Negatives have another one and score 50
    to 95 percent of the positive.

    Rows with a null identifier, label or vector, or with a component that is
    null or not finite, take no part. Rows that share an identifier count as
    one. Shorter vectors count as ending in zeros. Anchors without positives, and
    positives without negatives in reach, have no row.
    """
    rows = materialize(_usable(embeddings, id_column, vector_column, label_column))
    wanted = embeddings.where(is_anchor & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id")).distinct()
    anchors = materialize(rows.join(wanted, "id", "left_semi"))
    # Slices for all cores when there are few rows.
    slice_rows = max(1, min(SLICE, -(-rows.count() // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))))
    positives = materialize(_search(rows, anchors, True, POSITIVES, slice_rows))
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda s: s["score"])
    asked = anchors.join(positives.groupBy(F.col("anchor").alias("id")).agg(scores.alias("scores")), "id")
    negatives = _search(rows, asked, False, NEGATIVES, slice_rows)
    chosen = positives.select("anchor", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive"), F.col("score").alias("close"))
    return negatives.join(chosen, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        F.col("close").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
