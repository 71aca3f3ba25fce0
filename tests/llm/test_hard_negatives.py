"""Hard negatives against a plain search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreboard.llm import cover_tree, hard_negatives

COLUMNS = "vec_id long, embedding array<double>, label int, id string, `row` int, anchor boolean"


def plain(rows):
    """Anchor, positive, rank, negative and scores from every pair of rows."""
    usable = {}
    for identifier, vector, label, *_ in rows:
        if identifier is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[identifier] = min(usable.get(identifier, (label, vector)), (label, vector))
    whole = {i: [math.floor(256 * x) for x in vector] for i, (_, vector) in usable.items()}
    out = []
    for anchor in usable:
        if anchor % 4:
            continue
        scores = {i: sum(a * b for a, b in zip(whole[anchor], whole[i])) for i in usable if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        same = [i for i in order if usable[i][0] == usable[anchor][0]]
        for positive in same[:5]:
            close = scores[positive]
            fits = [i for i in order if i not in same and 50 * close <= 100 * scores[i] <= 95 * close]
            out += [(anchor, positive, rank, i, close, scores[i]) for rank, i in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Clusters, ties, repeats, zeros, short and very long vectors, nulls and numbers that aren't finite."""
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(260):
        centre = pick.choice(centres)
        rows.append((i, [c + pick.choice([0, 0.1, 0.3]) * pick.gauss(0, 1) for c in centre], pick.choice([0, 0, 0, 1, 2])))
    rows += [(i, centres[0], i % 2) for i in range(300, 400)] + rows[:20]
    rows += [(401, None, 1), (None, centres[0], 1), (404, centres[0], None), (408, [None, 1.0], 0)]
    rows += [(412, [math.nan] * 6, 0), (416, [math.inf] * 6, 0), (420, [], 0), (424, [0.0] * 6, 1), (428, [1.5], 2)]
    return [(*row, "x", 1, None) for row in rows]


def mined(rows):
    return sorted(tuple(r) for r in hard_negatives.mine(rows, F.col("vec_id") % 4 == 0).collect())


def test_equals_search_through_all_pairs(spark, vectors):
    assert mined(spark.createDataFrame(vectors, COLUMNS).repartition(3)) == plain(vectors)


def test_large_numbers_stay_exact(spark):
    pick = random.Random(5)
    rows = [(i, [pick.uniform(0, 2**20) for _ in range(3)], i % 3, "x", 1, None) for i in range(60)]
    assert mined(spark.createDataFrame(rows, COLUMNS)) == plain(rows)


def test_empty_table_gives_no_rows(spark):
    assert mined(spark.createDataFrame([], COLUMNS)) == []


def test_tree_skips_vectors_outside_the_windows(monkeypatch):
    pick = np.random.default_rng(1)
    centres = 200 * pick.normal(size=(40, 8))
    vectors = np.floor(np.repeat(centres, 100, axis=0) + pick.normal(size=(4000, 8)))
    tree = cover_tree.CoverTree(vectors, np.arange(4000), np.zeros(4000, np.int64))
    compared = []
    exact = cover_tree.inner_products
    monkeypatch.setattr(cover_tree, "inner_products", lambda a, b: compared.append(len(b)) or exact(a, b))
    anywhere = np.full((1, 1), cover_tree.LOWEST), np.full((1, 1), cover_tree.HIGHEST)
    best = tree.search(vectors[:1], np.array([0]), np.array([0]), True, *anywhere, 5)
    scores = vectors @ vectors[0]
    assert best.id.tolist() == sorted(range(1, 4000), key=lambda i: (-scores[i], i))[:5]
    assert sum(compared) < 2000
