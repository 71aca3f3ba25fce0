"""Importance resampling against a plain version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from scoreboard.llm import target_sampling

COLUMNS = "doc_id long, text string, weight string, `rank` int, id string"


def found_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 10000 for run in runs]


def plain(documents, target, percent):
    measured = [(i, *found_features(text)) for i, text, *_ in documents]
    corpus = Counter(b for _, _, buckets in measured for b in buckets)
    wanted = Counter(b for _, text, *_ in target for b in found_features(text)[1])
    s, t = corpus.total() + 10000, wanted.total() + 10000
    rows, able = [], []
    for i, n_words, buckets in measured:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in buckets)
        part = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))
        rows.append([i, len(buckets), weight, score, None])
        able += [rows[-1]] if n_words >= 20 else []
    able.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(str, rows))


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty and long texts, odd letters, repeated rows."""
    pick = random.Random(2)
    vocabulary = ["Été", "the", "DON'T", "x1", "ß", "end.", "a" * 700, "\x00", "日本"] + [f"Word{i}" for i in range(50)]
    rows = [(i, " ".join(pick.choices(vocabulary, k=pick.randint(0, 60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, " ... "), (203, "one"), (204, "two words"), (205, "long text " * 9000)]
    return [(*row, "x", 1, None) for row in rows + rows[:20]]


@pytest.mark.parametrize("percent", [0, 5, 40, 100])
def test_equals_plain_version(spark, texts, percent):
    documents, target = spark.createDataFrame(texts, COLUMNS).repartition(3), spark.createDataFrame(texts[:12], COLUMNS)
    drawn = target_sampling.draw(documents, target, percent=percent).collect()
    assert sorted(str(list(row)) for row in drawn) == plain(texts, texts[:12], percent)


def test_ties_go_to_smaller_identifiers(spark, texts, monkeypatch):
    monkeypatch.setattr(target_sampling, "noise", lambda identifier, seed: 0)
    rows = [(i, "same words " * 15, None, None, None) for i in [*range(90, 0, -1), None, None]]
    scored = spark.createDataFrame(
        [(row[0], 30, 10, 5, 7) for row in rows], "doc_id long, n_words long, n_features long, weight long, score long"
    )
    monkeypatch.setattr(target_sampling, "weigh", lambda *_: scored)
    documents = spark.createDataFrame(rows, COLUMNS)
    for percent, wanted in ((10, 9), (99, 91)):
        ranks = {(r["rank"], r["doc_id"]) for r in target_sampling.draw(documents, documents, percent=percent).collect() if r["rank"]}
        assert ranks == {(i, i if i <= 90 else None) for i in range(1, wanted + 1)}


def test_empty_tables(spark, texts):
    empty, some = spark.createDataFrame([], COLUMNS), spark.createDataFrame(texts, COLUMNS)
    assert target_sampling.draw(empty, some).count() == 0
    assert target_sampling.draw(some, empty).count() == len(texts)


def test_bisection_finds_the_smallest_cut():
    values = sorted(random.Random(1).choices(range(-(10**12), 10**12), k=500) + [7] * 50)
    for rows in (1, 2, 250, 549, 550):
        cut = target_sampling.bisect(lambda cuts: [sum(v <= c for v in values) for c in cuts], values[0], values[-1], rows)
        assert cut == values[rows - 1]
