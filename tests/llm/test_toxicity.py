"""Toxicity scores on made-up texts, and held-out accuracy on labelled ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from scoreboard.llm import toxicity, words

COLUMNS = "doc_id long, text string, score string, predicted string, id string"
LABELS = "doc_id long, toxic int, text string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of invented words; toxic ones hold a few rude words. Some labels are missing or odd."""
    pick = random.Random(6)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    vocabulary = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(2000)]
    rude = ["blockhead", "nitwit", "rotter", "scoundrel"]
    rows, labels = [], []
    for i in range(600):
        text, toxic = pick.choices(vocabulary, k=pick.randint(40, 200)), i % 5 == 0
        for _ in range(len(text) // 20 * toxic):
            text[pick.randrange(len(text))] = pick.choice(rude)
        rows.append((i, " ".join(text), None, None, "x"))
        labels.append((i, int(toxic), "x"))
    rows += [(1000, None, None, None, None), (1001, "", None, None, None), (None, "one", None, None, None)]
    rows += [(1002, " ".join(r[1] for r in rows[1:400:5]), None, None, None), *rows[:5]]
    return rows, labels + [(1000, 1, None), (1001, None, None), (None, 1, None), (5000, 1, None), (1002, 7, None)]


def test_tells_held_out_texts_apart(spark, texts):
    rows, labels = (spark.createDataFrame(r, s) for r, s in zip(texts, (COLUMNS, LABELS)))
    model = toxicity.learn(rows, labels.where(~toxicity.held_out()))
    found = toxicity.score(rows.repartition(3), model).withColumn("held_out", toxicity.held_out()).collect()
    assert len(found) == len(texts[0])
    held = [r for r in found if r["held_out"] and r["doc_id"] < 600]
    caught = [r["predicted"] for r in held if r["doc_id"] % 5 == 0]
    wrong = [r["predicted"] for r in held if r["doc_id"] % 5]
    assert sum(caught) >= 0.9 * len(caught) and sum(wrong) <= 0.03 * len(wrong)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    assert {r["score"] for r in found if r["doc_id"] in (1000, 1001, None)} == {0.0}
    assert toxicity.learn(rows.repartition(7), labels.where(~toxicity.held_out())) == model


def test_rude_words_with_many_endings():
    """Made-up texts in which no rude word keeps its ending: only its beginning tells."""
    pick = random.Random(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    texts = []
    for i in range(1200):
        text = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(pick.randint(40, 120))]
        for _ in range(len(text) // 20 * (i % 5 == 0)):
            text[pick.randrange(len(text))] = pick.choice(("zwock", "vyrx")) + "".join(pick.choices(syllables, k=3))
        texts.append(" ".join(text).encode())
    toxic, ordinary = texts[:900:5], [t for i, t in enumerate(texts[:900]) if i % 5]
    assert sorted(toxicity.typical_words(toxic, ordinary)) == [b"vyrx", b"zwock"]
    model = toxicity.train(toxic, ordinary)
    found = [model.score(s) >= toxicity.TOXIC for s in model.savings(texts[900:])]
    assert sum(found[::5]) >= 0.9 * len(found[::5])
    assert sum(found) - sum(found[::5]) <= 0.03 * len(found)


def test_nothing_to_learn_from(spark, texts):
    rows, labels = (spark.createDataFrame(r, s) for r, s in zip(texts, (COLUMNS, LABELS)))
    for model in (toxicity.learn(rows, labels.limit(0)), toxicity.learn(rows.limit(0), labels)):
        assert {r["score"] for r in toxicity.score(rows, model).collect()} == {0.0}
        assert toxicity.score(rows.limit(0), model).count() == 0


def test_windows_cover_every_word_once_at_least():
    for n in (0, 1, 2, 4, 5, 8, 9, 12, 13, 100):
        text = [b"w%d" % i for i in range(n)]
        cut = toxicity.windows(b"  ".join(text))
        assert {w for window in cut for w in window.split()} == set(text)
        assert all(len(window.split()) <= toxicity.WINDOW for window in cut)


def test_held_out_third_of_the_corpus(spark, data_dir):
    """Most texts labelled toxic are caught, and hardly any others."""
    documents = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = toxicity.learn(documents, labels.where(~toxicity.held_out()))
    scored = toxicity.score(documents, model).join(labels.where(toxicity.held_out()), "doc_id")
    both, caught, toxic = scored.agg(
        F.sum(F.col("predicted") * F.col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert both >= 0.85 * caught and both >= 0.65 * toxic


def test_plain_words():
    import pyarrow as pa

    texts = pa.array([None, "", "A-Z a1\x00ÉÀ日_x", "B"])
    assert words.plain(texts).to_pylist() == ["", "", "a z a1 ÉÀ日 x", "b"]
    assert words.plain(texts[2:]).to_pylist() == ["a z a1 ÉÀ日 x", "b"]
