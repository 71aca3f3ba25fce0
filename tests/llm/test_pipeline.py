"""The corpus pipeline from documents to token ids, on texts made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline
from scoreboard.llm import mixing

COLUMNS = "doc_id long, text string, source string, `row` string, kept int"


def texts() -> list[tuple]:
    """Clean texts, exact copies, copies with one word changed, poor and missing texts, odd identifiers."""
    pick = random.Random(12)
    words = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 9))) for _ in range(900)]
    clean = [(i, " ".join(pick.choices(words, k=pick.randint(300, 600))), pick.choice(["a", "b", None])) for i in range(60)]
    near = [(100 + i, text + " end", source) for i, text, source in clean[:10]]
    copies = [(200 + i, text.replace(" ", "\n", 3), source) for i, text, source in clean[10:20]]
    poor = [(300, None, "a"), (301, "", "a"), (302, "too short", None), (303, "again and " * 100, "b"), (304, "#$% " * 50, "a")]
    odd = [(None, clean[20][1], "a"), clean[21], clean[21]]
    return [(*row, "x", 1) for row in clean + near + copies + poor + odd]


@pytest.fixture(scope="module")
def stages(spark):
    """What each stage gives for the made-up texts."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs, found = spark.createDataFrame(texts(), COLUMNS).repartition(3), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = corpus_pipeline.materialize(stage(spark, docs, ""))
    return found


def test_each_stage_takes_what_it_should(stages):
    kept = {name: Counter(r["doc_id"] for r in docs.collect()) for name, docs in stages.items()}
    clean = set(range(60))
    assert clean <= set(kept["quality rules"]) and not {300, 301, 302, 303, 304} & set(kept["quality rules"])
    single = kept["exact dedup"]
    assert clean <= set(single) and set(single.values()) == {1} and not {None, *range(210, 220)} & set(single)
    # One changed word among hundreds moves few bits; nothing else is near anything.
    near = set(kept["near-duplicates"])
    assert clean <= near and len(near & set(range(100, 110))) <= 5
    assert set(kept["source mix"]) <= near and max(kept["source mix"].values()) <= mixing.PASSES
    assert kept["encoding"] == kept["source mix"]


def test_columns_stay_until_the_encoding(stages):
    columns = {name: docs.columns for name, docs in stages.items()}
    assert columns.pop("encoding") == ["doc_id", "n_tokens", "ids"]
    assert all(names == ["doc_id", "text", "source", "row", "kept"] for names in columns.values())
    assert all(r["n_tokens"] == len(r["ids"]) > 0 for r in stages["encoding"].collect())


def test_an_empty_folder_of_documents(spark, scratch, stages):
    spark.createDataFrame([], COLUMNS + ", n_chars int").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
