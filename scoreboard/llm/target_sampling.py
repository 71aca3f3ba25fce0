"""Drawing documents that resemble a target text, by importance resampling.

Features are runs of one to three words, hashed into buckets. A bucket's gain
says how much more often its features occur in the target than in the corpus; a
document's weight is the sum of its features' gains. With Gumbel noise from the
identifier added, the highest scores are a weighted draw without replacement.

Weights come from numpy arrays of bucket numbers, a batch of texts at a time.
The cut-off score is found by bisection: jobs that only count rows of the
written scores, first by score, then by identifier among rows that tie.
"""

from __future__ import annotations

import functools
import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words
from scoreboard.operators.row_ids import with_row_id
from scoreboard.session import materialize

BUCKETS = 10_000
#: Longest run of words that makes a feature.
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Cut points that one counting job tries.
CUTS = 31

#: CRC-32 of each byte value, for the zlib polynomial.
_STEP = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@functools.lru_cache(maxsize=1024)
def _shift(size: int) -> np.ndarray:
    """What a CRC-32 adds to that of a string with ``size`` more bytes, for each of its four bytes."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if size == 1:
        return values >> 8 ^ _STEP[values & 255]
    return _apply(_shift(size // 2), _shift(size - size // 2))


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings from those of their parts; ``size`` is the second part's length."""
    out = np.empty_like(first)
    order = np.argsort(size, kind="stable")
    ends = np.flatnonzero(np.diff(size[order], append=-1)) + 1
    start = 0
    for end in ends.tolist():
        part = order[start:end]
        out[part] = _apply(_shift(int(size[part[0]])), first[part]) ^ second[part]
        start = end
    return out


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text; for each run length, the texts' numbers and the buckets of all runs.

    A run of no words is no feature, so short texts have fewer run lengths.
    """
    counts, values = words.split(words.plain(texts))
    code, different = words.distinct(values)
    owner = np.repeat(np.arange(len(texts)), counts)
    alone = np.array([zlib.crc32(w) for w in different], dtype=np.uint32)[code] if len(code) else np.zeros(0, np.uint32)
    after = np.array([zlib.crc32(b" " + w) for w in different], dtype=np.uint32)[code] if len(code) else alone
    size = np.array([len(w) + 1 for w in different], dtype=np.int64)[code] if len(code) else alone
    runs, crc = [(owner, alone % buckets)], alone
    for length in range(2, LONGEST + 1):
        if len(code) < length:
            break
        crc = joined_crc(crc[:-1], after[length - 1 :], size[length - 1 :])
        whole = owner[: len(crc)] == owner[length - 1 :]
        runs.append((owner[: len(crc)][whole], crc[whole] % buckets))
    return counts, runs


def bucket_counts(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the whole table fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in words.chunks(batches):
            for _, bucket in features(batch["text"], buckets)[1]:
                total += np.bincount(bucket, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = texts.select(F.col(text_column).alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of each bucket's share in the target over that in the corpus, smoothed, floored."""
    size, in_corpus, in_target = len(corpus), int(corpus.sum()), int(target.sum())
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (in_corpus + size) / ((s + 1) * (in_target + size)))) for s, t in pairs],
        dtype=np.int64,
    )


def noise(identifier: int | None, seed: int = SEED) -> int:
    """Gumbel noise in thousandths, fixed by seed and identifier."""
    part = int(hashlib.sha256(f"{seed}:{identifier}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((part + 0.5) / 4294967296)))


def weigh(
    documents: DataFrame,
    gain: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """For each document its words, features, weight and score."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            counts, runs = features(batch["text"], len(gain))
            n = sum(np.bincount(owner, minlength=len(counts)) for owner, _ in runs)
            weight = np.zeros(len(counts), np.int64)
            for owner, bucket in runs:
                sums = np.concatenate([[0], np.cumsum(gain[bucket])])
                weight += np.diff(sums[np.searchsorted(owner, np.arange(len(counts) + 1))])
            score = weight + np.array([noise(i, seed) for i in batch["id"].to_pylist()], dtype=np.int64)
            out = {"id": batch["id"], "n_words": counts.astype(np.int64), "n_features": n, "weight": weight, "score": score}
            yield pa.RecordBatch.from_pydict(out)

    schema = f"id {dict(rows.dtypes)['id']}, n_words long, n_features long, weight long, score long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def bisect(count: Callable[[list[int]], list[int]], low: int, high: int, rows: int) -> int:
    """The smallest cut in ``low .. high`` for which ``count`` reaches ``rows``; at ``high`` it does.

    ``count`` gives for each of several cuts a number of rows that grows with the cut.
    """
    while low < high:
        step = max(1, (high - low) // (CUTS + 1))
        cuts = [low + step * i for i in range(CUTS) if low + step * i < high]
        reached = count(cuts)
        enough = [cut for cut, n in zip(cuts, reached) if n >= rows]
        short = [cut for cut, n in zip(cuts, reached) if n < rows]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def _counter(rows: DataFrame, value: Column) -> Callable[[list[int]], list[int]]:
    def count(cuts: list[int]) -> list[int]:
        return list(rows.agg(*[F.count(F.when(value <= cut, 1)) for cut in cuts]).first())

    return count


def draw(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """One row per document: identifier, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred (rounded down) with the highest scores are drawn and ranked from 1;
    ties go to smaller identifiers, a null one last. The others have a null
    rank. Null and empty texts have no features and weight 0. Repeated rows are
    documents of their own and stand in any order among themselves. Identifiers
    are whole numbers.
    """
    gain = gains(bucket_counts(documents, text_column, buckets), bucket_counts(target, text_column, buckets))
    scored = materialize(weigh(documents, gain, id_column, text_column, seed))
    able = scored.where(F.col("n_words") >= least_words)
    score, identifier = -F.col("score"), F.col(id_column)
    rows, low, high = able.agg(F.count("*"), F.min(score), F.max(score)).first()
    wanted = percent * rows // 100
    cut = F.lit(False)
    if wanted:
        last = bisect(_counter(able, score), low, high, wanted)
        ties = able.where(score == last)
        above, known, first_id, last_id = able.agg(
            F.count(F.when(score < last, 1)),
            F.count(F.when(score == last, identifier)),
            F.min(F.when(score == last, identifier)),
            F.max(F.when(score == last, identifier)),
        ).first()
        tied = F.lit(True)
        if wanted - above <= known:
            tied = F.coalesce(identifier <= bisect(_counter(ties, identifier), first_id, last_id, wanted - above), F.lit(False))
        cut = (F.col("n_words") >= least_words) & ((score < last) | ((score == last) & tied))
    columns = [id_column, "n_features", "weight", "score"]
    order = scored.where(cut).select(*columns, score.alias("_order"), identifier.isNull().alias("_unknown"))
    ranked = with_row_id(order, ["_order", "_unknown", id_column], "rank")
    # Only rows that repeat the last identifier can exceed the number wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank"))
    rest = scored.where(~cut).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionAll(rest)
