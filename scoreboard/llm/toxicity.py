"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
A window of a few words that the toxic dictionary compresses to fewer bytes than
the other resembles toxic text. A document's score grows with the share of such
windows; the thresholds are calibrated on labelled documents.

The dictionaries share their first part, trained on ordinary text, so that they
price common words alike. They differ in their last part: words typical of toxic
texts in one, as many bytes that match nothing in the other. Where a word takes
many endings, as in most languages, its beginning stands for all of them.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words

#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 8, 4
#: Labelled documents to learn from, at most; a quarter of them toxic. Longer texts than this are not learned from.
SAMPLE_ROWS, SAMPLE_CHARS = 8000, 50_000
#: Bytes of the dictionaries' shared and differing parts.
SHARED, TYPICAL = 16 << 10, 1 << 10
LEVEL = 3
#: Zero bytes behind the typical words, as zstandard finds no matches in a dictionary's last bytes.
TAIL = 32
#: Of windows, every match is looked for: a short word saves a byte or two only.
THOROUGH = zstandard.ZstdCompressionParameters(
    window_log=15, hash_log=15, chain_log=15, search_log=3, min_match=4, target_length=32, strategy=zstandard.STRATEGY_BTOPT,
    write_content_size=False, write_checksum=False, write_dict_id=False,
)
#: Characters of the shortest and longest beginnings of words, and the likelihood ratio (G) that chance doesn't reach.
SHORTEST, LONGEST, SURE = 3, 11, 30
#: Score from which a document counts as toxic.
TOXIC = 0.7


def windows(text: bytes) -> list[bytes]:
    """Overlapping runs of words of a plain text, with the spaces around them."""
    joined = b" " + b" ".join(text.split()) + b" "
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    last = len(gaps) - 1
    return [joined[gaps[i] : gaps[min(i + WINDOW, last)] + 1] for i in range(0, max(last - STEP, min(last, 1)), STEP)]


def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(compression_params=THOROUGH)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=THOROUGH).compress


def _fours(raw: bytes) -> np.ndarray:
    """A 16-bit hash of the four bytes from each place on."""
    part = np.frombuffer(raw + bytes(3), np.uint8).astype(np.uint32)
    fours = part[:-3] | part[1:-2] << 8 | part[2:-1] << 16 | part[3:] << 24
    return (fours * np.uint32(0x9E3779B1)) >> 16


@dataclass(frozen=True)
class Model:
    """The two dictionaries, the saving from which a window counts, and the document threshold."""

    ordinary: bytes
    toxic: bytes
    least: int = 1
    threshold: float = math.inf

    def savings(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        """For each plain text, the bytes that the toxic dictionary saves in each window."""
        if not self.toxic:
            yield from (np.zeros(0, np.int64) for _ in texts)
            return
        ordinary, toxic = _compressor(self.ordinary), _compressor(self.toxic)
        same = len(os.path.commonprefix([self.ordinary, self.toxic]))
        typical = np.zeros(1 << 16, bool)
        typical[_fours(self.toxic[max(0, same - 3) :])] = True
        for text in texts:
            cut = windows(text)
            size = np.fromiter(map(len, cut), np.int64, len(cut))
            saved = np.zeros(len(cut), np.int64)
            # A match has four bytes at least; without one in the differing part, both compress alike but for rare ties.
            for i in np.flatnonzero(np.logical_or.reduceat(typical[_fours(b"".join(cut))], np.cumsum(size) - size)):
                saved[i] = len(ordinary(cut[i])) - len(toxic(cut[i]))
            yield saved

    def score(self, savings: np.ndarray) -> float:
        """0 for no saving, ``TOXIC`` at the threshold, towards 1 above it."""
        found = share_saving(savings, self.least)
        return found / (found + self.threshold * (1 - TOXIC) / TOXIC) if found else 0.0


def share_saving(savings: np.ndarray, least: int) -> float:
    """Share of the windows that save ``least`` bytes or more; short words count as much as long ones."""
    return float((savings >= least).mean()) if len(savings) else 0.0


def without_copies(texts: list[bytes]) -> list[bool]:
    """Whether each text shares none of its four MinHash values with an earlier one."""
    seen, first = set(), []
    for text in texts:
        parts = text.split()
        pairs = {b" ".join(parts[i : i + 2]) for i in range(max(1, len(parts) - 1))}
        keys = {(seed, min(xxhash.xxh64_intdigest(p, seed) for p in pairs)) for seed in range(4)}
        first.append(seen.isdisjoint(keys))
        seen |= keys
    return first


def beginnings(word: bytes) -> list[bytes]:
    """What a word begins with, the shortest first, and the word itself."""
    letters = word.decode("utf-8", "surrogateescape")
    return [letters[:n].encode("utf-8", "surrogateescape") for n in range(SHORTEST, min(len(letters), LONGEST + 1))] + [word]


def typical_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words, or beginnings of words, far more common in toxic texts, the surest first.

    A word counts once for each different word before it and at most five times
    for each text that holds it, of which there must be eight toxic ones, so that
    a phrase or a text repeated many times says little. Of
    beginnings of one word only the surest is returned, made as long as nearly
    all its uses allow.
    """
    beside, totals = [], []
    for texts in (toxic, ordinary):
        pairs, uses = set(), Counter()
        for text in texts:
            parts = text.split()
            pairs.update(zip([b"", *parts], parts))
        for word, n in Counter(word for _, word in pairs).items():
            for start in beginnings(word):
                uses[start] += n
        beside.append(uses)
        totals.append(len(pairs) + 1)
    odds, share = totals[1] / totals[0], totals[0] / sum(totals)
    likely = {w for w, n in beside[0].items() if n >= 8 and SHORTEST <= len(w) <= 40 and n * odds > 8 * (beside[1][w] + 0.5)}
    counts = []
    for texts, uses in zip((toxic, ordinary), beside):
        texts_with, known = Counter(), {}
        for text in texts:
            found = set()
            for word in set(text.split()):
                if word not in known:
                    known[word] = [start for start in beginnings(word) if start in likely]
                found.update(known[word])
            texts_with.update(found)
        counts.append({word: min(uses[word], 5 * texts_with[word]) for word in likely})
        if texts is toxic:
            likely = {word for word in likely if texts_with[word] >= 8}
    sure = []
    for word in likely:
        n, other = counts[0][word], counts[1][word]
        ratio = n * math.log(n / (n + other) / share) + (other * math.log(other / (n + other) / (1 - share)) if other else 0)
        if 2 * ratio >= SURE and n * odds > 8 * (other + 0.5):
            sure.append((2 * ratio, word))
    sure.sort(reverse=True)
    longest: dict[bytes, bytes] = {}
    for _, word in sure:
        for start in beginnings(word):
            if beside[0][word] >= 0.9 * beside[0][start] and len(word) > len(longest.get(start, start)):
                longest[start] = word
    chosen, covered, typical = set(), set(), []
    for _, word in sure:
        starts = beginnings(word)
        if word not in covered and chosen.isdisjoint(starts):
            chosen.add(word)
            covered.update(starts)
            typical.append(longest.get(word, word))
    return typical


def train(toxic: list[bytes], ordinary: list[bytes], toxic_weight: float = 1.0) -> Model:
    """Dictionaries and thresholds from plain texts of both kinds.

    ``toxic_weight`` is how many toxic documents each given one stands for, over
    the same number for ordinary ones. Without texts of both kinds, or without
    words typical of toxic ones, every document scores 0.
    """
    first = without_copies(toxic + ordinary)
    distinct_toxic = [t for t, f in zip(toxic, first) if f]
    distinct = [t for t, f in zip(ordinary, first[len(toxic) :]) if f]
    typical = typical_words(distinct_toxic, distinct)
    if not typical:
        return Model(b"", b"")
    samples = [w for text in distinct for w in windows(text)]
    try:
        shared = zstandard.train_dictionary(SHARED, samples[:: len(samples) // 40_000 + 1], level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as the dictionary
        shared = b"".join(samples)[-SHARED:]
    ending = b" " + bytes(TAIL)
    for word in typical:
        if len(ending) + len(word) < TYPICAL:
            ending = b" " + word + ending
    model = Model(shared + bytes(len(ending)), shared + ending)  # plain texts hold no zero bytes
    return calibrate(model, toxic, ordinary, toxic_weight)


def calibrate(model: Model, toxic: list[bytes], ordinary: list[bytes], toxic_weight: float) -> Model:
    """The model with the thresholds that best tell the given texts apart (highest F1)."""
    savings = list(model.savings(toxic + ordinary))
    is_toxic = np.arange(len(savings)) < len(toxic)
    weight = np.where(is_toxic, toxic_weight, 1.0)
    best = (-1.0, 1, math.inf)
    for least in range(1, 7):
        found = np.array([share_saving(s, least) for s in savings])
        order = np.argsort(-found, kind="stable")
        caught, taken = np.cumsum((weight * is_toxic)[order]), np.cumsum(weight[order])
        f1 = 2 * caught / (taken + toxic_weight * len(toxic))
        ends = np.append(np.diff(found[order]) < 0, True) & (found[order] > 0)
        if ends.any():
            at = int(np.argmax(np.where(ends, f1, -1)))
            below = found[order][at + 1] if at + 1 < len(found) else 0.0
            best = max(best, (float(f1[at]), least, float(found[order][at] + below) / 2))
    return Model(model.ordinary, model.toxic, best[1], best[2])


def learn(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> Model:
    """A model from at most ``sample_rows`` labelled documents, the same ones on each run.

    Labels other than 0 and 1, null identifiers and texts over ``SAMPLE_CHARS``
    characters are left out.
    """
    known = labels.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_toxic"))
    sizes = {row[0]: row[1] for row in known.where("_toxic in (0, 1)").groupBy("_toxic").count().collect()}
    share = {1: sample_rows // 4, 0: sample_rows - sample_rows // 4}
    picked = None
    for kind, rows in share.items():
        part = known.where(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(rows)
        picked = part if picked is None else picked.unionAll(part)
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    rows = texts.where(F.length("_text") <= SAMPLE_CHARS).join(F.broadcast(picked), "_id").select("_id", "_toxic", "_text")
    table = rows.toArrow().sort_by([("_id", "ascending"), ("_text", "ascending")])
    plain = words.as_bytes(words.plain(table["_text"].combine_chunks()))
    kinds = table["_toxic"].to_pylist()
    stands_for = {kind: max(1.0, sizes.get(kind, 0) / rows) for kind, rows in share.items()}
    return train(
        [t for t, kind in zip(plain, kinds) if kind == 1],
        [t for t, kind in zip(plain, kinds) if kind == 0],
        stands_for[1] / stands_for[0],
    )


def score(documents: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: identifier, ``score`` from 0 to 1, and ``predicted`` (1 from ``TOXIC`` on).

    Whole texts are scored. Null and empty texts, and texts without words, score
    0. Repeated rows and null identifiers are scored like any other row.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            texts = words.as_bytes(words.plain(batch["text"]))
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"], "score": pa.array([model.score(s) for s in model.savings(texts)], pa.float64())}
            )

    scored = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double")
    return scored.select(F.col("id").alias(id_column), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def held_out(identifier: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a row belongs to the part that is only used to measure accuracy; null identifiers don't."""
    return F.coalesce(F.crc32(F.col(identifier).cast("string").cast("binary")) % folds == fold, F.lit(False))
