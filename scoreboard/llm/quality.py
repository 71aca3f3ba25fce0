"""Quality rules as a short-circuit cascade.

Each rule rejects documents by one measured property. On a sample, the rules'
running times and rejections are measured; the cascade then asks first the rule
that rejects most for its cost, and each rule sees only what the ones before it
kept. The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words

SYMBOLS = b"#*$%&|<>"
#: Words in the windows that count as repeated.
WINDOW = 8
#: Rows, about, on which the rules' cost and rejections are measured.
SAMPLE_ROWS = 2000


def window_names(codes: np.ndarray, width: int) -> np.ndarray:
    """A number for each window of ``width`` codes; equal windows, and only they, share it.

    Names pairs of neighbours, then pairs of those names, doubling the width;
    a last pair that overlaps reaches widths between powers of two.
    """
    names, reach = codes.astype(np.int64), 1
    while reach < width and len(names):
        step = min(reach, width - reach)
        if len(names) <= step:
            return names[:0]
        pair = names[:-step] * (int(names.max()) + 1) + names[step:]
        names = np.unique(pair, return_inverse=True)[1]
        reach += step
    return names


class Texts:
    """Texts of one batch and what has been measured of them."""

    def __init__(self, texts: pa.Array):
        self.texts = pc.fill_null(texts, "")
        self.measured: dict[str, np.ndarray] = {}
        self._words: tuple[np.ndarray, pa.Array] | None = None
        self._codes: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.texts)

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.measured:
            self.measured[name] = getattr(self, name)()
        return self.measured[name]

    def take(self, keep: np.ndarray) -> Texts:
        """The texts at ``keep``, with what is known of them."""
        if keep.all():
            return self
        part = Texts(self.texts.filter(pa.array(keep)))
        part.measured = {name: value[keep] for name, value in self.measured.items()}
        return part

    def words(self) -> tuple[np.ndarray, pa.Array]:
        if self._words is None:
            self._words = words.split(self.texts)
        return self._words

    @staticmethod
    def total(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return np.diff(sums[words.starts(counts)])

    def n_words(self) -> np.ndarray:
        return self.words()[0].astype(np.int64)

    def word_chars(self) -> np.ndarray:
        counts, values = self.words()
        return self.total(np.asarray(pc.utf8_length(values)), counts)

    def n_symbols(self) -> np.ndarray:
        size = np.asarray(pc.binary_length(self.texts))
        is_symbol = np.zeros(256, bool)
        is_symbol[list(SYMBOLS)] = True
        raw = b"".join(words.as_bytes(self.texts))
        return self.total(is_symbol[np.frombuffer(raw, np.uint8)], size)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        lists = pc.split_pattern(self.texts, "\n")
        counts, values = np.asarray(lists.value_lengths()), lists.flatten()
        with_word = np.asarray(pc.binary_length(pc.ascii_trim_whitespace(values))) > 0
        owner = np.repeat(np.arange(len(self)), counts)[with_word]
        code = np.asarray(values.filter(pa.array(with_word)).dictionary_encode().indices)
        return owner, code.astype(np.int64)

    def n_lines(self) -> np.ndarray:
        owner, code = self.lines()
        every = np.bincount(owner, minlength=len(self))
        different = np.unique(owner * (int(code.max(initial=0)) + 1) + code) // (int(code.max(initial=0)) + 1)
        self.measured["n_dup_lines"] = every - np.bincount(different, minlength=len(self))
        return every

    def n_dup_lines(self) -> np.ndarray:
        self["n_lines"]
        return self.measured["n_dup_lines"]

    def codes(self) -> np.ndarray:
        """For each word the number of its distinct value in this batch."""
        if self._codes is None:
            self._codes = np.asarray(self.words()[1].dictionary_encode().indices)
        return self._codes

    def n_echo_words(self) -> np.ndarray:
        """Words that repeat the word before them."""
        counts, code = self.words()[0], self.codes()
        same = np.concatenate([[False], code[1:] == code[:-1]])[: len(code)]
        begin = words.starts(counts)[:-1]
        same[begin[counts > 0]] = False
        return self.total(same, counts)

    def n_repeat_words(self) -> np.ndarray:
        counts, code = self.words()[0], self.codes()
        owner = np.repeat(np.arange(len(self)), counts)
        names = window_names(code, WINDOW)
        covered = np.zeros(len(code) + 1, np.int64)
        if len(names):
            inside = np.flatnonzero(owner[: len(names)] == owner[WINDOW - 1 :])
            key = names[inside] * len(self) + owner[inside]
            _, which, times = np.unique(key, return_inverse=True, return_counts=True)
            begin = inside[times[which] > 1]
            covered[begin] += 1
            np.subtract.at(covered, begin + WINDOW, 1)
        return self.total(np.cumsum(covered)[:-1] > 0, counts)


@dataclass(frozen=True)
class Rule:
    """Rejects the texts for which ``fails`` is true."""

    name: str
    fails: Callable[[Texts], np.ndarray]


RULES = (
    Rule("few words", lambda t: t["n_words"] < 20),
    Rule("repeated words", lambda t: 100 * t["n_repeat_words"] > 30 * t["n_words"]),
    Rule("symbols", lambda t: 10 * t["n_symbols"] > t["n_words"]),
    Rule("repeated lines", lambda t: (t["n_dup_lines"] > 3) & (10 * t["n_dup_lines"] > 3 * t["n_lines"])),
    Rule("stuttered words", lambda t: 10 * t["n_echo_words"] > 3 * t["n_words"]),
    Rule("word length", lambda t: (t["word_chars"] < 2 * t["n_words"]) | (t["word_chars"] > 20 * t["n_words"])),
)
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(documents: DataFrame, text_column: str = "text", rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample, best first.

    Tasks measure their own share of the sample; only sums reach the caller.
    """
    rows = documents.count()
    fraction = min(1.0, sample_rows / max(rows, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            seconds, rejected = [], []
            for rule in rules:
                fresh, began = Texts(batch["text"]), time.perf_counter()
                rejected.append(int(np.sum(rule.fails(fresh))))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": seconds, "rejected": rejected})

    sample = documents.select(F.col(text_column).alias("text")).sample(fraction, seed=7)
    sums = sample.mapInArrow(run, "rule long, seconds double, rejected long").groupBy("rule").sum("seconds", "rejected")
    worth = {rule: (rejected + 0.5) / max(seconds, 1e-9) for rule, seconds, rejected in sums.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))]


def passes(texts: Texts, ordered: list[Rule]) -> np.ndarray:
    """Whether each text passes every rule; a rule only sees what the earlier ones kept."""
    verdict, left = np.zeros(len(texts), bool), np.arange(len(texts))
    for rule in ordered:
        if not len(left):
            break
        good = ~rule.fails(texts)
        left, texts = left[good], texts.take(good)
    verdict[left] = True
    return verdict


def measure(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules=RULES) -> DataFrame:
    """One row per document: identifier, the measured properties, ``base_failed`` and ``kept``.

    ``base_failed`` is true for texts of fewer than 20 words or with over 30%
    of their words in repeated windows; ``kept`` is the cascade's verdict. Null
    and empty texts have no words and fail. Rows may repeat, identifiers may be
    null; each row is judged by itself.
    """
    ordered = order_rules(documents, text_column, rules)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            texts = Texts(batch["text"])
            out = {name: pa.array(texts[name], pa.int64()) for name in BASE}
            failed = (texts["n_words"] < 20) | (100 * texts["n_repeat_words"] > 30 * texts["n_words"])
            kept = ~failed & passes(texts, ordered)
            yield pa.RecordBatch.from_pydict(
                {"id": batch["id"], **out, "base_failed": pa.array(failed), "kept": pa.array(kept)}
            )

    schema = f"id {dict(rows.dtypes)['id']}, " + ", ".join(f"{name} long" for name in BASE)
    return rows.mapInArrow(run, f"{schema}, base_failed boolean, kept boolean").withColumnRenamed("id", id_column)


def keep_good(documents: DataFrame, text_column: str = "text", rules=RULES) -> DataFrame:
    """The documents, all columns, that pass every rule. Null and empty texts don't."""
    ordered = order_rules(documents, text_column, rules)
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches, column=place):
            yield batch.filter(pa.array(passes(Texts(batch.column(place)), ordered)))

    return documents.mapInArrow(run, documents.schema)
