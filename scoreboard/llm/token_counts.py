"""Count the tokens that a byte-level BPE vocabulary makes of each text.

Every text is cut into pre-tokens. Those that a task has not met before are
held as ragged arrays, each pre-token's lowest-rank pair is merged in all of
them at once, and the symbols left at the end are counted.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words
from scoreboard.llm.bpe import SPACE, UNASSIGNED, MergeTable, byte_widths, classes, code_points, read_vocabulary

#: Characters with the Unicode property White_Space, for a character class.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space and the characters after it: no pre-token reaches from one such unit into the next.
UNIT = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
#: Pre-tokens of the byte-level vocabulary.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Units remembered by a Python worker; frequent ones come early.
REMEMBERED = 400_000


class TokenCounter:
    def __init__(self, vocabulary_json: str):
        self.table = MergeTable(vocabulary_json)
        self.source = vocabulary_json
        self.special = re.compile("|".join(map(re.escape, self.table.added)) or r"(?!)")
        self.known: dict[str, int] = {}

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(self.source)
        made.no_truncation()
        made.no_padding()
        return made

    def count_units(self, units: list[str]) -> np.ndarray:
        """Tokens of each unit.

        Most units are one word after one space: cut where letters, digits and
        other characters meet, the space going with what follows. Units with
        other white space, an apostrophe or a special string (one token) are
        cut by pattern, those with unassigned characters by the tokenizers
        library.
        """
        if not units:
            return np.zeros(0, np.int64)
        size = np.fromiter(map(len, units), np.int64, len(units))
        text, begin = "".join(units), np.cumsum(size) - size
        points = code_points(text)
        kind, unit = classes(points), np.repeat(np.arange(len(units)), size)
        leads = np.zeros(len(points), bool)
        leads[begin] = True
        space = kind == SPACE
        odd = (space & ~(leads & (points == ord(" ")))) | (points == ord("'")) | (kind == UNASSIGNED)
        by_pattern = np.zeros(len(units), bool)
        by_pattern[unit[odd]] = True
        by_pattern |= (size == 1) & space[begin]
        if self.special.search(text):
            by_pattern |= np.fromiter((self.special.search(u) is not None for u in units), bool, len(units))

        real = ~by_pattern[unit]
        changes = np.concatenate([[True], (kind[1:] != kind[:-1]) & ~space[:-1]])
        opens = real & (leads | changes)
        width = byte_widths(points)
        raw = np.frombuffer(text.encode(), np.uint8)[np.repeat(real, width)]
        length = np.add.reduceat(width[real], np.flatnonzero(opens[real])) if real.any() else np.zeros(0, np.int64)
        owner, extra, cut = unit[opens], np.zeros(len(units), np.int64), []
        for i in np.flatnonzero(by_pattern).tolist():
            if (classes(code_points(units[i])) == UNASSIGNED).any():
                extra[i] = len(self.library.encode(units[i], add_special_tokens=False).ids)
                continue
            parts = self.special.split(units[i])
            extra[i] = len(parts) - 1
            cut += [(i, piece.encode()) for part in parts for piece in PRE_TOKEN.findall(part)]
        if cut:
            raw = np.concatenate([raw, np.frombuffer(b"".join(piece for _, piece in cut), np.uint8)])
            length = np.concatenate([length, np.array([len(piece) for _, piece in cut], np.int64)])
            owner = np.concatenate([owner, np.array([i for i, _ in cut], np.int64)])
        left, _ = self.table.merge(raw, length)
        return extra + np.bincount(owner, weights=left, minlength=len(units)).astype(np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        cut = [UNIT.findall(text) for text in texts]
        flat = list(chain.from_iterable(cut))
        value = np.fromiter(map(self.known.get, flat, repeat(-1)), np.int64, len(flat))
        missing = np.flatnonzero(value < 0).tolist()
        new = list(dict.fromkeys(flat[i] for i in missing))
        found = dict(zip(new, self.count_units(new).tolist()))
        value[missing] = [found[flat[i]] for i in missing]
        self.known.update((unit, found[unit]) for unit in new[: max(0, REMEMBERED - len(self.known))])
        total = np.concatenate([[0], np.cumsum(value)])
        return np.diff(total[words.starts(np.fromiter(map(len, cut), np.int64, len(cut)))])


@functools.lru_cache(maxsize=2)
def counter(vocabulary_json: str) -> TokenCounter:
    """One counter for each vocabulary and Python worker."""
    return TokenCounter(vocabulary_json)


def count_tokens(
    documents: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512
) -> DataFrame:
    """One row per document: identifier, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``vocabulary`` is the path of a tokenizers file with a byte-level BPE. No
    special tokens are added; special strings inside a text count as one token.
    Null texts count as empty: no bytes, no tokens. Identifiers may be null or
    repeat; each row is counted by itself.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(shipped.value)
        for batch in words.chunks(batches, limit=2 << 20):
            tokens = own.count(batch["text"].to_pylist())
            size = [len(text) for text in words.as_bytes(batch["text"])]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"],
                    "n_bytes": pa.array(size, pa.int64()),
                    "n_tokens": pa.array(tokens),
                    "over_limit": pa.array(tokens > limit),
                }
            )

    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed(
        "id", id_column
    )
