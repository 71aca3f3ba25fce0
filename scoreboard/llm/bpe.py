"""BPE encoding and decoding of whole texts in batched merge rounds.

The symbols of many distinct words stand in one flat array. Each round finds,
for every word, its adjacent pair of lowest rank, by binary search over the
vocabulary's sorted pair keys, and merges it in all words at once. Most words
of a corpus repeat, so each task remembers the ids of the words it has met.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words

NO_RANK = np.iinfo(np.int32).max
#: Words remembered by a Python worker. Frequent words come early, so later ones are not kept.
REMEMBERED = 300_000


@functools.cache
def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the code points from 256 on.
    """
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(byte) if byte in plain else chr(next(others)) for byte in range(256)]


class MergeTable:
    """Merge rules of a byte-level BPE vocabulary file as sorted arrays."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.added = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
        suffix = model.get("end_of_word_suffix") or ""
        self.first_ids = np.array([self.ids[c] for c in byte_letters()], dtype=np.int64)
        self.last_ids = np.array([self.ids[c + suffix] for c in byte_letters()], dtype=np.int64)
        self.size = max([*self.ids.values(), *self.added.values()]) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left = np.array([self.ids[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([self.ids[b] for _, b in pairs], dtype=np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in pairs], dtype=np.int64)
        keys = left * self.size + right
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_RANK`` where no rule merges it."""
        key = left * self.size + right
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[place] == key, self.order[place], NO_RANK)

    def merge(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols left of each piece: their number, and all ids in order.

        ``raw`` holds the bytes of all pieces, ``lengths`` how many each has, at least one.
        """
        if not len(lengths):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbol, word = self.first_ids[raw], np.repeat(np.arange(len(lengths)), lengths)
        last = np.cumsum(lengths) - 1
        symbol[last] = self.last_ids[raw[last]]
        rank = np.full(len(symbol), NO_RANK, np.int32)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.ranks(symbol[inner], symbol[inner + 1])

        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            begin = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.concatenate([begin, [len(word)]]))
            lowest = np.minimum.reduceat(rank, begin)
            going = lowest != NO_RANK
            if not going.all():
                stays = np.repeat(going, size)
                done.append((word[~stays], symbol[~stays]))
                word, symbol, rank = word[stays], symbol[stays], rank[stays]
                lowest, size = lowest[going], size[going]
                if not len(word):
                    break
            hit = rank == np.repeat(lowest, size)
            at = np.flatnonzero(hit)
            if (hit[1:] & hit[:-1]).any():  # as in a a a: pairs that overlap merge from the left
                fresh = np.concatenate([[True], np.diff(at) > 1])
                run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
                at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            word, symbol, rank = word[keep], symbol[keep], rank[keep]
            rank[at] = NO_RANK
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbol[changed], symbol[changed + 1])
        word = np.concatenate([w for w, _ in done])
        symbol = np.concatenate([s for _, s in done])
        return np.bincount(word, minlength=len(lengths)), symbol[np.argsort(word, kind="stable")]


UNKNOWN, LETTER, NUMBER, SPACE, OTHER, UNASSIGNED = range(6)
_CLASSES = np.zeros(0x110000, np.uint8)


def classes(points: np.ndarray) -> np.ndarray:
    """Class of each code point. Libraries may class an ``UNASSIGNED`` one otherwise."""
    found = _CLASSES[points]
    if not found.all():
        for point in np.unique(points[found == UNKNOWN]).tolist():
            kind = unicodedata.category(chr(point))
            if point in range(9, 14) or point == 0x85 or kind in ("Zs", "Zl", "Zp"):
                _CLASSES[point] = SPACE
            else:
                _CLASSES[point] = UNASSIGNED if kind == "Cn" else {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER)
        found = _CLASSES[points]
    return found


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def byte_widths(points: np.ndarray) -> np.ndarray:
    """UTF-8 bytes of each code point."""
    return 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)


#: How the lower-case word vocabulary cuts a word that has an apostrophe.
WORD_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordEncoder:
    """Encodes and decodes texts with a lower-case vocabulary whose tokens never hold white space."""

    def __init__(self, vocabulary_json: str):
        self.table = MergeTable(vocabulary_json)
        self.source = vocabulary_json
        names = [""] * self.table.size
        for token, number in [*self.table.ids.items(), *self.table.added.items()]:
            names[number] = token
        self.names = pa.array(names)
        self.numbers = pa.array([str(i) for i in range(self.table.size)])
        self.known: dict[bytes, int] = {}
        self.kept_length = np.zeros(0, np.int64)
        self.kept_ids = np.zeros(0, np.int64)
        self.fresh: list[tuple[np.ndarray, np.ndarray]] = []

    @functools.cached_property
    def library(self):
        from tokenizers import Tokenizer

        made = Tokenizer.from_str(self.source)
        made.no_truncation()
        made.no_padding()
        return made

    def encode_words(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word, and all ids in order.

        A word is cut where letters, digits and other characters meet, with
        each digit alone. The few words with an apostrophe are cut by pattern.
        Those with special strings or unassigned characters go to the
        tokenizers library.
        """
        if not new:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        text = b" ".join(new).decode()
        by_library = {i for i, w in enumerate(new) if any(t.encode() in w for t in self.table.added)} if any(
            t in text for t in self.table.added
        ) else set()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        points = code_points(text)
        kind, word = classes(points), np.cumsum(points == ord(" "))
        by_library.update(np.unique(word[kind == UNASSIGNED]).tolist())
        by_pattern = sorted(set(np.unique(word[points == ord("'")]).tolist()) - by_library)

        real = kind != SPACE
        if by_library or by_pattern:
            real &= ~np.isin(word, [*by_library, *by_pattern])
        width = byte_widths(points)
        raw = np.frombuffer(text.encode(), np.uint8)[np.repeat(real, width)]
        opens = real & ((kind == NUMBER) | np.concatenate([[True], ~real[:-1] | (kind[1:] != kind[:-1])]))
        owner, size = word[opens], width[real]
        size = np.add.reduceat(size, np.flatnonzero(opens[real])) if len(size) else size
        if by_pattern:
            lower = text.split(" ")
            cut = [(i, piece.encode()) for i in by_pattern for piece in WORD_PIECES.findall(lower[i])]
            raw = np.concatenate([raw, np.frombuffer(b"".join(piece for _, piece in cut), np.uint8)])
            owner = np.concatenate([owner, np.array([i for i, _ in cut], np.int64)])
            size = np.concatenate([size, np.array([len(piece) for _, piece in cut], np.int64)])
        left, ids = self.table.merge(raw, size)
        owner = np.repeat(owner, left)
        if by_library:
            own = {i: self.library.encode(new[i].decode(), add_special_tokens=False).ids for i in sorted(by_library)}
            owner = np.concatenate([owner, np.repeat(list(own), list(map(len, own.values()))).astype(np.int64)])
            ids = np.concatenate([ids, np.array(sum(own.values(), []), np.int64)])
        if by_library or by_pattern:
            ids = ids[np.argsort(owner, kind="stable")]
        return np.bincount(owner, minlength=len(new)), ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text (null: none), and all ids in order."""
        counts, values = words.split(texts)
        code, own = words.distinct(values)
        place = np.fromiter(map(self.known.get, own, repeat(-1)), np.int64, len(own))
        missing = np.flatnonzero(place < 0)
        length, ids = self.encode_words([own[i] for i in missing])
        place[missing] = len(self.kept_length) + np.arange(len(missing))
        all_length, all_ids = np.concatenate([self.kept_length, length]), np.concatenate([self.kept_ids, ids])
        if room := max(0, min(REMEMBERED - len(self.known), len(missing))):
            self.known.update(zip((own[i] for i in missing[:room]), place[missing[:room]].tolist()))
            self.kept_length = all_length[: len(self.kept_length) + room].copy()
            self.kept_ids = all_ids[: int(self.kept_length.sum())].copy()
        begin = words.starts(all_length)
        per_word = all_length[place][code]
        flat = all_ids[words.spans(begin[place][code], per_word)]
        ends = words.starts(per_word)[words.starts(counts)]
        return np.diff(ends), flat

    def _joined(self, strings: pa.Array, counts: np.ndarray, ids: np.ndarray) -> pa.Array:
        offsets = pa.array(words.starts(counts).astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, strings.take(pa.array(ids))), " ")

    def decode(self, counts: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts of ids: without a decoder in the vocabulary, its tokens joined by spaces."""
        return self._joined(self.names, counts, ids)

    def listed(self, counts: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The ids of each text as decimal numbers joined by spaces."""
        return self._joined(self.numbers, counts, ids)


@functools.lru_cache(maxsize=2)
def encoder(vocabulary_json: str) -> WordEncoder:
    """One encoder for each vocabulary and Python worker."""
    return WordEncoder(vocabulary_json)


def read_vocabulary(path: str) -> str:
    """The vocabulary file, read once where the job starts; tasks get its content."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(
    documents: DataFrame,
    vocabulary: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Encode every text and decode it again.

    ``vocabulary`` is the path of a tokenizers file with a lower-case word BPE.
    Returns one row per document: the identifier, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by spaces) and ``decoded_sha256`` (of the decoded
    text); with ``with_ids`` also ``ids`` and ``decoded``. No special tokens are
    added; special strings inside a text become their tokens. Null and empty
    texts have no tokens. Identifiers may be null or repeat.
    """
    import hashlib

    shipped = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for each task: a worker that goes on to other work must not keep its memory.
        own = WordEncoder(shipped.value)
        for batch in words.chunks(batches):
            counts, ids = own.encode(batch["text"])
            decoded, listed = own.decode(counts, ids), own.listed(counts, ids)
            out = {
                "id": batch["id"],
                "n_tokens": pa.array(counts, pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in words.as_bytes(listed)]),
                "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in words.as_bytes(decoded)]),
            }
            if with_ids:
                offsets = pa.array(words.starts(counts).astype(np.int32))
                out |= {"ids": pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), "decoded": decoded}
            yield pa.RecordBatch.from_pydict(out)

    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>, decoded string" if with_ids else ""
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
