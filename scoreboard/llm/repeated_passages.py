"""Remove word passages that an earlier text, or an earlier place of the same text, already holds.

Texts are parsed by recompression: runs of one word, then in several rounds
pairs of neighbouring symbols, get names of their own. A name is a hash of its
parts, so all tasks give the same one, and what a symbol is called depends only
on a few words around it. Equal passages therefore hold equal symbols inside.
Each window of words is sent to the place of the widest such symbol in it,
where Spark brings together all windows that could be equal; there they are
compared and all but the earliest are marked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words

WINDOW = 20
ROUNDS = 6
#: Bytes of text parsed at once. Passages that repeat within a part are sent once.
PART = 6 << 20
#: Stands for a null identifier; such rows come last.
NO_ID = (1 << 63) - 1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def parse(name: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of symbols: names, and the words (from, to) on which each name depends.

    ``name`` has a hash for each word, ``text`` the number of its text. A symbol
    at the edge of a text also depends on what is not there: its span reaches
    over the edge, so that no window holds it.
    """
    place = np.arange(len(name))
    yield name, place, place + 1
    # Runs: how long one is can only be told from the words on both sides.
    head = np.flatnonzero(np.concatenate([[True], (name[1:] != name[:-1]) | (text[1:] != text[:-1])]))
    size = np.diff(np.concatenate([head, [len(name)]]))
    low, high = head - 1, head + size + 1
    name, text = mixed(name[head] * _A + size.astype(np.uint64)), text[head]
    yield name, low, high
    for number in range(rounds):
        # Half of all names are left parts, half right ones; a left part joins a right part after it.
        left = (mixed(name + np.uint64((number + 1) * int(_B) % (1 << 64))) >> np.uint64(40)) & np.uint64(1) == 0
        same = text[1:] == text[:-1]
        pair = np.concatenate([left[:-1] & ~left[1:] & same, [False]])
        after = np.concatenate([high[1:], high[-1:]])
        before = np.concatenate([low[:1], low[:-1]])
        new_low = np.where(left, low, before)  # a right part alone tells that no left one stands before it
        new_high = np.where(left, after, high)
        at_start, at_end = np.concatenate([[True], ~same]), np.concatenate([~same, [True]])
        new_low[at_start], new_high[at_end] = low[at_start], high[at_end]
        following = np.concatenate([name[1:], name[-1:]])
        joined = np.where(pair, mixed(name * _A + following * _B + np.uint64(1)), name)
        keep = ~np.concatenate([[False], pair[:-1]])
        name, text, low, high = joined[keep], text[keep], new_low[keep], new_high[keep]
        yield name, low, high


def windows_of(codes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and anchor symbol of each window of ``width`` words within one text."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    begin = np.flatnonzero(text[:n] == text[width - 1 :])
    value = np.zeros(n, np.uint64)
    for step in range(width):
        value = value * _A + codes[step : step + n]
    anchor = np.zeros(len(begin), np.uint64)
    for level, (name, low, high) in enumerate(parse(codes, text)):
        first = np.minimum(np.searchsorted(low, begin), len(low) - 1)
        inside = (low[first] >= begin) & (high[first] <= begin + width)
        anchor[inside] = mixed(name[first[inside]] + np.uint64(level))
    return begin, mixed(value[begin]), anchor


def not_earliest(value: np.ndarray, *order: np.ndarray) -> np.ndarray:
    """Whether an equal value stands earlier by ``order`` (most significant key first).

    Entries that are equal in every key are one and the same.
    """
    by_value = np.argsort(value, kind="stable")
    ranked = value[by_value]
    same = ranked[1:] == ranked[:-1]
    several = by_value[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(value) else by_value
    keys = [value[several], *(key[several] for key in order)]
    several = several[np.lexsort(keys[::-1])]
    late = np.zeros(len(value), bool)
    if len(several):
        own = [value, *order]
        fresh = np.concatenate([[True], value[several][1:] != value[several][:-1]])
        first = several[np.maximum.accumulate(np.where(fresh, np.arange(len(several)), 0))]
        late[several] = np.any([key[several] != key[first] for key in own], axis=0)
    return late


def lists(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


def merged_runs(*keys: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Where runs of successive ``start`` with equal keys begin."""
    fresh = np.concatenate([[True], start[1:] != start[:-1] + 1])[: len(start)]
    for key in keys:
        fresh[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(fresh)


#: What a task sends to a bucket: documents, how many stretches of windows each has, and per stretch its
#: first window and number of windows. Where windows are already known to repeat, none are listed.
SENT = "bucket int, id array<long>, tag array<int>, stretches array<int>, start array<int>, number array<smallint>, window array<long>"
#: Windows in a stretch, at most.
LONGEST = 1 << 14
#: Bytes of text whose windows share a bucket, about. A task compares one bucket at a time.
BUCKET = 16 << 20


def tagged(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Identifier, text and a checksum that tells rows with the same identifier apart."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    return documents.select(F.col(id_column).alias("doc"), known.alias("id"), F.hash(text).alias("tag"), text.alias("text"))


def find_repeats(rows: DataFrame, width: int = WINDOW) -> DataFrame:
    """``id``, ``tag`` and ``start``, ``number``: runs of windows that also start earlier."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), -(-size // BUCKET))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches, limit=PART):
            counts, values = words.split(batch["text"])
            if not len(values):
                continue
            code, own = words.distinct(values)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, own), np.uint64, len(own))
            text = np.repeat(np.arange(len(counts)), counts)
            begin, value, anchor = windows_of(hashes[code], text, width)
            text, start = text[begin], begin - words.starts(counts)[text[begin]]
            ids, tags = np.asarray(batch["id"])[text], np.asarray(batch["tag"])[text]
            late = not_earliest(value, ids, tags, start)
            bucket = (anchor % np.uint64(buckets)).astype(np.int64)

            def packed(chosen: np.ndarray, compare: bool) -> pa.RecordBatch:
                run = merged_runs(text[chosen], anchor[chosen], chosen // LONGEST, start=start[chosen])
                number = np.diff(np.concatenate([run, [len(chosen)]]))
                order = np.argsort(bucket[chosen[run]], kind="stable")
                run, number = run[order], number[order]
                first = chosen[run]
                own, to = text[first], bucket[first]
                row = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
                doc = np.flatnonzero(np.concatenate([[True], (to[1:] != to[:-1]) | (own[1:] != own[:-1])]))
                entries, docs = np.append(row, len(first)), np.append(np.searchsorted(doc, row), len(doc))
                sent = value[chosen[words.spans(run, number)]] if compare else value[:0]
                inside = words.starts(number)[entries] if compare else np.zeros(len(entries), np.int64)
                columns = [
                    pa.array(to[row], pa.int32()),
                    lists(docs, ids[first[doc]], pa.int64()),
                    lists(docs, tags[first[doc]], pa.int32()),
                    lists(docs, np.diff(np.append(doc, len(first))), pa.int32()),
                    lists(entries, start[first], pa.int32()),
                    lists(entries, number, pa.int16()),
                    lists(inside, sent.view(np.int64), pa.int64()),
                ]
                return pa.RecordBatch.from_arrays(columns, names=["bucket", *NAMES])

            # What repeats within the batch is settled here; only its earliest window goes on.
            if late.any():
                yield packed(np.flatnonzero(late), compare=False)
            if not late.all():
                yield packed(np.flatnonzero(~late), compare=True)

    def compare(held: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        id_, tag, each, start, number, window = (np.concatenate([part[k] for part in held]) for k in NAMES)
        id_, tag, number = np.repeat(id_, each), np.repeat(tag, each), number.astype(np.int64)
        entry = np.repeat(np.arange(len(number)), number)
        inside = np.arange(len(entry)) - np.repeat(words.starts(number)[:-1], number)
        place = start[entry] + inside
        late = np.flatnonzero(not_earliest(window, id_[entry], tag[entry], place))
        run = merged_runs(entry[late], start=place[late])
        return spans(id_[entry[late[run]]], tag[entry[late[run]]], place[late[run]], np.diff(np.concatenate([run, [len(late)]])))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, bucket = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: np.asarray(batch[k][i].values) for k in NAMES}
                if not len(row["window"]):
                    id_, tag = np.repeat(row["id"], row["stretches"]), np.repeat(row["tag"], row["stretches"])
                    yield spans(id_, tag, row["start"], row["number"])
                    continue
                if batch["bucket"][i].as_py() != bucket and held:
                    yield compare(held)
                    held = []
                bucket = batch["bucket"][i].as_py()
                held.append(row)
        if held:
            yield compare(held)

    sent = rows.select("id", "tag", "text").mapInArrow(send, SENT)
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "id long, tag int, start int, number int")


NAMES = ("id", "tag", "stretches", "start", "number", "window")


def spans(id_: np.ndarray, tag: np.ndarray, start: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
    kinds = {"id": (id_, pa.int64()), "tag": (tag, pa.int32()), "start": (start, pa.int32()), "number": (number, pa.int32())}
    return pa.RecordBatch.from_pydict({name: pa.array(value, kind) for name, (value, kind) in kinds.items()})


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW, with_text: bool = False
) -> DataFrame:
    """One row per document: identifier, ``n_words``, ``n_removed`` and ``kept_sha256`` (kept words joined by spaces).

    A word goes if a window of ``width`` words covers it that also starts
    earlier: in a document with a smaller identifier, or before it in the same
    one. Windows are judged on the input. With ``with_text`` the kept words
    follow as ``kept_text``.

    Null and empty texts have no words. Null identifiers count as the largest.
    Rows that share an identifier are ordered by a checksum of their text; rows
    that share both count as one document and get the same result.
    """
    rows = tagged(documents, id_column, text_column)
    found = find_repeats(rows, width).groupBy("id", "tag").agg(F.collect_list(F.struct("start", "number")).alias("late"))
    joined = rows.join(found.withColumnsRenamed({"id": "_id", "tag": "_tag"}), (F.col("id") == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left")
    joined = joined.select("doc", "text", F.col("late.start").alias("start"), F.col("late.number").alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            counts, removed, kept = [], [], []
            texts = words.as_bytes(batch["text"])
            for text, start, number in zip(texts, batch["start"], batch["number"]):
                own = text.split()
                counts.append(len(own))
                if start.is_valid:
                    start, number = np.asarray(start.values), np.asarray(number.values)
                    change = np.zeros(len(own) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.subtract.at(change, start + number + width - 1, 1)
                    stays = np.cumsum(change)[:-1] == 0
                    own = [own[i] for i in np.flatnonzero(stays).tolist()]
                removed.append(counts[-1] - len(own))
                kept.append(b" ".join(own))
            out = {"doc": batch["doc"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
            out["kept_sha256"] = pa.array([hashlib.sha256(text).hexdigest() for text in kept])
            if with_text:
                out["kept_text"] = pa.array([text.decode() for text in kept])
            yield pa.RecordBatch.from_pydict(out)

    schema = f"doc {dict(rows.dtypes)['doc']}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return joined.mapInArrow(run, schema).withColumnRenamed("doc", id_column)
