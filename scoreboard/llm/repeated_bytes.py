"""Remove long byte strings that occur more than once, anywhere in a corpus.

First, Spark finds where repeats can be. Every window of bytes has an anchor,
the short string in it with the smallest hash; equal windows have equal
anchors. Stretches of windows whose anchor occurs once are unique, and stretches
that are equal throughout are repeats.

What is left, stretches that share an anchor but differ further on, is brought
together by anchor and indexed: the suffixes are sorted, the Burrows-Wheeler
transform is compressed to its runs, and the length of the longest match is
measured at the runs' ends only. Between them it falls by one from byte to byte,
which gives the matching statistics of the whole text.

A short string that very many texts hold can be the anchor of any number of
stretches. They are cut finer, into windows that share nearly all their bytes,
and meet by those bytes. Where even then too many meet, their windows are
compared by a hash each.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words
from scoreboard.llm.repeated_passages import merged_runs, mixed, tagged
from scoreboard.session import materialize

WIDTH = 400
#: Bytes of an anchor.
ANCHOR = 64
#: Bytes of text hashed, and indexed, at once.
PART, INDEXED = 2 << 20, 2 << 20
#: Ends of runs whose matches are measured at once.
COMPARED = 4096
#: Texts whose anchors are counted first, and how many of them make an anchor a common one.
SAMPLED, COMMON = 4000, 20
#: What is known of a stretch: nothing yet; repeats, shown for comparison; repeats.
OPEN, SHOWN, REPEATS = 0, 1, 2
#: Primes below 2^31; a string's hash holds its value modulo each, as a polynomial in a fixed random base.
PRIMES = (2147483647, 2147483629)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each prime the powers of a random base and of its inverse, and a random number for each byte."""
    random, out = np.random.default_rng(5), []
    for prime in PRIMES:
        base, tables = int(random.integers(1 << 20, prime)), []
        for factor in (base, pow(base, -1, prime)):
            powers = np.ones(1, np.uint64)
            while len(powers) < size:
                step = np.uint64(pow(factor, len(powers), prime))
                powers = np.concatenate([powers, powers * step % np.uint64(prime)])
            tables.append(powers.astype(np.uint32))
        out.append((*tables, random.integers(1, prime, 256, dtype=np.uint64)))
    return out


def _reduce(values: np.ndarray, prime: int) -> None:
    """Remainders in place; numpy divides by one number much faster than it takes remainders."""
    values -= values // np.uint64(prime) * np.uint64(prime)


class Hashes:
    """Hashes of all substrings of a text; equal strings have equal ones in all texts."""

    def __init__(self, raw: np.ndarray):
        self.size = 1 << max(22, len(raw).bit_length())
        self.sums = []
        for prime, (up, _, random) in zip(PRIMES, _powers(self.size)):
            terms = random[raw]
            terms *= up[: len(raw)]
            _reduce(terms, prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]))

    def of(self, first: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings that begin at ``first`` and stop before ``end``."""
        parts = []
        for prime, sums, (_, down, _) in zip(PRIMES, self.sums, _powers(self.size)):
            part = sums[end] - sums[first]
            _reduce(part, prime)
            part *= down[first]
            _reduce(part, prime)
            parts.append(part)
        return mixed((parts[0] << np.uint64(32)) | parts[1])


def stretches(raw: np.ndarray, text: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash and content hash of each stretch of windows with one anchor."""
    n = len(raw) - width + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = Hashes(raw)
    size = hashes.size
    grams = hashes.of(slice(0, len(raw) - anchor + 1), slice(anchor, None))
    # The position in the low bits makes the minimum tell where it is; ties go to the left.
    low = np.uint64(size - 1)
    least, reach, span = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, width - anchor + 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    begin = np.flatnonzero(text[:n] == text[width - 1 :])
    at = (least[begin] & low).astype(np.int64)
    run = merged_runs(at, text[begin], start=begin)
    number = np.diff(np.concatenate([run, [len(begin)]]))
    first, place = begin[run], at[run]
    end = first + number - 1 + width
    content = hashes.of(first, end) + mixed(((place - first) * size + number).astype(np.uint64))
    return first, number, grams[place], content


def window_hashes(raw: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Hash of the window at each ``start``; equal windows have equal ones in all texts."""
    return Hashes(raw).of(start, start + width)


def seen_again(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur more than once, and where each of those stands first."""
    _, first, which, times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    return times[which] > 1, first[times > 1]


def chained(found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Runs of windows in order, with those that follow one another in a text as one run."""
    if not len(found["start"]):
        return found
    start, number = found["start"], found["number"]
    fresh = np.concatenate([[True], start[1:] != start[:-1] + number[:-1]])
    for name in ("id", "tag"):
        fresh[1:] |= found[name][1:] != found[name][:-1]
    run = np.flatnonzero(fresh)
    return {key: value[run] for key, value in found.items()} | {"number": np.add.reduceat(number, run)}


def common_anchors(rows: DataFrame, width: int, anchor: int) -> np.ndarray:
    """Anchors that many texts of a sample hold. They decide where work is done, never the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches, limit=PART):
            for text in words.as_bytes(batch["text"]):
                name = stretches(np.frombuffer(text, np.uint8), np.zeros(len(text), np.int32), width, anchor)[2]
                yield pa.RecordBatch.from_pydict({"anchor": pa.array(np.unique(name).view(np.int64))})

    sample = rows.select("text").sample(min(1.0, SAMPLED / max(rows.count(), 1)), seed=7)
    counts = sample.mapInArrow(run, "anchor long").groupBy("anchor").count()
    return np.array([row["anchor"] for row in counts.where(F.col("count") >= COMMON).collect()], np.int64)


def suffix_order(symbols: np.ndarray, biggest: int) -> np.ndarray:
    """Suffixes in sorted order, by doubling the compared length; the last symbol of each text is unique."""
    bits, n = int(biggest).bit_length(), len(symbols)
    width = 62 // bits
    padded = np.concatenate([symbols, np.zeros(width, np.int64)])
    key = np.zeros(n, np.int64)
    for step in range(width):
        key = (key << bits) | padded[step : step + n]
    while True:
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        fresh = np.concatenate([[0], ranked[1:] != ranked[:-1]]).cumsum()
        if fresh[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = fresh + 1
        key = rank * (n + 1)
        key[:-width] += rank[width:]
        width *= 2


def match_lengths(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position the length of its longest match with another one."""
    n = len(symbols)
    before = symbols[order - 1]
    changes = np.flatnonzero(before[1:] != before[:-1]) + 1  # where a run of the transform begins
    best = np.zeros(n, np.int64)
    padded = np.concatenate([symbols, np.full(64, -1)])
    view = np.lib.stride_tricks.sliding_window_view(padded, 64)
    length = np.zeros(len(changes), np.int64)
    for start in range(0, len(changes), COMPARED):
        going = np.arange(start, min(start + COMPARED, len(changes)))
        while len(going):
            a, b = order[changes[going]] + length[going], order[changes[going] - 1] + length[going]
            differs = view[a] != view[b]
            stop = differs.any(axis=1)
            length[going] += np.where(stop, differs.argmax(axis=1), 64)
            going = going[~stop]
    for own, edge in ((order[changes], order[0]), (order[changes - 1], order[-1])):
        sampled = np.full(n, -1)
        sampled[own] = length
        sampled[edge] = 0
        last = np.maximum.accumulate(np.where(sampled >= 0, np.arange(n), 0))
        np.maximum(best, sampled[last] - (np.arange(n) - last), out=best)
    return best


def repeated_starts(pieces: list[bytes], number: np.ndarray, width: int) -> np.ndarray:
    """For the first ``number`` windows of each piece, whether another piece or place has them too."""
    size = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    first = np.cumsum(size) - size
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + len(pieces) + 1
    symbols[first + size - 1] = np.arange(len(pieces)) + 1
    return match_lengths(symbols, suffix_order(symbols, len(pieces) + 256))[words.spans(first, number)] >= width


def find_repeats(rows: DataFrame, width: int = WIDTH, anchor: int = ANCHOR, indexed: int = INDEXED) -> DataFrame:
    """``id``, ``tag`` and ``start``, ``number``: runs of windows that also start elsewhere.

    Stretches with one anchor are indexed together while they hold at most
    ``indexed`` bytes; beyond that they are cut finer.
    """
    common = common_anchors(rows, width, anchor)
    stretch = "id long, tag int, start int, number int, kind int, anchor long"

    def table(kind: np.ndarray, found: dict[str, np.ndarray], **more) -> pa.RecordBatch:
        kinds = {"id": pa.int64(), "tag": pa.int32(), "start": pa.int32(), "number": pa.int32()}
        out = {name: pa.array(found[name], own) for name, own in kinds.items()}
        return pa.RecordBatch.from_pydict(out | {"kind": pa.array(kind, pa.int32())} | more)

    def longs(values: np.ndarray) -> pa.Array:
        return pa.array(values.view(np.int64))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches, limit=PART):
            texts = words.as_bytes(batch["text"])
            size = np.fromiter(map(len, texts), np.int64, len(texts))
            text = np.repeat(np.arange(len(texts), dtype=np.int32), size)
            first, number, name, content = stretches(np.frombuffer(b"".join(texts), np.uint8), text, width, anchor)
            if not len(first):
                continue
            own = text[first]
            found = {"id": np.asarray(batch["id"])[own], "tag": np.asarray(batch["tag"])[own], "number": number}
            found["start"] = first - words.starts(size)[own]
            again, shown = seen_again(mixed(name) + content)
            known = chained({key: value[again] for key, value in found.items()})
            own, none = mixed(known["id"].view(np.uint64)), np.zeros(len(known["id"]), np.uint64)
            yield table(none.astype(np.int32) + REPEATS, known, anchor=longs(none), content=longs(none), place=longs(own))
            # Stretches of a common anchor only meet those with the same content.
            place = np.where(np.isin(name.view(np.int64), common), name ^ content, name)
            for kind, part in ((OPEN, np.flatnonzero(~again)), (SHOWN, shown)):  # one of each repeat goes on, to be compared with others
                rest = {key: value[part] for key, value in found.items()}
                more = {"anchor": longs(name[part]), "content": longs(content[part]), "place": longs(place[part])}
                yield table(np.full(len(part), kind), rest, **more)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, held = ("id", "tag", "start", "number", "kind", "anchor", "content"), None

        def judge(part: dict[str, np.ndarray]) -> pa.RecordBatch:
            """Rows are sorted by anchor and content."""
            group, content, kind = part["anchor"], part["content"], part["kind"].copy()
            same_group = np.concatenate([[False], group[1:] == group[:-1], [False]])
            same = np.concatenate([[False], (content[1:] == content[:-1]) & same_group[1:-1], [False]])
            head = np.flatnonzero(~same[:-1])
            size = np.diff(np.concatenate([head, [len(kind)]]))
            repeats = (size > 1) | (kind[head] == SHOWN)
            varied = same_group[head] | same_group[head + size] | np.isin(group[head], common)
            kind[(kind == OPEN) & np.repeat(repeats, size)] = REPEATS
            shown = head[varied]
            out = {key: np.concatenate([value[kind == REPEATS], value[shown]]) for key, value in part.items()}
            state = np.concatenate([np.full((kind == REPEATS).sum(), REPEATS), np.where(repeats[varied], SHOWN, OPEN)])
            return table(state, out, anchor=pa.array(out["anchor"]))

        for batch in batches:
            new = {name: np.asarray(batch[name]) for name in names}
            done = new["kind"] == REPEATS
            if done.any():
                settled = {key: value[done] for key, value in new.items()}
                yield table(settled["kind"], settled, anchor=pa.array(settled["anchor"]))
                new = {key: value[~done] for key, value in new.items()}
            held = new if held is None else {key: np.concatenate([held[key], new[key]]) for key in names}
            changes = np.flatnonzero(held["anchor"][1:] != held["anchor"][:-1])
            if len(changes):
                end = changes[-1] + 1
                yield judge({key: value[:end] for key, value in held.items()})
                held = {key: value[end:] for key, value in held.items()}
        if held is not None and len(held["id"]):
            yield judge(held)

    sent = rows.select("id", "tag", "text").mapInArrow(cut, stretch + ", content long, place long")
    met = materialize(sent.repartition("place").sortWithinPartitions("anchor", "content", "kind").mapInArrow(meet, stretch))

    def cut_finer(raw: np.ndarray, start: np.ndarray, number: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of windows whose anchor stands at nearly the same place, named by the bytes that all of them hold."""
        grams = np.full(len(start), width - anchor + 1)
        match = window_hashes(raw, words.spans(start, grams), anchor).view(np.int64) == np.repeat(name, grams)
        place = start + match.reshape(len(start), -1).argmax(axis=1)
        step = max(1, width // 12)
        entry, window = np.repeat(np.arange(len(start)), number), words.spans(start, number)
        level = (place[entry] - window) // step
        run = merged_runs(entry, level, start=window)
        core = window_hashes(raw, place[entry[run]] - level[run] * step, width - step + 1)
        return entry[run], window[run], np.diff(np.concatenate([run, [len(window)]])), core + mixed(level[run].astype(np.uint64))

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            for i, text in enumerate(words.as_bytes(batch["text"])):
                start, number, kind, name, crowded = (np.asarray(part) for part in batch["open"][i].values.flatten())
                if crowded.any():
                    finer = np.flatnonzero(crowded)
                    raw, begin = np.frombuffer(text, np.uint8), start[finer].astype(np.int64)
                    entry, first, count, core = cut_finer(raw, begin, number[finer], name[finer])
                    start, number = np.concatenate([start[~crowded], first]), np.concatenate([number[~crowded], count])
                    kind = np.concatenate([kind[~crowded], kind[finer][entry]])
                    name = np.concatenate([name[~crowded], core.view(np.int64)])
                found = {"id": np.repeat(np.asarray(batch["id"])[i], len(start)), "start": start, "number": number}
                found["tag"] = np.repeat(np.asarray(batch["tag"])[i], len(start))
                pieces = [text[a:b] for a, b in zip(start.tolist(), (start + number + width - 1).tolist())]
                yield table(kind, found, anchor=pa.array(name), piece=pa.array(pieces, pa.binary()))

    def settled(found: dict[str, np.ndarray]) -> pa.RecordBatch:
        found = chained(found)
        return table(np.full(len(found["id"]), REPEATS), found, anchor=longs(mixed(found["id"].view(np.uint64))))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("id", "tag", "start", "number", "kind", "anchor")
        held: list[dict] = []
        size, crowd = 0, None

        def search(held: list[dict]) -> pa.RecordBatch:
            part = {name: np.concatenate([own[name] for own in held]) for name in names}
            again = repeated_starts([piece for own in held for piece in own["piece"]], part["number"], width)
            again &= np.repeat(part["kind"] == OPEN, part["number"])
            entry = np.repeat(np.arange(len(part["id"])), part["number"])
            place = words.spans(part["start"].astype(np.int64), part["number"])
            entry, place = entry[again], place[again]
            return settled({"id": part["id"][entry], "tag": part["tag"][entry], "start": place, "number": np.ones(len(place), np.int64)})

        def single_windows(own: dict) -> Iterator[pa.RecordBatch]:
            """The windows one by one, to be compared by their hashes; those seen twice here are settled."""
            length = np.fromiter(map(len, own["piece"]), np.int64, len(own["piece"]))
            place = words.spans(np.cumsum(length) - length, own["number"])
            name = window_hashes(np.frombuffer(b"".join(own["piece"]), np.uint8), place, width)
            found = {key: np.repeat(own[key], own["number"]) for key in ("id", "tag", "kind")}
            found |= {"start": words.spans(own["start"].astype(np.int64), own["number"]), "number": np.ones(len(place), np.int64), "hash": name}
            again, shown = seen_again(name)
            yield settled({key: value[again & (found["kind"] == OPEN)] for key, value in found.items()})
            found["kind"][shown] = SHOWN
            again[shown] = False
            rest = {key: value[~again] for key, value in found.items()}
            yield table(rest["kind"], rest, anchor=longs(rest["hash"]))

        for batch in batches:
            name = np.asarray(batch["anchor"])
            fresh = np.concatenate([[True], name[1:] != name[:-1]])
            fresh[:: max(1, indexed // (2 * width))] = True
            cuts = [*np.flatnonzero(fresh).tolist(), len(name)]
            for a, b in zip(cuts, cuts[1:]):  # pieces with one anchor stay together
                part = batch.slice(a, b - a)
                new = {key: np.asarray(part[key]) for key in names} | {"piece": part["piece"].to_pylist()}
                if size > indexed:
                    same = [own for own in held if own["anchor"][0] == name[a]]
                    if len(same) < len(held):
                        yield search(held[: len(held) - len(same)])
                    held, size = same, sum(len(piece) for own in same for piece in own["piece"])
                    if size > indexed:
                        for own in held:
                            yield from single_windows(own)
                        held, size, crowd = [], 0, name[a]
                if name[a] == crowd:
                    yield from single_windows(new)
                    continue
                held.append(new)
                size += sum(map(len, new["piece"]))
        if held:
            yield search(held)

    def same_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of single windows, sorted by their hash in ``anchor``, the open ones that share it with another; all settled runs."""
        waiting = {name: np.zeros(0, np.int64) for name in ("id", "tag", "start", "number", "kind", "anchor")}

        def judge(part: dict[str, np.ndarray]) -> pa.RecordBatch:
            same = part["anchor"][1:] == part["anchor"][:-1]
            again = (np.concatenate([[False], same]) | np.concatenate([same, [False]]))[: len(part["id"])]
            return settled({key: value[again & (part["kind"] == OPEN)] for key, value in part.items()})

        for batch in batches:
            new = {key: np.asarray(batch[key]) for key in waiting}
            done = new["kind"] == REPEATS
            yield settled({key: value[done] for key, value in new.items()})
            waiting = {key: np.concatenate([value, new[key][~done]]) for key, value in waiting.items()}
            changes = np.flatnonzero(waiting["anchor"][1:] != waiting["anchor"][:-1])
            end = changes[-1] + 1 if len(changes) else 0
            yield judge({key: value[:end] for key, value in waiting.items()})
            waiting = {key: value[end:] for key, value in waiting.items()}
        yield judge(waiting)

    left = met.where(F.col("kind") != REPEATS)
    crowded = left.groupBy("anchor").agg(F.sum(F.col("number") + width - 1).alias("bytes")).where(F.col("bytes") > indexed)
    left = left.join(crowded, "anchor", "left")
    entry = F.struct("start", "number", "kind", "anchor", F.col("bytes").isNotNull().alias("crowded"))
    undecided = left.groupBy("id", "tag").agg(F.collect_list(entry).alias("open"))
    pieces = rows.select("id", "tag", "text").join(undecided, ["id", "tag"]).mapInArrow(show, stretch + ", piece binary")
    compared = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(index, stretch)
    found = compared.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(same_windows, stretch)
    return met.where(F.col("kind") == REPEATS).select("id", "tag", "start", "number").union(found.drop("kind", "anchor"))


def remove_repeats(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = WIDTH,
    with_text: bool = False,
    indexed: int = INDEXED,
) -> DataFrame:
    """One row per document: identifier, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte goes if a string of ``width`` bytes covers it that also starts
    anywhere else, in the same or another document; all its occurrences go.
    Strings are judged on the input, in UTF-8, and never reach over a document's
    end. ``n_spans`` counts the runs of removed bytes. With ``with_text`` the
    remaining bytes follow as ``kept``. ``indexed`` bounds the bytes of text that
    one task indexes at once; it never changes the result.

    Null and empty texts have no bytes. Identifiers may be null or repeat; rows
    that share identifier and text get the same result.
    """
    rows = tagged(documents, id_column, text_column)
    found = find_repeats(rows, width, min(ANCHOR, width // 2), indexed).groupBy("id", "tag").agg(F.collect_list(F.struct("start", "number")).alias("again"))
    joined = rows.join(found.withColumnsRenamed({"id": "_id", "tag": "_tag"}), (F.col("id") == F.col("_id")) & (F.col("tag") == F.col("_tag")), "left")
    joined = joined.select("doc", "text", F.col("again.start").alias("start"), F.col("again.number").alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.chunks(batches):
            out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "kept": []}
            for text, start, number in zip(words.as_bytes(batch["text"]), batch["start"], batch["number"]):
                kept, spans = text, 0
                if start.is_valid:
                    start, number = np.asarray(start.values), np.asarray(number.values)
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, start, 1)
                    np.subtract.at(change, start + number + width - 1, 1)
                    gone = np.cumsum(change)[:-1] > 0
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    spans = int(gone[0]) + int(np.sum(gone[1:] & ~gone[:-1]))
                values = (len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept)
                for column, value in zip(out.values(), values):
                    column.append(value)
            if not with_text:
                del out["kept"]
            yield pa.RecordBatch.from_pydict({"doc": batch["doc"], **out})

    schema = f"doc {dict(rows.dtypes)['doc']}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return joined.mapInArrow(run, schema + ", kept binary" * with_text).withColumnRenamed("doc", id_column)
