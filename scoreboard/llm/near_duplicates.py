"""Group near-copies of documents by SimHash fingerprints.

Fingerprints that differ in few bits agree fully in at least one of several
bands of bits, so each band sends them to the same task. Where very many agree
in a band, the other bits are cut into bands in turn. In a task they are sorted
by Gray rank, which puts fingerprints that share many bits side by side, and a
tree is built over them whose nodes hold the bits that all their members share.
A search from the root adds up the bits in which a fingerprint differs from a
node and drops the whole node once they are too many. Links found this way are
joined into components by Spark.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.llm import words
from scoreboard.session import materialize

SHINGLE = 3
MAX_BITS = 2
SEED = 42
#: Children of a tree node.
FANOUT = 8
#: Pairs of fingerprint and node looked at together.
FRONTIER = 1 << 20
#: Fingerprints that may be searched together because they agree in the same bits.
CROWDED = 1 << 17
#: Shingles whose bits fit the 16-bit counters.
COUNTED = 0xFFFF


def fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """SimHash of each text: a bit is set if over half of its shingles' hashes have it set."""
    counts, values = words.split(pc.ascii_lower(pc.fill_null(texts, "")))
    size = np.asarray(pc.binary_length(values)).astype(np.int64)
    raw = b" ".join(words.as_bytes(values))
    begin = words.starts(size + 1)[:-1]
    first = words.starts(counts)
    number = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    head = words.spans(first[:-1], number)
    tail = np.minimum(head + shingle, np.repeat(first[1:], number)) - 1
    digest = xxhash.xxh64_intdigest
    ends = zip(begin[head].tolist(), (begin[tail] + size[tail]).tolist()) if len(head) else ()
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in ends), np.uint64, len(head))

    out = np.zeros(len(counts), np.uint64)
    if not len(hashes):
        return out
    parts = -(-number // COUNTED)
    owner = np.repeat(np.arange(len(counts)), parts)
    inside = np.arange(len(owner)) - np.repeat(words.starts(parts)[:-1], parts)
    cut = words.starts(number)[owner] + inside * COUNTED
    lane = np.uint64(0x0001000100010001)
    full = np.flatnonzero(parts)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lane, cut)
        for place in range(0, 64, 16):
            each = (sums >> np.uint64(place)) & np.uint64(COUNTED)
            ones = np.add.reduceat(each.astype(np.int64), words.starts(parts)[full])
            out[full] |= (2 * ones > number[full]).astype(np.uint64) << np.uint64(shift + place)
    return out


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the Gray code."""
    rank = values.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class GrayIndex:
    """A tree over fingerprints in Gray order; ``group`` numbers the sets that are searched apart.

    ``find_links`` returns links that connect, directly or over others, all
    fingerprints of a group within ``max_bits`` of each other: at most one
    link for each fingerprint, not every pair.
    """

    def __init__(self, values: np.ndarray, group: np.ndarray):
        order = np.lexsort((gray_rank(values), group))
        self.values, self.group = values[order], group[order]
        self.component = np.arange(len(values))
        # starts[0] are the fingerprints; each level above joins up to FANOUT nodes of a group.
        self.starts = [np.arange(len(values))]
        own = self.group
        while len(own) and (own[1:] == own[:-1]).any():
            first = np.concatenate([[True], own[1:] != own[:-1]])
            place = np.arange(len(own))
            place -= np.maximum.accumulate(np.where(first, place, 0))
            head = np.flatnonzero(place % FANOUT == 0)
            self.starts.append(head)
            own = own[head]
        self.shared, self.bits = [np.full(len(values), ~np.uint64(0))], [self.values]
        for head in self.starts[1:]:
            every = np.bitwise_and.reduceat(self.bits[-1] & self.shared[-1], head)
            none = np.bitwise_and.reduceat(~self.bits[-1] & self.shared[-1], head)
            self.bits.append(every)
            self.shared.append(every | none)

    def uniform(self) -> list[np.ndarray]:
        """For each node the component of all its members, or -1."""
        out = [self.component]
        for head in self.starts[1:]:
            low = np.minimum.reduceat(out[-1], head)
            out.append(np.where(low == np.maximum.reduceat(out[-1], head), low, -1))
        return out

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        own = self.component
        while True:
            a, b = own[left], own[right]
            if (a == b).all():
                return
            np.minimum.at(own, np.maximum(a, b), np.minimum(a, b))
            while (own[own] != own).any():
                own[:] = own[own]

    def find_links(self, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        top = len(self.starts) - 1
        if top:
            roots = np.searchsorted(self.group[self._first(top)], self.group)
            for begin in range(0, len(self.values), FRONTIER // 64):
                query = np.arange(begin, min(begin + FRONTIER // 64, len(self.values)))
                self._search(query, roots[query], top, max_bits)
        linked = np.flatnonzero(self.component != np.arange(len(self.values)))
        return self.values[linked], self.values[self.component[linked]]

    def _first(self, level: int) -> np.ndarray:
        """The first fingerprint below each node of a level."""
        first = self.starts[level]
        for below in reversed(self.starts[1:level]):
            first = below[first]
        return first

    def _search(self, query: np.ndarray, node: np.ndarray, level: int, max_bits: int) -> None:
        waiting = [(query, node, level)]
        while waiting:
            query, node, level = waiting.pop()
            if len(query) > FRONTIER:
                half = len(query) // 2
                waiting += [(query[half:], node[half:], level), (query[:half], node[:half], level)]
                continue
            differ = np.bitwise_count((self.values[query] ^ self.bits[level][node]) & self.shared[level][node])
            near = (differ <= max_bits) & (self.uniform()[level][node] != self.component[query])
            query, node = query[near], node[near]
            if not len(query):
                continue
            if not level:
                self.join(query, node)
                continue
            head = self.starts[level]
            size = np.diff(np.concatenate([head, [len(self.starts[level - 1])]]))
            waiting.append((np.repeat(query, size[node]), words.spans(head[node], size[node]), level - 1))


def narrowed(mask: int, parts: int) -> list[int]:
    """``mask`` with one of ``parts`` equal shares of the bits it lacks added to it, for each share."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    edges = [i * len(free) // parts for i in range(parts + 1)]
    return [mask | sum(1 << bit for bit in free[a:b]) for a, b in zip(edges, edges[1:])]


def meeting_places(values: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """``mask``, ``key``, ``fingerprint``: groups of fingerprints that agree in the bits of ``mask``.

    Fingerprints that differ in at most ``max_bits`` bits share a group. A
    group of more than ``crowded`` fingerprints is cut again by the bits in
    which its members may still differ, until none is left that large; a group
    that agrees in all but a few bits can't be.
    """

    def signed(mask: int) -> int:
        return mask - (1 << 64) if mask >> 63 else mask

    masks, rows, settled = [0], values.select(F.lit(0).cast("long").alias("mask"), "fingerprint"), []
    while True:
        finer = [F.array(*[F.lit(signed(m)).cast("long") for m in narrowed(mask, max_bits + 1)]) for mask in masks]
        known = F.create_map(*[part for mask, own in zip(masks, finer) for part in (F.lit(signed(mask)).cast("long"), own)])
        rows = rows.select(F.explode(F.element_at(known, F.col("mask"))).alias("mask"), "fingerprint")
        rows = rows.select("mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"), "fingerprint")
        sizes = rows.groupBy("mask", "key").count().where(F.col("count") > crowded)
        large = materialize(sizes.select("mask", "key"))
        masks = [row["mask"] % (1 << 64) for row in large.select("mask").distinct().collect()]
        if not masks or min(mask.bit_count() for mask in masks) + max_bits >= 64:
            return functools.reduce(DataFrame.unionAll, [*settled, rows])
        settled.append(rows.join(large, ["mask", "key"], "left_anti"))
        rows = rows.join(large, ["mask", "key"], "left_semi").select("mask", "fingerprint")


def find_links(values: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints in column ``fingerprint``.

    Two fingerprints are connected, if not directly then over others, when they
    differ in at most ``max_bits`` bits. ``crowded`` bounds what is searched
    together; it never changes what is connected.
    """

    def search(group: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        alone = np.concatenate([[True], group[1:] != group[:-1]]) & np.concatenate([group[1:] != group[:-1], [True]])
        a, b = GrayIndex(value[~alone].view(np.uint64), group[~alone]).find_links(max_bits)
        return pa.RecordBatch.from_pydict({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by mask and key; the last key of a batch may go on in the next.
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            new = [np.asarray(batch[name]).astype(np.int64) for name in ("mask", "key", "fingerprint")]
            held = [np.concatenate(pair) for pair in zip(held, new)]
            mask, key, value = held
            changes = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            if len(value) < FRONTIER // 4 or not len(changes):
                continue
            cut = changes[-1]
            yield search(np.searchsorted(changes, np.arange(cut), side="right"), value[:cut])
            held = [part[cut:] for part in held]
        mask, key, value = held
        if len(value):
            changes = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            yield search(np.searchsorted(changes, np.arange(len(value)), side="right"), value)

    return meeting_places(values, max_bits, crowded).repartition("mask", "key").sortWithinPartitions("mask", "key").mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for each linked node but the roots.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Minima are
    combined before they are shuffled, so a node with very many links does not
    gather them in one task.
    """

    def towards_smallest(pairs: DataFrame) -> DataFrame:
        """Each pair (node, other) with the smallest of the node and its others."""
        least = pairs.groupBy("node").agg(F.min("other").alias("least"))
        return pairs.join(least, "node").withColumn("least", F.least("node", "least"))

    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = materialize(
            towards_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        )
        small = towards_smallest(large)
        edges = materialize(
            small.select(F.col("other").alias("node"), "least")
            .union(small.select("node", "least"))
            .where("node <> least")
            .select("node", F.col("least").alias("other"))
            .distinct()
        )
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("root"))
        state = now


def group_near_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = SHINGLE,
    max_bits: int = MAX_BITS,
    carry: bool = False,
) -> DataFrame:
    """One row per document: identifier, ``fingerprint`` (16 hex digits), ``component_id`` and ``kept``.

    Texts are compared in lower case (A-Z) by their word shingles. Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest identifier that can be reached over links,
    and ``kept`` is true for one row of each component, one with that
    identifier. With ``carry`` a struct ``document`` with all input columns
    follows. Texts without words, null ones too, have the fingerprint zero and
    are linked like any other. Null identifiers count as the largest.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = words.chunks([pa.RecordBatch.from_arrays([texts], ["text"])])
        found = [fingerprints(part["text"], shingle) for part in parts]
        return pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))

    columns = [
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        fingerprint(F.col(text_column)).alias("fingerprint"),
    ]
    if carry:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    marked = materialize(documents.select(*columns))
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    known = materialize(marked.groupBy("fingerprint").agg(first.alias("first")))
    roots = components(find_links(known.select("fingerprint"), max_bits))
    rooted = known.join(roots, known["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    found = rooted.join(least, "root").select("fingerprint", F.col("least.id").alias("component_id"), F.col("least.row").alias("kept_row"))
    return marked.join(found, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        (F.col("row") == F.col("kept_row")).alias("kept"),
        *(["document"] if carry else []),
    )


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings) -> DataFrame:
    """The documents, all columns, with one row left of each group of near-copies."""
    return group_near_copies(documents, id_column, text_column, carry=True, **settings).where("kept").select("document.*")
