"""Mix sources to target weights.

The words of each source are packed into blocks of equal length. Every output
shard draws how many blocks it takes from each source, and the draws of a source
walk through a pseudorandom permutation of its blocks, so no block comes twice
before all have come once. Blocks are then joined to the draws by their index.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm.ordering import running_total
from scoreboard.session import materialize

WEIGHTS = (5, 2, 1)
#: Words the mix takes, for each word there is.
SHARE = 1.5
#: Times a word can be taken.
PASSES = 2
#: Words in a block, at most.
BLOCK = 256
#: Blocks in an output shard.
SHARD = 4096
#: Ranges of shards whose blocks are shared out first, at most; tasks draw the shards of a range.
RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def share_out(sizes: list[int], weights: list[float], total: float, most: float = PASSES) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, and its excess goes to the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    rest = total
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else rest * weights[i] / weight
        if not full:
            break
        open_ -= full
        rest = max(0.0, total - sum(most * sizes[i] for i in range(len(sizes)) if i not in open_))
    return targets


@dataclass(frozen=True)
class Source:
    """A source's blocks and how many draws it gets; the last draw may be cut to ``cut`` words."""

    name: str | None
    number: int
    size: int
    target: float
    blocks: int
    draws: int
    cut: int


def plan_source(name: str | None, number: int, size: int, target: float, block: int) -> Source:
    blocks = -(-size // block)
    if not blocks:
        return Source(name, number, size, target, 0, 0, 0)
    whole, rest = divmod(round(target), size)
    some, cut = divmod(rest * blocks, size)
    return Source(name, number, size, target, blocks, whole * blocks + some + (cut > 0), cut // blocks if cut else -1)


def draw_shards(draws: list[int], shard: int, seed: int | list[int]) -> list[tuple[int, int, int, int]]:
    """(shard, source, first draw, draws): multinomial counts from what each source has left."""
    left, given, out = np.array(draws, np.int64), np.zeros(len(draws), np.int64), []
    random = np.random.default_rng(seed)
    number = 0
    while left.any():
        wanted, counts = min(shard, int(left.sum())), np.zeros(len(draws), np.int64)
        while wanted:
            open_ = left - counts
            drawn = np.minimum(random.multinomial(wanted, open_ / open_.sum()), open_)
            counts, wanted = counts + drawn, wanted - int(drawn.sum())
        out += [(number, i, int(given[i]), int(counts[i])) for i in np.flatnonzero(counts).tolist()]
        left, given, number = left - counts, given + counts, number + 1
    return out


def shard_draws(spark: SparkSession, draws: list[int], shard: int, seed: int, ranges: int = RANGES) -> DataFrame:
    """``shard``, ``number``, ``first``, ``count``: every shard's draws from each source, by number."""
    each = max(1, -(-sum(draws) // (shard * ranges)))

    def within(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        own = draw_shards(rows["count"].tolist(), shard, [seed, int(rows["shard"][0])])
        out = pd.DataFrame(own, columns=["shard", "number", "first", "count"])
        source = out["number"].to_numpy()
        out["first"] += rows["first"].to_numpy()[source]
        out["number"], out["shard"] = rows["number"].to_numpy()[source], out["shard"] + rows["shard"][0] * each
        return out

    fields = "shard long, number int, first long, count long"
    return spark.createDataFrame(draw_shards(draws, shard * each, seed), fields).groupBy("shard").applyInPandas(within, fields)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``, sends each index.

    A Feistel network permutes the next larger range of even bit length;
    indices that leave ``0 .. size - 1`` go through it again.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for step in range(4):
            mixed = (right + k * np.uint64(8) + np.uint64(step) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def take_words(rows: DataFrame, weights=WEIGHTS, share=SHARE, block=BLOCK, shard=SHARD, seed=11) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of ``rows`` (``row``, ``source``, ``size``, ``order``, ``content``).

    Returns the rows with ``source_size``, ``target`` and ``start`` (their place
    in the source), and the taken spans: ``row``, ``pass``, ``from`` and ``to``,
    in words of the row. Only one line for each source reaches the driver:
    sources are what the mix gives weights to.
    """
    spark = rows.sparkSession
    known = rows.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in known]
    each = [float(weights[i % len(weights)]) for i in range(len(known))]
    targets = share_out(sizes, each, share * sum(sizes))
    plan = [plan_source(r["source"], i, r["size"], targets[i], block) for i, r in enumerate(known)]

    fields = "source string, number int, source_size long, target double, blocks long, draws long, cut long"
    sources = spark.createDataFrame([tuple(vars(s).values()) for s in plan], fields)
    named = rows.join(F.broadcast(sources.withColumnRenamed("source", "_name")), F.col("source").eqNullSafe(F.col("_name")))
    placed = materialize(running_total(named.drop("_name"), "size", "order", "number", ties="content"))

    # The first `longer` blocks of a source hold one word more than the others.
    short = F.expr("source_size div blocks")
    longer = F.expr("source_size % blocks")
    block_of = lambda word: F.when(
        word < longer * (short + 1), F.floor(word / (short + 1))
    ).otherwise(longer + F.floor((word - longer * (short + 1)) / short))
    begin = F.col("block") * short + F.least("block", longer)
    pieces = (
        placed.where("size > 0")
        .withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("start") + F.col("size") - 1))))
        .select("number", "block", "row", "start", "size", begin.alias("begin"), (short + (F.col("block") < longer).cast("int")).alias("length"))
    )

    drawn = shard_draws(spark, [s.draws for s in plan], shard, seed)

    @F.pandas_udf("long")
    def through(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    slots = (
        drawn.join(F.broadcast(sources), "number")
        .withColumn("draw", F.explode(F.expr("sequence(first, first + count - 1)")))
        .withColumn("pass", F.expr("cast(draw div blocks as int)"))
        .withColumn("block", through(F.expr("draw % blocks"), "blocks", F.expr(f"number * 1000003L + pass + {seed} * 7919L")))
        .select("shard", "number", "block", "pass", F.when(F.expr("draw = draws - 1 and cut >= 0"), F.col("cut")).alias("cut"))
    )
    spans = (
        slots.join(pieces, ["number", "block"])
        .withColumn("from", F.greatest(F.col("begin") - F.col("start"), F.lit(0)))
        .withColumn("to", F.least(F.col("begin") + F.coalesce("cut", "length") - F.col("start"), F.col("size")))
        .where(F.col("to") > F.col("from"))
        .select("row", "shard", "pass", "from", "to")
    )
    return placed, spans


def mix(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: identifier, ``size``, ``source_size``, ``target`` (of its source) and ``taken``, in words.

    Null and empty texts have size 0 and are never taken; a null source is a
    source of its own, weighted last. Identifiers may be null or repeat; rows
    that share one follow each other by a hash of their text. The same table gives
    the same mix again, whatever its partitions.
    """
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    rows = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(source_column).alias("source"),
            size.alias("size"),
            F.col(id_column).alias("order"),
            F.xxhash64(text_column).alias("content"),
        )
    )
    placed, spans = take_words(rows)
    taken = spans.groupBy("row").agg(F.sum(F.col("to") - F.col("from")).alias("taken"))
    return placed.join(taken, "row", "left").select(
        F.col("order").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The parts of a text from word ``from`` up to word ``to``; spans that touch stay one part."""
    raw = text.encode()
    places = [m.span() for m in re.finditer(WORD.encode(), raw)]
    merged: list[list[int]] = []
    for begin, end in sorted(spans):
        if merged and merged[-1][1] >= begin:
            merged[-1][1] = end
        else:
            merged.append([begin, end])
    if merged == [[0, len(places)]]:
        return text
    return b"\n".join(raw[places[begin][0] : places[end - 1][1]] for begin, end in merged).decode()


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The mixed corpus, with the columns of ``documents``.

    A document comes once for each pass that takes words of it, at most twice,
    with the words taken as its text. Documents of which nothing is taken are
    left out; so are those without words.
    """
    columns = documents.columns
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD)).cast("long")
    whole = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(source_column).alias("source"),
            size.alias("size"),
            F.col(id_column).alias("order"),
            F.xxhash64(text_column).alias("content"),
            F.struct(*[F.col(f"`{c}`") for c in columns]).alias("document"),
        )
    )
    _, spans = take_words(whole.select("row", "source", "size", "order", "content"))
    taken = spans.groupBy("row", "pass").agg(F.collect_list(F.struct("from", "to")).alias("spans"))

    @F.udf("string")
    def cut(text, spans):
        return cut_words(text, [tuple(span) for span in spans])

    complete = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"]) == F.col("size")
    part = F.when(~complete, F.col("spans"))
    joined = whole.join(taken.withColumnRenamed("row", "_row"), F.col("row") == F.col("_row")).withColumn("part", part)
    text = F.col("document").getField(text_column)
    # Most documents are taken whole and need no cutting.
    kept = joined.where("part is null").select("document.*")
    trimmed = joined.where("part is not null").select(
        *[(cut(text, "part") if c == text_column else F.col("document").getField(c)).alias(c) for c in columns]
    )
    return kept.unionByName(trimmed)
