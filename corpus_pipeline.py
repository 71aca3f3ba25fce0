"""Turn a folder's documents into token ids for training.

Quality rules, exact dedup, near-copies, mixing of sources and BPE encoding
follow one another. Each stage works on everything the one before it kept; its
result is written to the shared checkpoint folder before the next stage reads it.

Documents have ``doc_id``, ``text`` and ``source``; other columns are carried along
until the encoding. Null, empty and very short texts fail the quality rules, so later
stages see none. Identifiers may be null or repeat, and rows may repeat: of equal rows
one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm import bpe, exact_dedup, mixing, near_duplicates, quality, queries
from scoreboard.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule; null and empty texts don't."""
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest identifier, or any one of those that tie."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints over three words that differ in at most two bits.

    The smallest identifier stays. Longer edits change more bits, so their copies stay too.
    """
    return near_duplicates.drop_near_copies(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the mix takes them; repeated ones come once for each time.

    A null source is one of its own. A column ``n_chars`` follows the text's new length.
    """
    mixed = mixing.mix_documents(docs)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, in the order of its text."""
    encoded = bpe.encode_documents(docs, queries.vocabulary(queries.WORD_VOCABULARY), with_ids=True)
    return encoded.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
