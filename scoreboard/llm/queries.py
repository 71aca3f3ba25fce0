"""Each operator on its whole table in a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from scoreboard.llm import (
    archives,
    bpe,
    exact_dedup,
    mixing,
    near_duplicates,
    quality,
    repeated_bytes,
    repeated_passages,
    target_sampling,
    token_counts,
    token_files,
    toxicity,
)
from scoreboard.session import checkpoint_root

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _new_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_root(spark)}/scoreboard-tmp/{kind}-{uuid.uuid4().hex}"


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_dedup.find_copies(documents(spark, folder).select("doc_id", "text"))


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(documents(spark, folder), vocabulary(BYTE_VOCABULARY))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measured properties of every document and whether the quality rules keep it."""
    return quality.measure(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix(documents(spark, folder))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    return bpe.encode_documents(documents(spark, folder), vocabulary(WORD_VOCABULARY))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-copies of every document."""
    found = near_duplicates.group_near_copies(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", "fingerprint", "component_id")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum, read back from written token files."""
    to = _new_folder(spark, "tokens")
    encoded = token_files.encode_in_order(documents(spark, folder), vocabulary(WORD_VOCABULARY), END_OF_DOCUMENT)
    token_files.write_tokens(encoded, to)
    return token_files.summarise(token_files.read_tokens(spark, to))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record, read back from written archives."""
    to = _new_folder(spark, "archives")
    written = archives.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), to)
    return archives.read_archives(written, to)


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again."""
    return repeated_bytes.remove_repeats(documents(spark, folder))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that an earlier one holds."""
    return repeated_passages.remove_repeats(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that aren't held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~toxicity.held_out())
    scored = toxicity.score(docs, toxicity.learn(docs, labels))
    return scored.withColumn("held_out", toxicity.held_out()).select("doc_id", "held_out", "score", "predicted")


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank if drawn."""
    return target_sampling.draw(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
