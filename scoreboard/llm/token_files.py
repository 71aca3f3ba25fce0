"""Write token ids to Parquet files made for selective reads, and read them back.

One row holds one document: identifier, number of ids and the ids as a list
column. Rows stand in ascending order of the identifier, file after file. Ids
are dictionary-encoded (a vocabulary fits the dictionary page), identifiers and
lengths delta-encoded; row groups and pages are small and indexed, so a reader
that wants some documents, or only lengths, reads little else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreboard.llm import words
from scoreboard.llm.bpe import encoder, read_vocabulary
from scoreboard.llm.ordering import running_total
from scoreboard.session import materialize

#: Settings of Spark's Parquet writer; sizes in bytes.
FILE_FORMAT = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "5000",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.writer.version": "PARQUET_2_0",
    "compression": "zstd",
}


def encode_in_order(
    documents: DataFrame, vocabulary: str, end_id: int | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of each document, in ascending order of ``doc_id`` over the partitions.

    ``end_id`` is appended to each document. Null texts count as empty; a null
    identifier comes last and stays null; rows may repeat.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    tail = [] if end_id is None else [end_id]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shipped.value)
        for batch in words.chunks(batches):
            counts, ids = own.encode(batch["text"])
            if tail:
                ids = np.insert(ids, np.cumsum(counts), tail[0])
                counts = counts + 1
            offsets = pa.array(words.starts(counts).astype(np.int32))
            lists = pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n_tokens": pa.array(counts), "ids": lists})

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    order = F.col("doc_id").asc_nulls_last()
    ordered = rows.repartitionByRange(order).sortWithinPartitions(order)
    return ordered.mapInArrow(run, "doc_id long, n_tokens long, ids array<int>")


def write_tokens(encoded: DataFrame, folder: str) -> None:
    """Write what :func:`encode_in_order` returns to a new folder."""
    encoded.write.options(**FILE_FORMAT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The written table; filters on ``doc_id`` and a choice of columns reach the files."""
    return spark.read.schema("doc_id long, n_tokens long, ids array<int>").parquet(folder)


def summarise(tokens: DataFrame) -> DataFrame:
    """Per document of a token table: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    Rows with the same identifier follow each other in any order; null
    identifiers come last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            raw = memoryview(np.ascontiguousarray(lists.flatten(), dtype="<u4").tobytes())
            ends = (words.starts(np.asarray(lists.value_lengths())) * 4).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch["doc_id"], "n_tokens": batch["n_tokens"], "ids_crc32": pa.array(sums, pa.int64())}
            )

    checked = materialize(tokens.mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long"))
    return running_total(checked, "n_tokens", "doc_id").select("doc_id", "start", "n_tokens", "ids_crc32")
