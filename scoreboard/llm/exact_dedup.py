"""Find documents whose whole text is the same, by sorting the texts.

Spark samples splitters and range-partitions the normalised texts, each task
sorts its range (spilling to disk when it must), and so equal texts stand next
to each other. A window over the sorted rows compares neighbours in full and
finds the smallest identifier of each run of equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text that holds at least this share of all rows is sorted in several parts.
COMMON_SHARE = 1 / 1000
PARTS = 64


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: bool = False,
    common_share: float = COMMON_SHARE,
) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Returns the identifier, ``keep_id`` (the smallest identifier of the
    group), ``group_size``, ``kept`` (true for exactly one row of a group) and
    ``text_sha256`` of the normalised text. With ``carry`` a struct
    ``document`` with all input columns, whatever their names, follows.

    Null and empty texts are equal to each other. A null identifier counts as
    the largest; of rows that share text and identifier one stays. An empty
    table gives an empty result.

    A text that very many documents share does not meet in one task: its group
    is counted before the sort (at most ``1 / common_share`` such texts exist)
    and its rows are sorted in parts.
    """
    columns = [F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content")]
    if carry:
        columns.append(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    rows = documents.select(*columns)
    digest = F.xxhash64("content")

    limit = max(PARTS, int(documents.count() * common_share))
    counts = rows.groupBy(digest.alias("digest")).count()
    common = [r["digest"] for r in counts.where(F.col("count") > limit).select("digest").collect()]

    part = F.lit(0)
    if common:
        part = F.when(digest.isin(common), F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int")).otherwise(part)
    # Splitters are sampled keys: the start of the text and a checksum, so that they stay small for long texts.
    keys = {"opening": F.substring("content", 1, 32), "digest": digest, "part": part}
    ranged = rows.withColumns(keys).repartitionByRange(*keys)
    neighbours = Window.partitionBy(*keys, "content").orderBy(F.col("id").asc_nulls_last())
    whole = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = ranged.select(
        "id",
        F.first("id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
        (F.row_number().over(neighbours) == 1).alias("first"),
        F.sha2(F.encode("content", "UTF-8"), 256).alias("text_sha256"),
        *(["document"] if carry else []),
    )
    if common:
        totals = (
            rows.where(digest.isin(common))
            .groupBy("content")
            .agg(F.min("id").alias("all_keep_id"), F.count(F.lit(1)).alias("all_size"))
            .select(F.sha2(F.encode("content", "UTF-8"), 256).alias("text_sha256"), "all_keep_id", "all_size")
        )
        found = (
            found.join(F.broadcast(totals), "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep_id")))
            .withColumn("group_size", F.coalesce("all_size", "group_size"))
        )
    return found.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("first") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
        *(["document"] if carry else []),
    )


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns, with one row left of each group of equal texts."""
    return find_copies(documents, id_column, text_column, carry=True).where("kept").select("document.*")
