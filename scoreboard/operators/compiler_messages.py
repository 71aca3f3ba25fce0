"""Compiler messages as templates, so that other names and line numbers don't make another message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.session import materialize

#: Different users in whose logs a word must stand to be part of messages and not a name.
USERS = 10
LETTERS = r"\p{L}\p{M}\p{N}_"
WORD = f"[{LETTERS}]+"
QUOTES = "['\"`‘’“”]"
#: A word directly between two quotation marks, or of digits only.
NAMED = f"(?<={QUOTES})[{LETTERS}]++(?={QUOTES})|(?<![{LETTERS}])[0-9]++(?![{LETTERS}])"


def message_templates(lines: DataFrame, common: DataFrame) -> DataFrame:
    """key, template for each different ``line``; ``common`` has the words that stay."""
    pieces = F.posexplode(F.regexp_extract_all(F.regexp_replace("line", NAMED, "*"), F.lit(f"({WORD}|[^{LETTERS}]+)")))
    cut = lines.select("key", "line").distinct().select("key", pieces.alias("place", "piece"))
    known = cut.join(common.select(F.col("word").alias("piece"), F.lit(True).alias("common")), "piece", "left")
    shown = F.when(F.col("common") | ~F.col("piece").rlike(f"^{WORD}"), F.col("piece")).otherwise("*")
    order = F.array_sort(F.collect_list(F.struct("place", shown.alias("shown"))))
    joined = known.groupBy("key").agg(F.array_join(F.transform(order, lambda p: p["shown"]), "").alias("template"))
    return joined.select("key", F.trim(F.regexp_replace("template", r"\p{IsWhite_Space}+", " ")).alias("template"))


def compiler_message_templates(logs: DataFrame, users: int = USERS) -> DataFrame:
    """problemId, template, attempts, users: how many attempts and known users met each message.

    ``logs`` has ``submitId, userId, problemId, judgeLog``; each line is a
    message. A word becomes ``*`` if it has only digits, stands between quotation
    marks, or occurs in the logs of fewer than ``users`` different users.
    """
    each = F.explode(F.array_distinct(F.split("judgeLog", "\n"))).alias("line")
    lines = logs.where(F.col("judgeLog").isNotNull()).select("submitId", "userId", "problemId", each)
    lines = materialize(lines.withColumn("key", F.sha2("line", 256)).distinct())
    words = F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(f"({WORD})")))).alias("word")
    seen = lines.where(F.col("userId").isNotNull()).select("userId", "line").distinct().select("userId", words).distinct()
    common = seen.groupBy("word").agg(F.count("*").alias("users")).where(F.col("users") >= users)
    found = lines.drop("line").join(message_templates(lines, common), "key").where(F.col("template") != "")
    return found.groupBy("problemId", "template").agg(
        F.count_distinct("submitId").alias("attempts"), F.count_distinct("userId").alias("users")
    )
