"""Replay of daily leaderboard refreshes, computed for all days in one pass.

Each calendar day (UTC) from the first to the last attempt, the site would
compute the leaderboard of all attempts up to the end of that day and upsert
it into the stored table. Running that loop day by day rescans the growing
history every day. Because best scores only rise and users never leave the
leaderboard once they have practice scores, the whole history follows from a
few distributed passes:

1. per raw group and day, the day's best score; a running maximum over days
   (a window per group, at most one row per day) gives the shown best score
   and its change that day;
2. per user and day, the change of the practice total; a running sum per user
   gives the total after every day on which it changed;
3. each change moves one user between two totals, so per (total, day) the
   number of users arriving minus leaving, summed over days per total, gives
   the score histogram of every day; ranks per day come from the same
   distributed histogram rank as the leaderboard;
4. a user's stored row changes on a day when the score changed, or when the
   rank of an unchanged score moved; the latter is counted per (day, total)
   from the histograms, never per user and day.

Nothing holds more than one group's, one user's or one total's days in a task.

The pass writes the stored table and the log row of every day to a staging folder,
one partition per day. Then the days are committed one after the other: a day's
table is moved into place, then its log row. A stopped run goes on with the first
day that has no log row and computes nothing again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard import schemas
from scoreboard.functions.columns import shown_id
from scoreboard.operators.ranking import join_ranks, ranked_histogram
from scoreboard.session import materialize, temporary_results
from scoreboard.sources.tables import ParquetTable

_LONG = T.LongType()
# The stored table as it stood after each day, partitioned by day.
DAILY_TABLES = T.StructType(
    [
        T.StructField("userId", _LONG),
        T.StructField("score", _LONG),
        T.StructField("rank", _LONG),
        T.StructField("day", T.DateType()),
    ]
)
DAILY_LOG = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("rows", _LONG),
        T.StructField("new_users", _LONG),
        T.StructField("changed", _LONG),
        T.StructField("top_score", _LONG),
    ]
)


def user_totals_by_day(submissions: DataFrame) -> DataFrame:
    """userId, day, total, prev_total: a user's practice total after each day it changed.

    ``prev_total`` is NULL on the user's first day on the leaderboard.
    """
    practice = submissions.where(F.col("examId").isNull() | (F.col("examId") == F.lit(-1)))
    daily = practice.groupBy(*schemas.SCORE_KEYS, F.to_date("submittedAt").alias("day")).agg(
        F.max("resultScore").alias("_day_best")
    )
    per_group = Window.partitionBy(*schemas.SCORE_KEYS).orderBy("day")
    shown = F.coalesce(
        F.max("_day_best").over(per_group.rowsBetween(Window.unboundedPreceding, 0)), F.lit(-1)
    ).cast(_LONG)
    groups = daily.withColumn("_shown", shown).withColumn(
        "_delta", F.col("_shown") - F.coalesce(F.lag("_shown").over(per_group), F.lit(0).cast(_LONG))
    )
    deltas = groups.groupBy(shown_id("userId").alias("userId"), "day").agg(F.sum("_delta").alias("_delta"))
    per_user = Window.partitionBy("userId").orderBy("day")
    totals = deltas.withColumn("total", F.sum("_delta").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    return totals.select("userId", "day", "total", F.lag("total").over(per_user).alias("prev_total"))


def daily_histograms(totals: DataFrame, last_day) -> DataFrame:
    """day, score, users (> 0) for every day from a total's first use to ``last_day``."""
    moves = totals.where(F.col("prev_total").isNull() | (F.col("prev_total") != F.col("total")))
    arrivals = moves.select("day", F.col("total").alias("score"), F.lit(1).alias("_n"))
    departures = moves.where(F.col("prev_total").isNotNull()).select(
        "day", F.col("prev_total").alias("score"), F.lit(-1).alias("_n")
    )
    net = arrivals.unionByName(departures).groupBy("score", "day").agg(F.sum("_n").alias("_net"))
    per_score = Window.partitionBy("score").orderBy("day")
    spans = net.withColumn("users", F.sum("_net").over(per_score.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_until", F.coalesce(F.date_sub(F.lead("day").over(per_score), 1), F.lit(last_day))
    )
    return spans.where(F.col("users") > 0).select(
        F.explode(F.sequence("day", "_until")).alias("day"), "score", F.col("users").cast(_LONG).alias("users")
    )


def daily_tables(totals: DataFrame, ranked: DataFrame, ranked_rows: int, prior: DataFrame, first, last) -> DataFrame:
    """userId, score, rank, day: the stored table after every day's upsert.

    A user's row on day d is their leaderboard row of that day once they have
    practice scores, and their prior row (if any) before. This is users times
    days rows, written in one pass.
    """
    per_user = Window.partitionBy("userId").orderBy("day")
    spans = totals.select(
        "userId",
        "day",
        F.col("total").alias("score"),
        F.coalesce(F.date_sub(F.lead("day").over(per_user), 1), F.lit(last)).alias("_until"),
    )
    fresh = join_ranks(
        spans.select("userId", "score", F.explode(F.sequence("day", "_until")).alias("day")),
        ranked.select("day", "score", "users", "rank"),
        ["day", "score"],
        ranked_rows,
    )
    first_days = totals.groupBy("userId").agg(F.min("day").alias("_first"))
    waiting = (
        prior.join(first_days, "userId", "left")
        .where(F.col("_first").isNull() | (F.col("_first") > F.lit(first)))
        .select(
            "userId",
            "score",
            "rank",
            F.explode(F.sequence(F.lit(first), F.coalesce(F.date_sub("_first", 1), F.lit(last)))).alias("day"),
        )
    )
    return fresh.select("userId", "score", "rank", "day").unionByName(waiting)


def replay_log(spark: SparkSession, submissions: DataFrame, prior: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The per-day log, and the stored table as it stands after every day.

    ``submissions`` carries ``submittedAt``; ``prior`` is the stored table
    before the first day.
    """
    span = submissions.agg(
        F.min(F.to_date("submittedAt")).alias("first"), F.max(F.to_date("submittedAt")).alias("last")
    ).first()
    first, last = span["first"], span["last"]
    if first is None:
        return spark.createDataFrame([], DAILY_LOG), spark.createDataFrame([], DAILY_TABLES)

    totals = materialize(user_totals_by_day(submissions))
    ranked, hist_rows = ranked_histogram(daily_histograms(totals, last), "score", "users", ["day"])
    ranked = materialize(ranked)
    prior_rows = prior.select("userId", F.col("score").alias("_old_score"), F.col("rank").alias("_old_rank"))
    prior_count = prior.count()

    moves = totals.where(F.col("prev_total").isNotNull() & (F.col("prev_total") != F.col("total")))
    score_changed = moves.groupBy("day").agg(F.count(F.lit(1)).alias("_score_changed"))

    # Users who kept their total but whose total's rank moved.
    departures = moves.groupBy("day", F.col("prev_total").alias("score")).agg(F.count(F.lit(1)).alias("_left"))
    yesterday = ranked.select(
        F.date_add("day", 1).alias("day"), "score", F.col("users").alias("_users_before"), F.col("rank").alias("_rank_before")
    ).where(F.col("day") <= F.lit(last))
    shifted = (
        yesterday.join(ranked.select("day", "score", "rank"), ["day", "score"], "inner")
        .where(F.col("rank") != F.col("_rank_before"))
        .join(departures, ["day", "score"], "left")
        .groupBy("day")
        .agg(F.sum(F.col("_users_before") - F.coalesce(F.col("_left"), F.lit(0))).alias("_rank_moved"))
    )

    # Users on the leaderboard for the first time: new, or replacing a prior row.
    # Users join the ranked histogram on (day, total), where many can share a
    # hot pair: join_ranks broadcasts it, or its hot pairs, by measured size.
    arrivals = join_ranks(
        totals.where(F.col("prev_total").isNull()).withColumnRenamed("total", "score"),
        ranked.select("day", "score", "users", "rank"),
        ["day", "score"],
        hist_rows,
    ).withColumnRenamed("score", "total")
    arrived = (
        arrivals.join(prior_rows, "userId", "left")
        .groupBy("day")
        .agg(
            F.sum(F.when(F.col("_old_rank").isNull(), 1).otherwise(0)).alias("_new"),
            F.sum(
                F.when(
                    F.col("_old_rank").isNotNull()
                    & ((F.col("_old_score") != F.col("total")) | (F.col("_old_rank") != F.col("rank"))),
                    1,
                ).otherwise(0)
            ).alias("_prior_changed"),
        )
    )
    tops = ranked.groupBy("day").agg(F.max("score").alias("top_score"))

    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    joined = (
        days.join(score_changed, "day", "left")
        .join(shifted, "day", "left")
        .join(arrived, "day", "left")
        .join(tops, "day", "left")
    )
    new_users = F.coalesce(F.col("_new"), F.lit(0)).cast(_LONG)
    # One row per day of the replay's span: a bounded, ordered running sum.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    log = joined.select(
        "day",
        (F.lit(prior_count) + F.sum(new_users).over(so_far)).cast(_LONG).alias("rows"),
        new_users.alias("new_users"),
        (
            F.coalesce(F.col("_score_changed"), F.lit(0))
            + F.coalesce(F.col("_rank_moved"), F.lit(0))
            + F.coalesce(F.col("_prior_changed"), F.lit(0))
        )
        .cast(_LONG)
        .alias("changed"),
        F.col("top_score").cast(_LONG).alias("top_score"),
    )

    return log, daily_tables(totals, ranked, hist_rows, prior, first, last)


#: A prepared replay: where its days wait, the versions they are moved to, and whether all is done.
PREPARED = T.StructType(
    [
        T.StructField("staged", T.StringType()),
        T.StructField("daily_version", _LONG),
        T.StructField("log_version", _LONG),
        T.StructField("done", T.BooleanType()),
    ]
)


def daily_table(spark: SparkSession, root: str) -> ParquetTable:
    """A table for the stored leaderboard after every day, partitioned by day."""
    return ParquetTable(spark, root, DAILY_TABLES, partition_by=("day",))


def daily_log(spark: SparkSession, root: str) -> ParquetTable:
    """A table for the log, partitioned by day."""
    return ParquetTable(spark, root, DAILY_LOG, partition_by=("day",))


def _days(table: ParquetTable, folder: str) -> list[str]:
    """Names of a folder's day partitions, in order."""
    fs, path = table._fs_path(folder)
    return sorted(name for name in (status.getPath().getName() for status in fs.listStatus(path)) if name.startswith("day="))


def _commit(table: ParquetTable, staged: str, version: int, day: str) -> None:
    """Move a staged day into a table, unless an earlier run did; a day without rows has nothing to move."""
    fs, source = table._fs_path(f"{staged}/{day}")
    _, target = table._fs_path(f"{table.version_path(version)}/{day}")
    if fs.exists(source) and not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def _prepare(
    spark: SparkSession, submissions: DataFrame, table: ParquetTable, log_table: ParquetTable, daily: ParquetTable
) -> tuple:
    """Work out all days, write them to a staging folder and open an empty version of both daily tables."""
    staged = f"{daily.root}-staged-{uuid.uuid4().hex[:12]}"
    with temporary_results(spark):
        log, tables = replay_log(spark, submissions, table.read())
        tables.repartitionByRange("day", "userId").write.partitionBy("day").parquet(f"{staged}/tables")
        log.repartition(1).write.partitionBy("day").parquet(f"{staged}/log")
    versions = [target.write_version(spark.createDataFrame([], target.schema)) for target in (daily, log_table)]
    return (staged, *versions, False)


def replay_daily_refreshes(
    spark: SparkSession, submissions: DataFrame, table: ParquetTable, log_table: ParquetTable, daily: ParquetTable
) -> DataFrame:
    """Replay the daily leaderboard refreshes over ``table`` and return the per-day log.

    One row per day: rows (table size after that day's upsert), new_users (not
    in the table before), changed (present before, with another score or
    rank), top_score (highest total that day). Each day's table appears in
    ``daily`` (see :func:`daily_table`), then its row in ``log_table`` (see
    :func:`daily_log`), before the next day's. ``table`` gets the last day's rows.

    A rerun after an interruption goes on after the last logged day; one after
    the end returns the log.
    """
    table.create_if_absent()
    progress = ParquetTable(spark, f"{log_table.root}-progress", PREPARED)
    if not progress.exists():
        progress.replace(spark.createDataFrame([_prepare(spark, submissions, table, log_table, daily)], PREPARED))
    state = progress.read().first()
    if not state.done:
        for day in _days(log_table, f"{state.staged}/log"):
            _commit(daily, f"{state.staged}/tables", state.daily_version, day)
            _commit(log_table, f"{state.staged}/log", state.log_version, day)
        days = _days(log_table, log_table.version_path(state.log_version))
        if days:
            last = daily.read(state.daily_version).where(F.col("day") == F.lit(days[-1].removeprefix("day=")).cast("date"))
            table.write_version(last.drop("day"))
        progress.replace(spark.createDataFrame([(*state[:3], True)], PREPARED))
    return log_table.read(state.log_version).select(*DAILY_LOG.fieldNames()).orderBy("day")
