"""Jobs that rebuild or refresh the result tables.

``seed_best_scores``      rebuilds ``userproblemscore`` from all attempts
``refresh_solve_stats``   upserts ``problemsolvingresult`` by listing id
``refresh_leaderboard``   upserts ``rankingtable`` by user
``refresh_all``           one full refresh, optionally without the rebuild
``refresh_exact_snapshot`` replaces ``problemsolvingresult`` outright

A keyed refresh replaces only the keys in its result: listings since
deactivated and users without practice scores keep their old rows. Callers who
want an exact snapshot use the replacing variants.

Every job takes DataFrames or locations from its caller; result tables are
:class:`~scoreboard.sources.tables.ParquetTable` or
:class:`~scoreboard.sources.jdbc.JdbcTable` objects, which offer the same
``create_if_absent`` / ``read`` / ``replace`` / ``upsert`` methods.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scoreboard import schemas
from scoreboard.operators import best, diagnostics, ranking, row_ids, solving
from scoreboard.session import temporary_results
from scoreboard.sources.jdbc import KEY_SLICES, JdbcTarget
from scoreboard.sources.readers import SourceTables
from scoreboard.sources.sinks import ResultTable
from scoreboard.sources.tables import ParquetTable

SOLVE_STATS_KEYS = ("courseProblemId",)
RANKING_KEYS = ("userId",)


@dataclass
class SummaryTables:
    """The three result tables of one site."""

    userproblemscore: ParquetTable
    problemsolvingresult: ParquetTable
    rankingtable: ParquetTable

    @classmethod
    def under(cls, spark: SparkSession, root: str, keep_written: int | None = None) -> "SummaryTables":
        """Tables named after their contents inside ``root``.

        ``keep_written`` bounds how many versions written in this run each
        table keeps (see :class:`ParquetTable`); long-running refreshes use 2.
        """
        return cls(
            ParquetTable(spark, f"{root}/userproblemscore", schemas.USER_PROBLEM_SCORE, keep_written),
            ParquetTable(spark, f"{root}/problemsolvingresult", schemas.PROBLEM_SOLVING_RESULT, keep_written),
            ParquetTable(spark, f"{root}/rankingtable", schemas.RANKING_TABLE, keep_written),
        )

    def items(self) -> list[tuple[str, ParquetTable]]:
        return [
            ("userproblemscore", self.userproblemscore),
            ("problemsolvingresult", self.problemsolvingresult),
            ("rankingtable", self.rankingtable),
        ]


def _row_counts(spark: SparkSession, tables: list[tuple[str, ParquetTable]]) -> DataFrame:
    rows = [(name, table.count()) for name, table in tables]
    return spark.createDataFrame(rows, "target STRING, rows BIGINT")


def ensure_tables(spark: SparkSession, targets: SummaryTables) -> DataFrame:
    """Create absent result tables empty with their schemas; never touch existing ones.

    Returns target, rows: each table's row count afterwards.
    """
    for _, table in targets.items():
        table.create_if_absent()
    return _row_counts(spark, targets.items())


def numbered_best_scores(submissions: DataFrame) -> DataFrame:
    """Best scores with the surrogate key Id, in the ``userproblemscore`` layout."""
    return row_ids.with_row_id(best.best_scores(submissions), best.ID_ORDER, "Id")


def seed_best_scores(spark: SparkSession, submissions: DataFrame, target: ResultTable) -> DataFrame:
    """Rebuild ``userproblemscore`` from all attempts, replacing its whole content.

    The new content becomes current only once written, so a failed run
    leaves the previous content in place. Returns the table read back.
    """
    with temporary_results(spark):
        target.replace(numbered_best_scores(submissions))
    return target.read()


def refresh_solve_stats(
    scores: DataFrame, problems: DataFrame, course_problems: DataFrame, target: ResultTable
) -> DataFrame:
    """Upsert fresh per-listing counts by courseProblemId; returns the table afterwards.

    Listings and full marks are read afresh on every call. Running it twice
    gives the same table as running it once.
    """
    with temporary_results(scores.sparkSession):
        target.upsert(solving.solve_stats(scores, problems, course_problems), SOLVE_STATS_KEYS)
    return target.read()


def refresh_leaderboard(scores: DataFrame, target: ResultTable) -> DataFrame:
    """Upsert fresh totals and shared-tie ranks by userId; returns the table afterwards.

    Users without practice scores keep their stored rows, ranks included.
    """
    with temporary_results(scores.sparkSession):
        target.upsert(ranking.leaderboard(scores), RANKING_KEYS)
    return target.read()


def refresh_exact_snapshot(
    scores: DataFrame, problems: DataFrame, course_problems: DataFrame, target: ResultTable
) -> DataFrame:
    """Replace ``problemsolvingresult`` with fresh counts only: stale listings disappear."""
    with temporary_results(scores.sparkSession):
        target.replace(solving.solve_stats(scores, problems, course_problems))
    return target.read()


def replace_leaderboard(scores: DataFrame, target: ResultTable) -> DataFrame:
    """Replace ``rankingtable`` with the fresh leaderboard: vanished users disappear."""
    with temporary_results(scores.sparkSession):
        target.replace(ranking.leaderboard(scores))
    return target.read()


def upsert_leaderboard(scores: DataFrame, target: ParquetTable) -> DataFrame:
    """Upsert the fresh leaderboard; returns kept, replaced and added row counts."""
    _, counts = target.upsert_with_counts(ranking.leaderboard(scores), RANKING_KEYS)
    return counts


def refresh_all(spark: SparkSession, sources: SourceTables, targets: SummaryTables, seed: bool = False) -> DataFrame:
    """One full refresh; returns target, rows for the three tables afterwards.

    With ``seed`` the best scores are rebuilt from all attempts first;
    without it both refreshes read the stored best scores. Either way the
    best-score table is read once and kept for both refreshes.
    """
    if seed:
        seed_best_scores(spark, sources.submissions(), targets.userproblemscore)
    else:
        targets.userproblemscore.create_if_absent()
    scores = targets.userproblemscore.read().drop("Id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        refresh_solve_stats(scores, sources.problems(), sources.course_problems(), targets.problemsolvingresult)
        refresh_leaderboard(scores, targets.rankingtable)
    finally:
        scores.unpersist()
    return _row_counts(spark, targets.items())


def write_quarantine_report(submissions: DataFrame, problems: DataFrame, target: ResultTable) -> DataFrame:
    """Write the report of attempts attributed only by default values; returns it read back.

    The inputs are not changed: the scoring jobs still count these attempts.
    """
    with temporary_results(submissions.sparkSession):
        target.replace(diagnostics.quarantine_report(submissions, problems))
    return target.read()


QUARANTINE = T.StructType([T.StructField("submitId", T.LongType()), T.StructField("reason", T.StringType())])
RAW_BEST_SCORES = schemas.RAW_BEST_SCORES


def incremental_best_scores(increment: DataFrame, state: ParquetTable) -> DataFrame:
    """Fold newer attempts into a stored raw best-score state and return shown best scores.

    The state keeps the raw nullable keys (so a NULL exam and a literal -1
    stay apart) and a NULL maxScore for ungraded groups; only the increment
    is aggregated from attempts. The merge is written back as the new state.
    """
    state.create_if_absent()
    state.replace(best.merge_raw_best_scores(state.read(), increment))
    return best.shown_best_scores(state.read())


def seed_best_scores_jdbc(submissions: DataFrame, target: JdbcTarget, table: str = "userproblemscore") -> DataFrame:
    """Rebuild a database-held best-score table in one transaction; returns it read back.

    The table is created with its primary key if absent; otherwise its
    definition and key stay, and its rows are replaced through a staging
    table filled by parallel batched inserts.
    """
    target.create_if_absent(table, schemas.USER_PROBLEM_SCORE, keys=("Id",))
    target.replace(numbered_best_scores(submissions), table, keyed=True)
    return target.read(table, schemas.USER_PROBLEM_SCORE, partition_column="Id", num_partitions=KEY_SLICES)


def refresh_leaderboard_jdbc(scores: DataFrame, target: JdbcTarget, table: str = "rankingtable") -> DataFrame:
    """Upsert the fresh leaderboard into a database-held table atomically; returns it read back."""
    target.create_if_absent(table, schemas.RANKING_TABLE, keys=RANKING_KEYS)
    target.upsert(ranking.leaderboard(scores), table, RANKING_KEYS)
    return target.read(table, schemas.RANKING_TABLE, partition_column=RANKING_KEYS[0], num_partitions=KEY_SLICES)
