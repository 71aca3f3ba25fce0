"""Keep best scores, solve statistics and the leaderboard current from a stream of attempts.

Attempts arrive as an append-only stream (files landing in a folder, or any
streaming source with the submissions columns). One streaming aggregation
keeps, per raw group (stored userId, problemId, examId, courseId with NULL
keys), the highest graded score and the smallest attempt id. It runs in update
mode: each micro-batch hands the groups it changed, with their new totals, to
``foreachBatch``, which appends them to the best-score table (a compacted base
plus per-batch change folders, so a batch writes only what changed). Optional
follow-up steps then recompute solve statistics and the leaderboard from all
best scores and upsert those tables too.

* There is no watermark: the best score is over all time, so a late attempt
  still counts. State grows with the number of groups; for large inputs use
  the RocksDB state store provider.
* Progress and state live in the checkpoint folder. After a stop, the query
  resumes from its last committed batch; a replayed batch appends the same
  values again, which changes nothing.
* The best-score table stores the raw nullable keys and a NULL score for
  ungraded groups; readers apply the defaults. The filled keys would not be
  unique (a NULL exam and a literal -1 both show -1).
* ``max`` and ``min`` cannot be undone: a deleted or downgraded attempt needs
  a rebuild from corrected input with a new checkpoint, or the change log as
  source (:mod:`scoreboard.streaming.score_changes`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreboard import schemas
from scoreboard.operators import best, ranking, solving
from scoreboard.plans.jobs import RANKING_KEYS, SOLVE_STATS_KEYS
from scoreboard.session import temporary_results
from scoreboard.streaming.best_log import BatchLog
from scoreboard.sources.sinks import ResultTable

# The shorter of the two refresh intervals the site runs on.
DEFAULT_TRIGGER = "10 minutes"

Step = Callable[[DataFrame, int], None]


def best_score_table(spark: SparkSession, root: str, compact_every: int = 20) -> BatchLog:
    """The stream's best-score table under ``root`` (a base plus per-batch changes)."""
    return BatchLog(spark, root, compact_every=compact_every)


def read_best_scores(table: BatchLog) -> DataFrame:
    """The stream's best-score table as shown: defaults filled, NULL ids as 0."""
    return best.shown_best_scores(table.read())


def submissions_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
    base_path: str | None = None,
) -> DataFrame:
    """Attempt files landing under ``source`` (a folder or a glob), read with the declared schema.

    ``base_path`` names the folder a single-file or glob ``source`` lies in.
    """
    reader = spark.readStream.schema(schemas.SUBMISSIONS).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(source)


def solve_stats_step(
    problems: Callable[[], DataFrame], course_problems: Callable[[], DataFrame], target: ResultTable
) -> Step:
    """Follow-up step: recompute solve statistics from all best scores and upsert them.

    ``problems`` and ``course_problems`` are called on every batch, so a
    change to the catalogue or the listings is picked up by the next batch.
    """

    def run(scores: DataFrame, batch_id: int) -> None:
        fresh = solving.solve_stats(scores, problems(), course_problems())
        target.upsert(fresh, SOLVE_STATS_KEYS)

    return run


def leaderboard_step(target: ResultTable) -> Step:
    """Follow-up step: re-rank all users from all best scores and upsert the leaderboard."""

    def run(scores: DataFrame, batch_id: int) -> None:
        target.upsert(ranking.leaderboard(scores), RANKING_KEYS)

    return run


def query_id(spark: SparkSession) -> str:
    """Id of the streaming query whose batch runs on this thread."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    """Start a stream on a processing-time trigger, or over what is there now."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _apply_batch(target: BatchLog, steps: Sequence[Step]) -> Callable[[DataFrame, int], None]:
    def handle(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        target.append(changed, batch_id, query_id(spark))
        if steps:
            scores = read_best_scores(target).cache()
            try:
                with temporary_results(spark):
                    for step in steps:
                        step(scores, batch_id)
            finally:
                scores.unpersist()

    return handle


def stream_best_scores(
    submissions: DataFrame,
    target: BatchLog,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
    steps: Sequence[Step] = (),
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the best-score stream; returns the running query.

    ``submissions`` is a streaming DataFrame with the submissions columns.
    Each batch appends its changed groups to ``target`` (raw keys; see
    :class:`~scoreboard.streaming.best_log.BatchLog`), then runs ``steps``
    in order on all best scores. ``available_now`` processes
    what is there in one or more batches and stops, instead of running on a
    processing-time ``trigger``.
    """
    groups = submissions.groupBy(*schemas.SCORE_KEYS).agg(
        F.max("resultScore").alias("maxScore"), F.min("submitId").alias("submitId")
    )
    writer = groups.writeStream.outputMode("update").foreachBatch(_apply_batch(target, steps))
    if query_name:
        writer = writer.queryName(query_name)
    return start(writer, checkpoint, trigger, available_now)


def run_available(query: StreamingQuery) -> None:
    """Wait until an available-now query has consumed its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
