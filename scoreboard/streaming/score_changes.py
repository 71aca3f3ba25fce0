"""Best scores from a stream of changes: attempts arrive, are rejudged, or are deleted.

Unlike a running maximum, these best scores can fall. Two tables are kept:

* ``attempts``: each attempt's latest change, the one with the highest change id.
  An older change that arrives later, or one that arrives twice, alters nothing.
* ``scores``: each group's best score over the attempts that stand; a group
  without any stays as a row that readers leave out.

A batch touches the groups its attempts are in now and the ones they were in
before. Only those groups are worked out anew, from all their attempts, and only
their rows are appended. The batch's own attempts are read once for that; the stored
ones are only looked up for attempts that the batch changes or that share a group
with it. A restart repeats at most the last batch, which gives the
same rows again. A new checkpoint reads all changes again into tables of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scoreboard import schemas
from scoreboard.operators import best
from scoreboard.session import materialize, temporary_results
from scoreboard.streaming.best_log import BatchLog
from scoreboard.streaming.refresh import DEFAULT_TRIGGER, query_id, start

#: The best scores that a whole change log amounts to.
SCORES_FROM_CHANGES_SQL = """
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY submitId ORDER BY changeId DESC) AS place FROM submission_changes
)
SELECT CAST(COALESCE(userId, 0) AS BIGINT) AS userId, problemId,
       CAST(COALESCE(examId, -1) AS BIGINT) AS examId, CAST(COALESCE(courseId, 0) AS BIGINT) AS courseId,
       CAST(COALESCE(best, -1) AS INTEGER) AS maxScore, submitId
FROM (
    SELECT userId, problemId, examId, courseId, MAX(resultScore) AS best, MIN(submitId) AS submitId
    FROM latest WHERE place = 1 AND kind <> 'delete'
    GROUP BY userId, problemId, examId, courseId
) standing
"""

KEYS = list(schemas.SCORE_KEYS)
VALUES = ["resultScore", "submitId"]
DELETED = "delete"

#: A group's best score as of a batch; no attempt id once the group is empty.
GROUP_SCORES = T.StructType([T.StructField("batch", T.LongType()), *schemas.RAW_BEST_SCORES.fields])


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per attempt: its change with the highest change id."""
    names = [name for name in schemas.SUBMISSION_CHANGES.fieldNames() if name != "submitId"]
    latest = changes.groupBy("submitId").agg(F.max_by(F.struct(*names), "changeId").alias("latest"))
    return latest.select("latest.*", "submitId").select(*schemas.SUBMISSION_CHANGES.fieldNames())


def _stands() -> Column:
    return ~F.col("kind").eqNullSafe(DELETED)


def standing(latest: DataFrame) -> DataFrame:
    """Attempts that weren't deleted."""
    return latest.where(_stands())


def _newest(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """The attempts of ``fresh``, each with its change there or its one in ``known``, whichever is newer."""
    names = schemas.SUBMISSION_CHANGES.fieldNames()
    both = fresh.join(known.select("submitId", F.struct(*names).alias("known")), "submitId", "left")
    newer = F.when(F.col("known.changeId") > F.col("changeId"), F.col("known")).otherwise(F.struct(*names))
    return both.select(newer.alias("newest")).select("newest.*")


def _within(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(groups, [rows[key].eqNullSafe(groups[key]) for key in KEYS], "left_semi")


def _latest_scores(rows: DataFrame) -> DataFrame:
    value = F.struct("batch", "maxScore", "submitId")
    return rows.groupBy(*KEYS).agg(F.max_by(value, "batch").alias("value")).select("value.*", *KEYS)


class ScoreChangeTables:
    """The stream's two tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.attempts = BatchLog(spark, f"{root}/attempts", compact_every, schemas.SUBMISSION_CHANGES, latest_changes)
        self.scores = BatchLog(spark, f"{root}/scores", compact_every, GROUP_SCORES, _latest_scores)

    def read(self) -> DataFrame:
        """Current best scores, defaults filled."""
        return best.shown_best_scores(self.scores.read().where(F.col("submitId").isNotNull()))

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Take in a batch of changes."""
        spark = changes.sparkSession
        with temporary_results(spark):
            self._apply(materialize(latest_changes(changes)), batch_id, query_id(spark))

    def _apply(self, fresh: DataFrame, batch_id: int, query: str) -> None:
        # Where the batch's attempts were is read before its own rows are added;
        # compaction waits for the scores, so a repeated batch finds it again.
        known, attempts = self.attempts.rows_of(query), fresh.select("submitId")
        before = materialize(known.join(attempts, "submitId", "left_semi"))
        groups = before.select(*KEYS).unionByName(fresh.select(*KEYS)).distinct()
        near = _within(known, groups).select("submitId").distinct().join(attempts, "submitId", "left_anti")
        others = standing(_within(latest_changes(known.join(near, "submitId", "left_semi")), groups))

        # Attempts that are gone or have moved bring no score, but keep the row of a group that they leave empty.
        counts = _stands() & F.col("submitId").isNotNull()
        own = _newest(fresh, latest_changes(before)).select(*KEYS, *[F.when(counts, F.col(name)).alias(name) for name in VALUES])
        left = before.select(*KEYS, *[F.lit(None).cast(before.schema[name].dataType).alias(name) for name in VALUES])
        scores = best.raw_best_scores(own.unionByName(others.select(*KEYS, *VALUES)).unionByName(left))
        self.scores.append(scores.withColumn("batch", F.lit(batch_id).cast("long")), batch_id, query)
        self.attempts.append(fresh, batch_id, query)


def changes_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, base_path: str | None = None) -> DataFrame:
    """Change files landing under ``source`` (a folder or a glob inside ``base_path``), as a stream."""
    reader = spark.readStream.schema(schemas.SUBMISSION_CHANGES).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.load(source)


def stream_score_changes(
    changes: DataFrame,
    target: ScoreChangeTables,
    checkpoint: str,
    trigger: str | None = DEFAULT_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Start keeping ``target`` current from a stream of changes; returns the running query."""
    return start(changes.writeStream.foreachBatch(target.apply), checkpoint, trigger, available_now)
