"""Tables kept as a compacted base plus one folder of changed rows per stream batch.

A stream batch hands over only the rows it changed. The table's ``fold`` makes one
row of all that share a key, and gives the same result in any order and however
often a row is repeated: the highest score and smallest attempt id of a group, or
an attempt's latest change. So a batch appends its changes (work in proportion to
the change, not to the table); a replayed batch appends the same rows again, which
changes nothing; and every ``compact_every`` batches the folded result becomes the
new base.

Every streaming query, told apart by the id in its checkpoint, writes to a
``run-<n>-<query id>`` folder of its own. A stream with a new checkpoint counts its
batches from 0 and reads its whole source again, so nothing of an earlier run may be
mixed in: that is how a best score goes down. Until the new run has caught up, the
table holds what it has read so far. A query that resumes after another one wrote
goes on in its own folder, and an empty ``turn-<n>-<query id>`` folder notes it;
readers take the run with the highest number.

Folders in a run are named ``changes/batch-<id>-<random>``; a folder counts once its
write committed (Spark's ``_SUCCESS`` marker). A small ``compactions`` table
records which batch the current base covers. Change folders this object
folded into a base in the same run are removed; nothing else is.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreboard import schemas
from scoreboard.sources.tables import ParquetTable

RAW_BEST_SCORES = schemas.RAW_BEST_SCORES
COMPACTIONS = T.StructType(
    [T.StructField("base_version", T.LongType()), T.StructField("through_batch", T.LongType())]
)
_RUN = re.compile(r"^(run|turn)-(\d+)-(.+)$")
_CHANGE = re.compile(r"^batch-(\d+)-[0-9a-f]+$")


def fold(rows: DataFrame) -> DataFrame:
    """One row per raw group: the highest score and the smallest attempt id seen."""
    return rows.groupBy(*schemas.SCORE_KEYS).agg(
        F.max("maxScore").alias("maxScore"), F.min("submitId").alias("submitId")
    )


class BatchLog:
    """A table that a stream keeps current, by default best scores: raw nullable keys, NULL maxScore when ungraded."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_every: int = 20,
        schema: T.StructType = RAW_BEST_SCORES,
        fold: Callable[[DataFrame], DataFrame] = fold,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fold = fold
        self.compact_every = compact_every
        self._appended: list[str] = []
        self._open("run-000000-none")
        self._open_current()

    def _open(self, run: str) -> None:
        """Work on the tables of one run."""
        if getattr(self, "run", None) == run:
            return
        self.run, self.home = run, f"{self.root}/{run}"
        self.base = ParquetTable(self.spark, f"{self.home}/base", self.schema, keep_written=2)
        self.compactions = ParquetTable(self.spark, f"{self.home}/compactions", COMPACTIONS, keep_written=2)

    def _runs(self) -> list[tuple[int, str, str]]:
        """Number, query id and folder of every run and every turn to one, oldest first."""
        fs, root = self._fs(self.root)
        names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
        return sorted((int(m[2]), m[3], m[0]) for m in map(_RUN.match, names) if m)

    def _open_current(self) -> None:
        """Turn to the run that was written last, if there is any."""
        runs = self._runs()
        if runs:
            self._open(next(folder for _, query, folder in runs if query == runs[-1][1]))

    def _open_for(self, query_id: str) -> None:
        """Turn to the run of a query, new or known, and make it the current one."""
        runs = self._runs()
        if not runs or runs[-1][1] != query_id:
            known = [folder for _, query, folder in runs if query == query_id]
            number = runs[-1][0] + 1 if runs else 1
            if not known:
                self._open(f"run-{number:06d}-{query_id}")
                return
            fs, turn = self._fs(f"{self.root}/turn-{number:06d}-{query_id}")
            fs.mkdirs(turn)
        self._open_current()

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _changes(self) -> list[tuple[int, str]]:
        fs, root = self._fs(f"{self.home}/changes")
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        found = []
        for status in fs.listStatus(root):
            match = _CHANGE.match(status.getPath().getName())
            if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(match.group(1)), status.getPath().toString()))
        return sorted(found)

    def _covered(self) -> tuple[int | None, int]:
        if not self.compactions.exists():
            return None, -1
        row = self.compactions.read().orderBy(F.col("through_batch").desc()).first()
        return (None, -1) if row is None else (int(row["base_version"]), int(row["through_batch"]))

    def exists(self) -> bool:
        self._open_current()
        return self.base.exists() or bool(self._changes())

    def rows(self) -> DataFrame:
        """All rows as written: the base and every later change folder, not folded."""
        self._open_current()
        return self._rows()[0]

    def rows_of(self, query_id: str) -> DataFrame:
        """All rows as written by one query, whose next batch is about to be added."""
        self._open_for(query_id)
        return self._rows()[0]

    def _rows(self) -> tuple[DataFrame, bool]:
        """The rows of the open run, and whether any may share a key."""
        version, through = self._covered()
        parts = [self.base.read(version)] if version is not None else []
        paths = [path for batch, path in self._changes() if batch > through]
        if paths:
            parts.append(self.spark.read.schema(self.schema).parquet(*paths))
        if not parts:
            # The filter tells the planner that there are no rows, so that it drops joins with them.
            return self.spark.createDataFrame([], self.schema).where(F.lit(False)), False
        rows = parts[0]
        for extra in parts[1:]:
            rows = rows.unionByName(extra)
        return rows, bool(paths)

    def read(self) -> DataFrame:
        """The current table: the base folded with every later change folder."""
        self._open_current()
        rows, repeated = self._rows()
        return self.fold(rows) if repeated else rows

    def append(self, changed: DataFrame, batch_id: int, query_id: str = "direct") -> None:
        """Record a batch's changed rows; fold into a new base every ``compact_every`` batches.

        ``query_id`` is the streaming query's; an unknown one begins a new run.
        """
        self._open_for(query_id)
        path = f"{self.home}/changes/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        changed.select(*self.schema.fieldNames()).write.parquet(path)
        self._appended.append(path)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, through_batch: int) -> None:
        """Write the folded table as the new base, covering batches up to ``through_batch``."""
        folded = self.read()
        version = self.base.write_version(folded)
        self.compactions.replace(self.spark.createDataFrame([(version, through_batch)], COMPACTIONS))
        folded_paths = {path for batch, path in self._changes() if batch <= through_batch}
        for path in [p for p in self._appended if self._qualified(p) in folded_paths]:
            fs, hpath = self._fs(path)
            fs.delete(hpath, True)
            self._appended.remove(path)

    def _qualified(self, path: str) -> str:
        fs, hpath = self._fs(path)
        return fs.makeQualified(hpath).toString()
