"""Result tables stored as Parquet, replaced without a moment of missing data.

Spark cannot overwrite a Parquet path that the same plan reads, and an
overwrite that fails halfway leaves nothing readable. A :class:`ParquetTable`
therefore writes every new content into a fresh numbered folder under its
root (``version-000001``, ``version-000002`` ...) and readers take the highest
folder whose write committed (Spark's ``_SUCCESS`` marker). A failed or
interrupted write leaves the previous version current; an upsert reads
version N and writes version N+1.

Older versions are left in place (removing them is a retention decision for
the table's owner), except that a table opened with ``keep_written`` removes
surplus versions it wrote itself in the same run. Concurrent writers to one
table are not supported.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from scoreboard.operators.merge import upsert, upsert_counts
from scoreboard.session import materialize

_VERSION = re.compile(r"^version-(\d{6,})$")


class ParquetTable:
    """A named result table under ``root`` with a fixed schema.

    With ``keep_written`` set, each write removes the versions this object
    itself wrote earlier in the same run, beyond the newest ``keep_written``
    (so a long-running stream does not pile up one copy per batch). Versions
    written by other runs or processes are never removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keep_written: int | None = None,
        partition_by: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep_written = keep_written
        self.partition_by = tuple(partition_by)
        self._written: list[int] = []

    # -- file system -------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _listed_versions(self) -> list[tuple[int, bool]]:
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            match = _VERSION.match(status.getPath().getName())
            if match and status.isDirectory():
                committed = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(match.group(1)), committed))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.root}/version-{version:06d}"

    # -- state -------------------------------------------------------------
    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [v for v, ok in self._listed_versions() if ok]

    def current_version(self) -> int | None:
        committed = self.versions()
        return committed[-1] if committed else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """The current content (or a given committed version) under the table's schema."""
        if version is None:
            version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return self.spark.read.schema(self.schema).parquet(self.version_path(version))

    def count(self) -> int:
        return self.read().count() if self.exists() else 0

    # -- writes ------------------------------------------------------------
    def _next_version(self) -> int:
        listed = self._listed_versions()
        return (listed[-1][0] + 1) if listed else 1

    def write_version(self, df: DataFrame) -> int:
        """Write ``df`` as a new version; it becomes current once the write commits."""
        version = self._next_version()
        out = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])
        writer = out.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.version_path(version))
        self._written.append(version)
        self._drop_old_written()
        return version

    def _drop_old_written(self) -> None:
        if not self.keep_written or len(self._written) <= self.keep_written:
            return
        stale, self._written = self._written[: -self.keep_written], self._written[-self.keep_written :]
        for version in stale:
            fs, path = self._fs_path(self.version_path(version))
            fs.delete(path, True)

    def create_if_absent(self) -> bool:
        """Create the table empty with its schema unless a version exists; True if created."""
        if self.exists():
            return False
        self.write_version(self.spark.createDataFrame([], self.schema))
        return True

    def replace(self, df: DataFrame) -> int:
        """Make ``df`` the whole content; earlier rows stay readable until it commits."""
        return self.write_version(df)

    def upsert(self, updates: DataFrame, keys: list[str] | tuple[str, ...]) -> int:
        """Replace rows with matching keys, add new keys, keep the rest (creating the table if absent).

        The updates are written once first: the key check and the merge both
        read that copy instead of computing the updates twice.
        """
        self.create_if_absent()
        updates = materialize(updates)
        return self.write_version(upsert(self.read(), updates, keys))

    def upsert_with_counts(self, updates: DataFrame, keys: list[str] | tuple[str, ...]) -> tuple[int, DataFrame]:
        """Upsert, and return the kept / replaced / added counts measured against the old version."""
        self.create_if_absent()
        before = self.current_version()
        updates = materialize(updates)
        # The one-row counts are taken before the write, while the old version
        # is certain to exist.
        counts = materialize(upsert_counts(self.read(before), updates, keys))
        version = self.write_version(upsert(self.read(before), updates, keys))
        return version, counts
