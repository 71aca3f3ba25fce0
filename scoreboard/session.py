"""Session settings and lineage cuts.

Jobs never create their own session; callers pass one in. ``local_session``
is a convenience for command-line runs and tests on one machine.

Long lineages are cut with reliable checkpoints written to the shared folder
the cluster names in ``spark.checkpoint.dir``, so that a lost executor never
forces a recomputation from the raw submissions.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: runtime re-planning (AQE) picks broadcast joins
# from measured sizes, splits skewed join partitions and coalesces small shuffle
# partitions; UTC keeps calendar days stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    app_name: str = "scoreboard",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
) -> SparkSession:
    """A single-machine session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``. On a
    cluster a job that must cut lineage refuses to run without one rather
    than fall back to a machine-local folder other executors cannot read; a
    single-machine (``local``) session without one gets a fresh folder of
    its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="scoreboard-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


# Open temporary_results blocks, per thread: a stream's batches run on their
# own thread next to whatever the caller's thread is doing.
_LOCAL = threading.local()


def _scopes() -> list[list[str]]:
    if not hasattr(_LOCAL, "scopes"):
        _LOCAL.scopes = []
    return _LOCAL.scopes


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def temporary_results(spark: SparkSession):
    """Remove, on exit, the intermediate folders :func:`materialize` wrote inside the block.

    For jobs that finish by writing their result (a refresh, a stream batch):
    once the result is written nothing reads the intermediates again. Only
    folders written inside the block, in this process, are removed.
    """
    written: list[str] = []
    scopes = _scopes()
    scopes.append(written)
    try:
        yield
    finally:
        scopes.remove(written)
        for path in written:
            _delete(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet in the checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    that each branch reads the written copy instead of recomputing it, and a
    lost executor recomputes from the copy, never from the raw input. A
    written table (unlike ``checkpoint()``, which computes its input a second
    time to save it) costs one pass, and its file sizes give the planner
    real statistics for later join decisions. Each call writes a new folder
    under ``<checkpoint folder>/scoreboard-tmp``; inside
    :func:`temporary_results` it is removed when the block ends, otherwise
    the folders may be removed once the session's jobs are done.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/scoreboard-tmp/{uuid.uuid4().hex}"
    df.write.parquet(path)
    scopes = _scopes()
    if scopes:
        scopes[-1].append(path)
    return spark.read.schema(df.schema).parquet(path)
