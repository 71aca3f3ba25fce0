"""Physical plans: no Python in the hot path, pushdown to the scan, no one-task window over users."""

from __future__ import annotations

from scoreboard.operators import best, ranking, solving
from scoreboard.sources.readers import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_best_scores_scan_reads_only_needed_columns(spark, data_dir):
    tables = SourceTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(best.practice_only(best.best_scores(tables.submissions())))
    assert "judgeLog" not in plan and "testScores" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan


def test_active_filter_reaches_the_scan(spark, data_dir):
    tables = SourceTables(spark, f"{data_dir}/sf0.001")
    plan = _plan(solving.active_only(tables.course_problems()))
    assert "EqualTo(isActive,1)" in plan


def test_leaderboard_has_no_unpartitioned_window_over_users(spark, data_dir):
    tables = SourceTables(spark, f"{data_dir}/sf0.001")
    board = ranking.leaderboard(best.best_scores(tables.submissions()))
    plan = _plan(board)
    # The only window left sums the histogram's per-score user counts; no
    # window orders the users themselves.
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert all("sum(users" in line for line in windows)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _skewed_scores(spark, n):
    from pyspark.sql import functions as F

    # Made-up best scores where one problem holds a third of all rows.
    return spark.range(n).select(
        F.col("id").alias("userId"),
        F.when(F.col("id") % 3 == 0, F.lit(1000)).otherwise(F.col("id") % 5000).alias("problemId"),
        F.lit(-1).cast("bigint").alias("examId"),
        (F.col("id") % 7).alias("courseId"),
        (F.col("id") % 101).cast("int").alias("maxScore"),
        F.col("id").alias("submitId"),
    )


def _catalogue(spark):
    from pyspark.sql import functions as F

    return spark.range(5001).select(F.col("id").alias("problemId"), F.lit(100).cast("int").alias("defaultScore"))


def test_hot_problem_joins_map_side(spark, monkeypatch):
    from scoreboard.operators import joins

    n = 120_000
    monkeypatch.setattr(joins, "HOT_ROWS", 10_000)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)  # the catalogue has more
    scores = _skewed_scores(spark, n)
    joined = solving.attach_full_mark(scores, _catalogue(spark))
    assert len(joined.collect()) == n
    assert joined.where("problemId = 1000").count() == scores.where("problemId = 1000").count()
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan and "Union" in plan


def test_small_catalogue_is_broadcast_and_the_scores_are_not_written(spark):
    scores = _skewed_scores(spark, 1_000)
    plan = _plan(solving.attach_full_mark(scores, _catalogue(spark)))
    assert "BroadcastHashJoin" in plan and "Range (0, 1000" in plan


def test_below_the_hot_threshold_adaptive_execution_splits_the_key(spark, monkeypatch):
    from scoreboard.operators import joins

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1_000)  # the catalogue has more
    n = 270_000
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # About 90k rows of problem 1000 stay below the hot threshold, so the
        # rows are shuffled; the skewed partition is split at run time.
        joined = solving.attach_full_mark(_skewed_scores(spark, n), _catalogue(spark))
        assert len(joined.collect()) == n
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rows_without_match_are_the_same_on_both_paths(spark, monkeypatch):
    from scoreboard.operators import joins

    scores, known = _skewed_scores(spark, 3_000), _catalogue(spark).where("problemId % 2 = 0")
    few = joins.rows_without_match(scores, known, ["problemId"])
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    many = joins.rows_without_match(scores, known, ["problemId"])
    assert few.count() == scores.where("problemId % 2 = 1").count()
    assert sorted(few.collect()) == sorted(many.collect())
