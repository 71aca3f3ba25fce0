"""Properties: order and partitioning change nothing; ranks, ids and upserts behave."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scoreboard.operators import best, merge, ranking, row_ids, solving
from tests.helpers import SUBMISSIONS_DDL, fixture_a, rows

scores_lists = st.lists(
    st.tuples(st.integers(0, 40), st.one_of(st.none(), st.integers(-3, 6))), min_size=0, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(scores_lists)
def test_rank_is_one_plus_higher_scores(spark, pairs):
    # Made-up users (by position) with small, often tied scores.
    data = [(i, s) for i, (_, s) in enumerate(pairs)]
    df = spark.createDataFrame(data, "userId BIGINT, score BIGINT")
    got = {r["userId"]: r["rank"] for r in ranking.competition_rank(df, "score").collect()}
    for uid, score in data:
        if score is None:
            expected = 1 + sum(1 for _, s in data if s is not None)
        else:
            expected = 1 + sum(1 for _, s in data if s is not None and s > score)
        assert got[uid] == expected


def test_rank_ignores_partitioning_and_slices(spark):
    df = spark.range(0, 500).select(
        F.col("id").alias("userId"), (F.col("id") % 37 - 5).alias("score"), (F.col("id") % 3).alias("g")
    )
    base = rows(ranking.competition_rank(df, "score"))
    assert rows(ranking.competition_rank(df.repartition(7), "score")) == base
    hist = df.groupBy("g", "score").agg(F.count(F.lit(1)).alias("users"))
    one = rows(ranking.rank_histogram(hist, "score", "users", ["g"], slices=1))
    many = rows(ranking.rank_histogram(hist.repartition(5), "score", "users", ["g"], slices=13))
    assert one == many


def test_row_ids_ignore_partitioning(spark):
    submissions, _, _ = fixture_a(spark)
    scores = best.best_scores(submissions)
    a = rows(row_ids.with_row_id(scores, best.ID_ORDER, partitions=1))
    b = rows(row_ids.with_row_id(scores.repartition(5), best.ID_ORDER, partitions=6))
    assert a == b
    ids = sorted(r[0] for r in a)
    assert ids == list(range(1, len(ids) + 1))


def test_best_scores_ignore_order_and_repeats(spark):
    submissions, _, _ = fixture_a(spark)
    doubled = submissions.unionByName(submissions).repartition(5).orderBy(F.rand(7))
    assert rows(best.best_scores(doubled)) == rows(best.best_scores(submissions))


def test_upsert_twice_equals_once_and_rejects_repeated_keys(spark):
    current = spark.createDataFrame([(1, 10, 1), (2, 5, 2), (None, 1, 3)], "userId BIGINT, score BIGINT, rank BIGINT")
    updates = spark.createDataFrame([(2, 7, 1), (3, 4, 2), (None, 9, 9)], "userId BIGINT, score BIGINT, rank BIGINT")
    once = merge.upsert(current, updates, ["userId"])
    twice = merge.upsert(once, updates, ["userId"])
    assert rows(once) == rows(twice) == Counter([(1, 10, 1), (2, 7, 1), (3, 4, 2), (None, 9, 9)])
    counts = merge.upsert_counts(current, updates, ["userId"]).first()
    assert (counts["kept"], counts["replaced"], counts["added"]) == (1, 2, 1)
    with pytest.raises(merge.DuplicateKeyError):
        merge.upsert(current, updates.unionByName(updates), ["userId"])


def test_finished_never_exceeds_submitted_with_unique_catalogue(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    from scoreboard.sources.readers import SourceTables

    tables = SourceTables(spark, folder)
    problems = tables.problems().dropDuplicates(["problemId"])
    stats = solving.solve_stats(best.best_scores(tables.submissions()), problems, tables.course_problems())
    assert stats.where(F.col("finishedUser") > F.col("submittedUser")).count() == 0


def test_merging_increments_equals_one_pass(spark):
    submissions, _, _ = fixture_a(spark)
    early = submissions.where("submitId <= 7")
    late = submissions.where("submitId > 7")
    state = best.raw_best_scores(early)
    merged = best.shown_best_scores(best.merge_raw_best_scores(state, late))
    assert rows(merged) == rows(best.best_scores(submissions))


def test_literal_minus_one_exam_stays_a_group(spark):
    submissions = spark.createDataFrame(
        [(1, 1, 10, None, 1, 5), (2, 1, 10, -1, 1, 7)], SUBMISSIONS_DDL
    )
    shown = best.best_scores(submissions)
    assert rows(shown, "examId", "maxScore") == Counter([(-1, 5), (-1, 7)])


def test_sliced_and_single_task_ranks_agree(spark, monkeypatch):
    df = spark.range(0, 3000).select(
        F.col("id").alias("userId"), ((F.col("id") * 31) % 401 - 50).alias("score"), (F.col("id") % 4).alias("g")
    )
    small = rows(ranking.competition_rank(df, "score", partition_by=["g"]))
    flat_small = rows(ranking.competition_rank(df, "score"))
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(ranking, "BROADCAST_ROWS", 0)
    assert rows(ranking.competition_rank(df, "score", partition_by=["g"])) == small
    assert rows(ranking.competition_rank(df, "score")) == flat_small
    # Hot scores split from the rest: some scores are shared by more members.
    monkeypatch.setattr(ranking, "HOT_MEMBERS", 7)
    assert rows(ranking.competition_rank(df, "score", partition_by=["g"])) == small
    assert rows(ranking.competition_rank(df, "score")) == flat_small
