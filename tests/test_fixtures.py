"""Hand-worked fixtures: one full run, a second refresh, and outside best scores."""

from __future__ import annotations

from collections import Counter

from scoreboard import schemas
from scoreboard.operators import best, ranking, solving
from scoreboard.plans import jobs
from scoreboard.sources.tables import ParquetTable
from tests.helpers import (
    EXPECTED_A_RANKING,
    EXPECTED_A_SCORES,
    EXPECTED_A_SOLVE,
    LISTINGS_DDL,
    SUBMISSIONS_DDL,
    fixture_a,
    rows,
)


def test_fixture_a_best_scores_with_ids(spark):
    submissions, _, _ = fixture_a(spark)
    numbered = jobs.numbered_best_scores(submissions)
    assert numbered.columns == ["Id", "userId", "problemId", "examId", "courseId", "maxScore", "submitId"]
    assert sorted(tuple(r) for r in numbered.collect()) == EXPECTED_A_SCORES


def test_fixture_a_solve_stats(spark):
    submissions, problems, listings = fixture_a(spark)
    stats = solving.solve_stats(best.best_scores(submissions), problems, listings)
    assert rows(stats) == Counter(EXPECTED_A_SOLVE)


def test_fixture_a_leaderboard(spark):
    submissions, _, _ = fixture_a(spark)
    board = ranking.leaderboard(best.best_scores(submissions))
    assert rows(board) == Counter(EXPECTED_A_RANKING)


def test_fixture_b_second_refresh_keeps_stale_rows(spark, scratch):
    submissions, problems, listings = fixture_a(spark)
    targets = jobs.SummaryTables.under(spark, scratch)
    scores = best.best_scores(submissions)
    jobs.refresh_solve_stats(scores, problems, listings, targets.problemsolvingresult)
    jobs.refresh_leaderboard(scores, targets.rankingtable)

    # Second state: attempts 5 and 6 removed, listing 2 deactivated, two attempts added.
    added = spark.createDataFrame([(15, 5, 10, None, 100, 71), (16, 7, 14, None, 100, 100)], SUBMISSIONS_DDL)
    later = submissions.where("submitId NOT IN (5, 6)").unionByName(added)
    listings_b = spark.createDataFrame(
        [(r[0], r[1], r[2], 0 if r[0] == 2 else r[3]) for r in listings.collect()], LISTINGS_DDL
    )
    scores_b = best.best_scores(later)
    solve = jobs.refresh_solve_stats(scores_b, problems, listings_b, targets.problemsolvingresult)
    board = jobs.refresh_leaderboard(scores_b, targets.rankingtable)
    assert rows(solve) == Counter(
        [(1, 10, 100, 3, 2), (2, 11, 100, 4, 1), (4, 10, 200, 1, 0), (5, 13, 100, 1, 0), (6, 14, 100, 1, 1), (7, 10, 100, 3, 2)]
    )
    assert rows(board) == Counter(
        [(2, 150, 1), (3, 150, 1), (7, 100, 2), (1, 99, 3), (5, 70, 4), (6, 70, 4), (0, 0, 6)]
    )
    # Running the same refresh again changes nothing.
    again = jobs.refresh_leaderboard(scores_b, targets.rankingtable)
    assert rows(again) == rows(board)


def test_fixture_c_null_totals_rank_last(spark):
    scores = spark.createDataFrame(
        [(1, -1, 10), (2, -1, None), (3, -1, None), (4, -1, -1), (5, None, 99)],
        "userId BIGINT, examId BIGINT, maxScore INT",
    )
    board = ranking.leaderboard(scores)
    assert rows(board) == Counter([(1, 10, 1), (4, -1, 2), (2, 0, 3), (3, 0, 3)])


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], SUBMISSIONS_DDL)
    problems = spark.createDataFrame([], "problemId BIGINT, defaultScore INT")
    listings = spark.createDataFrame([], LISTINGS_DDL)
    scores = best.best_scores(empty)
    assert scores.count() == 0
    assert ranking.leaderboard(scores).count() == 0
    assert solving.solve_stats(scores, problems, listings).count() == 0


def test_boolean_active_flag_and_duplicate_catalogue_rows(spark):
    submissions = spark.createDataFrame(
        [(1, 1, 10, None, 1, 100), (2, 2, 10, None, 1, 50)], SUBMISSIONS_DDL
    )
    problems = spark.createDataFrame([(10, 100), (10, 100)], "problemId BIGINT, defaultScore INT")
    listings = spark.createDataFrame(
        [(1, 10, 1, True), (2, 10, 1, False)], "courseProblemId BIGINT, problemId BIGINT, courseId BIGINT, isActive BOOLEAN"
    )
    stats = solving.solve_stats(best.best_scores(submissions), problems, listings)
    # One user finished, but the problem was imported twice: two finishing pairs.
    assert rows(stats) == Counter([(1, 10, 1, 2, 2)])


def test_total_above_32_bits(spark):
    big = 2_000_000_000
    submissions = spark.createDataFrame(
        [(1, 1, 10, None, 1, big), (2, 1, 11, None, 1, big)], SUBMISSIONS_DDL
    )
    board = ranking.leaderboard(best.best_scores(submissions))
    assert rows(board) == Counter([(1, 2 * big, 1)])


def test_refresh_all_without_seed_uses_stored_scores(spark, scratch):
    submissions, problems, listings = fixture_a(spark)
    targets = jobs.SummaryTables.under(spark, scratch)
    jobs.seed_best_scores(spark, submissions, targets.userproblemscore)

    class Sources:
        def submissions(self):
            raise AssertionError("a refresh without seeding must not read attempts")

        def problems(self):
            return problems

        def course_problems(self):
            return listings

    counts = jobs.refresh_all(spark, Sources(), targets, seed=False)
    assert rows(counts) == Counter(
        [("userproblemscore", 12), ("problemsolvingresult", 5), ("rankingtable", 6)]
    )


def test_ensure_tables_creates_only_absent_tables(spark, scratch):
    targets = jobs.SummaryTables.under(spark, scratch)
    targets.rankingtable.replace(spark.createDataFrame([(9, 5, 1)], schemas.RANKING_TABLE))
    counts = jobs.ensure_tables(spark, targets)
    assert rows(counts) == Counter([("userproblemscore", 0), ("problemsolvingresult", 0), ("rankingtable", 1)])
    assert targets.userproblemscore.read().schema == schemas.USER_PROBLEM_SCORE
    assert rows(jobs.ensure_tables(spark, targets)) == rows(counts)


def test_parquet_table_failed_write_keeps_old_content(spark, scratch):
    table = ParquetTable(spark, f"{scratch}/t", schemas.RANKING_TABLE)
    table.replace(spark.createDataFrame([(1, 10, 1)], schemas.RANKING_TABLE))
    failing = spark.createDataFrame([(2, 20, 1)], schemas.RANKING_TABLE).selectExpr(
        "userId", "CAST(raise_error('boom') AS BIGINT) AS score", "rank"
    )
    try:
        table.replace(failing)
    except Exception:
        pass
    assert rows(table.read()) == Counter([(1, 10, 1)])
    # The next write skips the abandoned folder and commits a new version.
    table.replace(spark.createDataFrame([(3, 30, 1)], schemas.RANKING_TABLE))
    assert rows(table.read()) == Counter([(3, 30, 1)])


def test_incremental_state_equals_one_pass_and_is_written_back(spark, scratch):
    submissions, _, _ = fixture_a(spark)
    state = ParquetTable(spark, f"{scratch}/state", schemas.RAW_BEST_SCORES)
    state.replace(best.raw_best_scores(submissions.where("submitId <= 8")))
    merged = jobs.incremental_best_scores(submissions.where("submitId > 8"), state)
    assert rows(merged) == rows(best.best_scores(submissions))
    # The stored state keeps raw keys: a NULL exam and a literal -1 stay apart.
    raw = state.read()
    assert raw.where("examId IS NULL AND userId = 6").count() == 1
    assert raw.where("examId = -1 AND userId = 6").count() == 1
    assert len(state.versions()) == 2


def test_fixture_c_through_the_sliced_and_split_path(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(ranking, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranking, "HOT_MEMBERS", 1)
    scores = spark.createDataFrame(
        [(1, -1, 10), (2, -1, None), (3, -1, None), (4, -1, -1), (5, None, 99)],
        "userId BIGINT, examId BIGINT, maxScore INT",
    )
    assert rows(ranking.leaderboard(scores)) == Counter([(1, 10, 1), (4, -1, 2), (2, 0, 3), (3, 0, 3)])
