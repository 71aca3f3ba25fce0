"""Every read-only query equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from scoreboard.plans import insights, reports

TABLES = ("submissions", "submission_changes", "problems", "courseproblems", "prior_solve_stats", "prior_rankings")
ORDERED = {"leaderboard_from_submissions", "order_by_score", "leaderboard_top_k"}

PAIRS = {
    "best_scores": reports.BEST_SCORES_SQL,
    "read_submissions": reports.READ_SUBMISSIONS_SQL,
    "max_score": reports.MAX_SCORE_SQL,
    "representative_id": reports.REPRESENTATIVE_ID_SQL,
    "fill_defaults": reports.FILL_DEFAULTS_SQL,
    "coerce_ints": reports.COERCE_INTS_SQL,
    "practice_only": reports.PRACTICE_ONLY_SQL,
    "with_row_id": reports.WITH_ROW_ID_SQL,
    "total_scores": reports.TOTAL_SCORES_SQL,
    "project_output": reports.PROJECT_OUTPUT_SQL,
    "leaderboard": reports.LEADERBOARD_SQL,
    "leaderboard_from_submissions": reports.LEADERBOARD_FROM_SUBMISSIONS_SQL,
    "competition_rank": reports.COMPETITION_RANK_SQL,
    "order_by_score": reports.ORDER_BY_SCORE_SQL,
    "score_histogram": reports.SCORE_HISTOGRAM_SQL,
    "course_leaderboard": reports.COURSE_LEADERBOARD_SQL,
    "exam_leaderboard": reports.EXAM_LEADERBOARD_SQL,
    "leaderboard_top_k": reports.LEADERBOARD_TOP_K_SQL,
    "rank_changes": reports.RANK_CHANGES_SQL,
    "stale_rankings": reports.STALE_RANKINGS_SQL,
    "multi_course_scores": reports.MULTI_COURSE_SCORES_SQL,
    "exam_only_users": reports.EXAM_ONLY_USERS_SQL,
    "user_progress": reports.USER_PROGRESS_SQL,
    "active_only": reports.ACTIVE_ONLY_SQL,
    "attach_full_mark": reports.ATTACH_FULL_MARK_SQL,
    "full_marks_only": reports.FULL_MARKS_ONLY_SQL,
    "submitted_counts": reports.SUBMITTED_COUNTS_SQL,
    "finished_counts": reports.FINISHED_COUNTS_SQL,
    "combine_counts": reports.COMBINE_COUNTS_SQL,
    "attach_listing": reports.ATTACH_LISTING_SQL,
    "solve_stats": reports.SOLVE_STATS_SQL,
    "listing_solve_rate": reports.LISTING_SOLVE_RATE_SQL,
    "course_solve_summary": reports.COURSE_SOLVE_SUMMARY_SQL,
    "stale_solve_stats": reports.STALE_SOLVE_STATS_SQL,
    "unlisted_scores": reports.UNLISTED_SCORES_SQL,
    "orphan_problem_scores": reports.ORPHAN_PROBLEM_SCORES_SQL,
    "over_full_marks": reports.OVER_FULL_MARKS_SQL,
    "duplicate_listings": reports.DUPLICATE_LISTINGS_SQL,
    "problem_full_mark_conflicts": reports.PROBLEM_FULL_MARK_CONFLICTS_SQL,
    "quarantine_report": reports.QUARANTINE_SUBMISSIONS_SQL,
    "solve_stats_changes": reports.SOLVE_STATS_CHANGES_SQL,
    "rejudged_attempts": reports.REJUDGED_ATTEMPTS_SQL,
    "problem_difficulty": reports.PROBLEM_DIFFICULTY_SQL,
    "attempts_to_full_mark": reports.ATTEMPTS_TO_FULL_MARK_SQL,
    "language_solve_rates": reports.LANGUAGE_SOLVE_RATES_SQL,
    "test_case_report": reports.TEST_CASE_REPORT_SQL,
    "rejudge_effects": reports.REJUDGE_EFFECTS_SQL,
    "recommend_problems": insights.RECOMMEND_PROBLEMS_SQL,
    "late_attempt_effects": insights.LATE_ATTEMPT_EFFECTS_SQL,
    "exam_item_analysis": insights.EXAM_ITEM_ANALYSIS_SQL,
    "problem_work_time": insights.PROBLEM_WORK_TIME_SQL,
}


def _norm(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    return value


def _datasets(root):
    for name in ("sf0.001", "odd"):
        path = os.path.join(root, name)
        if os.path.isdir(path):
            yield path


@pytest.fixture(scope="module")
def folders(data_dir):
    found = list(_datasets(data_dir))
    if not found:
        pytest.skip("no test tables found")
    return found


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_equals_reference_sql(spark, folders, name):
    for folder in folders:
        con = duckdb.connect()
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        query = getattr(reports, name, None) or getattr(insights, name)
        df = query(spark, folder)
        got = [tuple(_norm(v) for v in r) for r in df.collect()]
        cur = con.execute(PAIRS[name])
        expected_columns = [d[0] for d in cur.description]
        expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
        assert [c.lower() for c in df.columns] == [c.lower() for c in expected_columns]
        if name in ORDERED:
            assert got == expected, folder
        else:
            assert Counter(got) == Counter(expected), folder
