"""The command line runs the refresh and report jobs on a folder of tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from scoreboard import schemas
from scoreboard.__main__ import main
from scoreboard.session import checkpoint_root
from tests.helpers import EXPECTED_A_RANKING, EXPECTED_A_SOLVE, fixture_a, rows


def test_refresh_with_seed_and_a_report(spark, scratch):
    submissions, problems, listings = fixture_a(spark)
    source = f"{scratch}/site"
    submissions.write.parquet(f"{source}/submissions.parquet")
    problems.write.parquet(f"{source}/problems.parquet")
    listings.write.parquet(f"{source}/courseproblems.parquet")

    main(["refresh", "--seed", "--source", source, "--target", f"{scratch}/out"])
    from scoreboard.plans.jobs import SummaryTables

    targets = SummaryTables.under(spark, f"{scratch}/out")
    assert rows(targets.rankingtable.read()) == Counter(EXPECTED_A_RANKING)
    assert rows(targets.problemsolvingresult.read()) == Counter(EXPECTED_A_SOLVE)
    assert targets.userproblemscore.read().schema == schemas.USER_PROBLEM_SCORE

    kept = Path(checkpoint_root(spark).removeprefix("file:"), "scoreboard-tmp")
    before = set(kept.iterdir())
    main(["report", "leaderboard", "--source", source, "--output", f"{scratch}/board"])
    assert rows(spark.read.parquet(f"{scratch}/board")) == Counter(EXPECTED_A_RANKING)
    assert set(kept.iterdir()) == before  # a report removes its intermediate results
