"""Best scores from a stream of changes equal those of all standing attempts at once."""

from __future__ import annotations

import random
import re
from collections import Counter

from scoreboard import schemas
from scoreboard.streaming import refresh as streaming
from scoreboard.streaming import score_changes
from tests.helpers import rows


def made_up_changes(seed: int) -> list[tuple]:
    """Attempts that are rejudged, moved to other groups, deleted and brought back, in any order; some rows repeat."""
    pick = random.Random(seed)
    changes = []
    for change in range(1, 220):
        kind = pick.choice(["submit", "rejudge", "rejudge", "delete", "Delete"])
        group = (pick.choice([1, 2, None]), pick.choice([10, 11]), pick.choice([None, -1, 7]), pick.choice([100, None]))
        changes.append((change, kind, pick.randint(1, 60), *group, pick.choice([None, 0, 40, 100])))
    changes += pick.choices(changes, k=20)
    pick.shuffle(changes)
    return changes


def expected(changes: list[tuple]) -> Counter:
    latest = {}
    for change in sorted(changes, key=lambda c: c[0]):
        latest[change[2]] = change
    groups: dict[tuple, list] = {}
    for _, kind, attempt, *group, score in latest.values():
        if kind != "delete":
            groups.setdefault(tuple(group), []).append((attempt, -1 if score is None else score))
    return Counter(
        (user or 0, problem, -1 if exam is None else exam, course or 0, max(s for _, s in found), min(a for a, _ in found))
        for (user, problem, exam, course), found in groups.items()
    )


def test_any_order_split_and_restart_gives_the_batch_result(spark, scratch):
    for seed in (1, 2):
        changes = made_up_changes(seed)
        incoming = f"{scratch}/incoming-{seed}"
        target = score_changes.ScoreChangeTables(spark, f"{scratch}/scores-{seed}", compact_every=3)

        def run(checkpoint: str) -> None:
            source = score_changes.changes_stream(spark, incoming, max_files_per_trigger=1)
            streaming.run_available(
                score_changes.stream_score_changes(source, target, f"{scratch}/{checkpoint}-{seed}", available_now=True)
            )

        for start in range(0, len(changes), 80):
            part = spark.createDataFrame(changes[start : start + 80], schemas.SUBMISSION_CHANGES)
            part.coalesce(1).write.mode("append").parquet(incoming)
            run("first")
            assert rows(target.read()) == expected(changes[: start + 80])
        run("second")
        assert rows(target.read()) == expected(changes)


def test_a_repeated_batch_changes_nothing(spark, scratch):
    changes = made_up_changes(3)
    target = score_changes.ScoreChangeTables(spark, f"{scratch}/scores", compact_every=2)
    for batch in range(4):
        part = spark.createDataFrame(changes[batch * 60 : batch * 60 + 60], schemas.SUBMISSION_CHANGES)
        for _ in range(2):
            target.apply(part, batch)
            assert rows(target.read()) == expected(changes[: batch * 60 + 60])


def test_a_first_batch_is_read_once_for_its_scores(spark, scratch, monkeypatch):
    target = score_changes.ScoreChangeTables(spark, f"{scratch}/scores")
    plans = []

    def noted(write):
        def writing(table, *rest):
            plans.append(table._jdf.queryExecution().executedPlan().toString())
            return write(table, *rest)

        return writing

    monkeypatch.setattr(score_changes, "materialize", noted(score_changes.materialize))
    monkeypatch.setattr(target.scores, "append", noted(target.scores.append))
    target.apply(spark.createDataFrame(made_up_changes(4), schemas.SUBMISSION_CHANGES), 0)
    reads = [columns for plan in plans for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan) if "submitId" in columns]
    assert len(reads) == 2  # the batch and, still empty, what was known of its attempts
    assert rows(target.read()) == expected(made_up_changes(4))
