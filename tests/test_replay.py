"""The one-pass daily replay equals refreshing the table day by day."""

from __future__ import annotations

import datetime as dt

from scoreboard import schemas
from scoreboard.plans import replay
from scoreboard.sources.tables import ParquetTable
from tests.helpers import rows
from tests.test_brute_force import expected_best, expected_board


def test_one_pass_replay_with_the_hot_score_split(spark, scratch, monkeypatch):
    from scoreboard.operators import ranking

    monkeypatch.setattr(ranking, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(ranking, "HOT_MEMBERS", 1)
    test_one_pass_replay_equals_day_by_day(spark, scratch)


def test_one_pass_replay_equals_day_by_day(spark, scratch):
    t = dt.datetime
    # Made-up attempts over five days, with a quiet day, late rows, a NULL
    # user, a literal -1 exam, ungraded attempts and an exam-only user.
    attempts = spark.createDataFrame(
        [
            (1, 1, 10, None, 1, 50, t(2026, 9, 1, 8)),
            (2, 2, 10, None, 1, 50, t(2026, 9, 1, 9)),
            (3, 3, 11, 5, 1, 80, t(2026, 9, 1, 10)),
            (4, 1, 10, None, 1, 90, t(2026, 9, 2, 8)),
            (5, None, 12, None, 2, None, t(2026, 9, 2, 9)),
            (6, 4, 12, -1, 2, 30, t(2026, 9, 2, 23, 59)),
            (7, 2, 11, None, 1, 40, t(2026, 9, 4, 0, 1)),
            (8, 7, 10, None, 1, 100, t(2026, 9, 5, 12)),
            (9, 2, 10, None, 1, None, t(2026, 9, 5, 13)),
            (10, 4, 12, None, 2, 30, t(2026, 9, 4, 12)),
        ],
        "submitId BIGINT, userId BIGINT, problemId BIGINT, examId BIGINT, courseId BIGINT, resultScore INT, submittedAt TIMESTAMP",
    )
    prior = spark.createDataFrame([(2, 5, 3), (9, 40, 1), (4, 30, 2)], schemas.RANKING_TABLE)

    one_pass_table = ParquetTable(spark, f"{scratch}/b", schemas.RANKING_TABLE)
    one_pass_table.replace(prior)
    log = replay.daily_log(spark, f"{scratch}/log")
    daily = replay.daily_table(spark, f"{scratch}/by_day")
    got = replay.replay_daily_refreshes(spark, attempts, one_pass_table, log, daily)

    stored = {r.userId: (r.score, r.rank) for r in prior.collect()}
    expected, by_day = [], rows(daily.read(), "day", "userId", "score", "rank")
    for day in (dt.date(2026, 9, n) for n in range(1, 6)):
        board = expected_board(expected_best([r[:6] for r in attempts.collect() if r.submittedAt.date() <= day]))
        fresh = {user: (score, rank) for user, score, rank in board}
        new = len(fresh.keys() - stored.keys())
        changed = sum(stored.get(user, now) != now for user, now in fresh.items())
        stored |= fresh
        expected.append((day, len(stored), new, changed, max(score for score, _ in fresh.values())))
        assert {row[1]: row[2:] for row in by_day if row[0] == day} == stored, day
    assert [tuple(r) for r in got.collect()] == expected
    assert {r.userId: (r.score, r.rank) for r in one_pass_table.read().collect()} == stored
    # A rerun returns the written log.
    assert [tuple(r) for r in replay.replay_daily_refreshes(spark, attempts, one_pass_table, log, daily).collect()] == [
        tuple(r) for r in got.collect()
    ]


def test_replay_of_no_attempts_writes_an_empty_log(spark, scratch):
    attempts = spark.createDataFrame(
        [],
        "submitId BIGINT, userId BIGINT, problemId BIGINT, examId BIGINT, courseId BIGINT, resultScore INT, submittedAt TIMESTAMP",
    )
    table = ParquetTable(spark, f"{scratch}/t", schemas.RANKING_TABLE)
    table.replace(spark.createDataFrame([(1, 5, 1)], schemas.RANKING_TABLE))
    log = replay.daily_log(spark, f"{scratch}/log")
    assert replay.replay_daily_refreshes(spark, attempts, table, log, replay.daily_table(spark, f"{scratch}/days")).count() == 0
    assert rows(table.read()) == rows(spark.createDataFrame([(1, 5, 1)], schemas.RANKING_TABLE))


def test_a_stopped_replay_goes_on_after_the_last_finished_day(spark, scratch, monkeypatch):
    at = dt.datetime(2026, 9, 1, 8)
    attempts = spark.createDataFrame(
        [(i, 1 + i % 2, 10, None, 1, 50 + 10 * i, at + dt.timedelta(days=i)) for i in range(5)],
        "submitId BIGINT, userId BIGINT, problemId BIGINT, examId BIGINT, courseId BIGINT, resultScore INT, submittedAt TIMESTAMP",
    )
    prior = spark.createDataFrame([(2, 5, 1)], schemas.RANKING_TABLE)
    results = {}
    for name in ("whole", "stopped"):
        table = ParquetTable(spark, f"{scratch}/{name}/board", schemas.RANKING_TABLE)
        log, days = replay.daily_log(spark, f"{scratch}/{name}/log"), replay.daily_table(spark, f"{scratch}/{name}/days")
        table.replace(prior)
        if name == "stopped":
            commit = replay._commit
            for finished, broken in ((2, log), (2, days), (4, table)):
                with monkeypatch.context() as patch:

                    def fail(*args, broken=broken, finished=finished):
                        if args and args[0] is broken and args[-1] == f"day=2026-09-0{finished + 1}" or not args:
                            raise OSError("made-up failure")
                        return commit(*args)

                    patch.setattr(replay, "_commit", fail)
                    if broken is table:
                        patch.setattr(table, "write_version", lambda _: fail())
                    try:
                        replay.replay_daily_refreshes(spark, attempts, table, log, days)
                        raise AssertionError("did not stop")
                    except OSError:
                        assert log.read().count() == (5 if broken is table else finished)
                        assert rows(table.read()) == rows(prior)
                # From here on, nothing is worked out again.
                monkeypatch.setattr(replay, "replay_log", None)
        found = replay.replay_daily_refreshes(spark, attempts, table, log, days)
        results[name] = (found.collect(), rows(table.read()), rows(days.read()))
    assert results["stopped"] == results["whole"]
    assert [r.rows for r in results["whole"][0]] == [2] * 5
