"""Best scores, solve statistics and the leaderboard against a plain-Python brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoreboard.operators import best, ranking, solving
from tests.helpers import LISTINGS_DDL, PROBLEMS_DDL, SUBMISSIONS_DDL

small = st.integers(1, 3)
nullable = st.one_of(st.none(), small)
attempt = st.tuples(
    st.integers(1, 30),  # submitId (repeats allowed, like rejudges)
    nullable,  # userId
    small,  # problemId
    st.one_of(st.none(), st.just(-1), st.integers(5, 6)),  # examId
    st.one_of(st.none(), st.integers(0, 2)),  # courseId
    st.one_of(st.none(), st.integers(0, 4).map(lambda x: x * 25)),  # resultScore
)
listing = st.tuples(small, st.integers(0, 2), st.one_of(st.none(), st.integers(0, 2)))
problem = st.tuples(st.integers(1, 4), st.one_of(st.none(), st.sampled_from([50, 75, 100])))


def expected_best(subs):
    groups = defaultdict(list)
    for sid, uid, pid, eid, cid, score in subs:
        groups[(uid, pid, eid, cid)].append((sid, score))
    out = []
    for (uid, pid, eid, cid), items in groups.items():
        graded = [s for _, s in items if s is not None]
        out.append(
            (
                0 if uid is None else uid,
                pid,
                -1 if eid is None else eid,
                0 if cid is None else cid,
                max(graded) if graded else -1,
                min(sid for sid, _ in items),
            )
        )
    return out


def expected_solve(best_rows, problems, listings):
    out = []
    for lid, (pid, cid, active) in enumerate(listings, start=1):
        if active != 1:
            continue
        rows = [r for r in best_rows if r[1] == pid and r[3] == cid]
        if not rows:
            continue
        finished = sum(1 for r in rows for p, mark in problems if p == pid and mark is not None and mark == r[4])
        out.append((lid, pid, cid, len(rows), finished))
    return out


def expected_board(best_rows):
    totals = defaultdict(int)
    for uid, _, eid, _, score, _ in best_rows:
        if eid == -1:
            totals[uid] += score
    return [(u, s, 1 + sum(1 for t in totals.values() if t > s)) for u, s in totals.items()]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(attempt, min_size=0, max_size=25),
    st.lists(problem, min_size=0, max_size=5),
    st.lists(listing, min_size=0, max_size=6),
)
def test_jobs_equal_brute_force(spark, subs, problems, listings):
    # Made-up attempts, catalogue rows and listings with NULLs and repeats.
    s = spark.createDataFrame(subs, SUBMISSIONS_DDL)
    p = spark.createDataFrame(problems, PROBLEMS_DDL)
    cp = spark.createDataFrame([(i, *row) for i, row in enumerate(listings, start=1)], LISTINGS_DDL)
    best_rows = expected_best(subs)
    scores = best.best_scores(s)
    assert Counter(tuple(r) for r in scores.collect()) == Counter(best_rows)
    stats = solving.solve_stats(scores, p, cp)
    assert Counter(tuple(r) for r in stats.collect()) == Counter(expected_solve(best_rows, problems, listings))
    board = ranking.leaderboard(scores)
    assert Counter(tuple(r) for r in board.collect()) == Counter(expected_board(best_rows))
