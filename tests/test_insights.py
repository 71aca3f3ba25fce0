"""Ratings, suggestions, warnings, activity and compiler messages against plain versions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scoreboard.operators import activity, compiler_messages, dropouts, ratings, recommending
from scoreboard.plans import insights
from scoreboard.session import materialize
from scoreboard.sources.tables import ParquetTable
from tests.helpers import LISTINGS_DDL, SUBMISSIONS_DDL, rows

#: Columns and reason of each shuffle in a formatted plan.
EXCHANGE = re.compile(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\nArguments: (.*)")


@pytest.fixture(scope="module")
def solved(spark):
    """Made-up results of users and problems in two groups that hardly meet, some always or never solved."""
    pick = random.Random(4)
    found = {}
    for _ in range(400):
        side = pick.randint(0, 1)
        tried = pick.choice([1, 1, 2, 30])
        found[side * 20 + pick.randint(1, 15), side * 10 + pick.randint(1, 8)] = (tried, pick.randint(0, tried))
    found[1, 15], found[99, 77] = (1, 1), (5, 5)
    return [(user, problem, *counts) for (user, problem), counts in found.items()]


def test_ratings_meet_the_minimum(spark, solved):
    table = spark.createDataFrame(solved, "userId long, problemId long, tried long, solved long")
    found = {(r.kind, r.id): r for r in ratings.skill_ratings(table).collect()}
    value = {key: (row.rating - 1500) * math.log(10) / 400 for key, row in found.items()}
    slope, tried = dict(value), Counter()
    for user, problem, n, k in solved:
        missed = k - n / (1 + math.exp(value["problem", problem] - value["user", user]))
        slope["user", user] -= missed
        slope["problem", problem] += missed
        tried["user", user] += n
        tried["problem", problem] += n
    # The function is at least as curved as half a square: no value is further off than the slope.
    assert math.sqrt(sum(s * s for s in slope.values())) < 1e-6
    assert {key: row.tried for key, row in found.items()} == dict(tried)
    assert ratings.skill_ratings(table.limit(0)).count() == 0


def test_ratings_leave_the_results_in_place(spark, solved, monkeypatch):
    table = spark.createDataFrame(solved[:60], "userId long, problemId long, tried long, solved long")
    plans = io.StringIO()

    def noted(rows):
        with contextlib.redirect_stdout(plans):
            rows.explain("formatted")
        return materialize(rows)

    def values():
        return {(name, row[0]): row["value"] for part in ratings.rate(table, tolerance=5.0) for name in part.columns[:1] for row in part.collect()}

    monkeypatch.setattr(ratings, "materialize", noted)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = values()
        moved = [columns for columns, why in EXCHANGE.findall(plans.getvalue()) if "REPARTITION" not in why]
        assert moved and not [columns for columns in moved if "userId" in columns and "problemId" in columns]
        monkeypatch.setattr(ratings, "BROADCAST_ROWS", 0)
        assert values() == pytest.approx(found)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)


@pytest.mark.parametrize(("many", "task_rows"), [(0, 10**6), (4, 10**6), (500, 10**6), (4, 40), (500, 40)])
def test_suggestions_whatever_counts_as_many_finished(spark, solved, many, task_rows):
    submissions = spark.createDataFrame([(1, u, p, None, p % 4, 1) for u, p, *_ in solved[:300]], SUBMISSIONS_DDL)
    listings = spark.createDataFrame([(i, i % 20, i % 4, 1 if i % 9 else 0) for i in range(120)], LISTINGS_DDL)
    results = spark.createDataFrame(solved, "userId long, problemId long, tried long, solved long")
    finished = defaultdict(set)
    for user, problem, _, k in solved:
        finished[user] |= {problem} if k else set()
    expected = Counter()
    for user in {u for u, *_ in solved[:300]}:
        courses = {p % 4 for u, p, *_ in solved[:300] if u == user}
        offered = {i % 20 for i in range(120) if i % 9 and i % 4 in courses} - finished[user]
        score = {c: sum(len(finished[user] & other) for other in finished.values() if c in other) for c in offered}
        best = sorted((c for c in score if score[c]), key=lambda c: (-score[c], c))[:10]
        expected.update((user, place, c, score[c]) for place, c in enumerate(best, 1))
    assert rows(recommending.recommend_problems(submissions, listings, results, many=many, task_rows=task_rows)) == expected


def test_scores_of_a_course_added_up_in_slices(monkeypatch):
    pick = np.random.default_rng(3)
    users, links = (np.unique(pick.integers(0, 30, (300, 2)), axis=0) for _ in range(2))
    weights, counts = pick.integers(1, 9, len(users)), pick.integers(1, 9, len(links))
    tables = (
        pa.table([users[:, 0], users[:, 1], weights], names=["userId", "item", "w"]),
        pa.table([links[:, 0], links[:, 1], counts], names=["item", "problemId", "n"]),
    )
    expected = Counter()
    for (user, item), w in zip(users.tolist(), weights.tolist()):
        for (other, problem), n in zip(links.tolist(), counts.tolist()):
            if item == other and [user, problem] not in users.tolist():
                expected[user, problem] += w * n
    for cells in (1, 50, 10**6):
        monkeypatch.setattr(recommending, "CELLS", cells)
        found = recommending._course_scores(100)(*tables).to_pylist()
        assert {(r["userId"], r["problemId"]): r["score"] for r in found} == expected
        assert len(found) == len(expected)


def test_more_attempts_are_counted_by_more_tasks(spark):
    attempts = spark.range(1000).selectExpr("id % 50 AS userId", "id AS submitId", "timestamp_seconds(id * 5000) AS submittedAt")
    plan = dropouts.cases(attempts, task_rows=100)._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert [re.sub(r"#\d+L?", "", e).split(", ")[:2] for e in exchanges][-1] == ["userId", "period"]
    assert exchanges[-1].endswith(", 11") and len(exchanges) == 2


def test_stop_chances_meet_the_minimum(spark, data_dir):
    found = insights.dropout_warnings(spark, f"{data_dir}/sf0.001").collect()
    raw = spark.read.parquet(f"{data_dir}/sf0.001/submissions.parquet").select("userId", "submitId", "submittedAt").collect()
    days = defaultdict(lambda: (set(), set()))
    latest = max(r.submittedAt.date() for r in raw if r.userId is not None)
    for r in raw:
        if r.userId is not None:
            back = (latest - r.submittedAt.date()).days
            days[r.userId, back // 14][0].add(r.submitId)
            days[r.userId, back // 14][1].add(back % 14)
    cases = {k: (len(a), len(d), min(d)) for k, (a, d) in days.items()}
    assert {r.userId: (r.attempts, r.active_days, r.idle_days) for r in found} == {u: v for (u, p), v in cases.items() if p == 0}
    x = np.array([[1, math.log(a), d, i] for (_, p), (a, d, i) in cases.items() if p])
    y = np.array([(u, p - 1) not in cases for u, p in cases if p], float)
    w = np.zeros(4)
    for _ in range(500):
        q = 1 / (1 + np.exp(-x @ w))
        w -= 0.5 * np.linalg.solve(np.eye(4) + (x.T * (q * (1 - q))) @ x, w + x.T @ (q - y))
    for r in found:
        z = w @ [1, math.log(r.attempts), r.active_days, r.idle_days]
        assert r.stop_chance == pytest.approx(1 / (1 + math.exp(-z)), abs=1e-9)


def test_no_earlier_period_leaves_even_chances(spark):
    one = spark.createDataFrame([(1, 5, dt.datetime(2026, 1, 1))], "submitId long, userId long, submittedAt timestamp")
    assert [r.stop_chance for r in dropouts.dropout_warnings(one).collect()] == [0.5]
    assert dropouts.dropout_warnings(one.limit(0)).count() == 0


def test_active_users_from_stored_days(spark, scratch):
    pick = random.Random(8)
    start = dt.datetime(2026, 3, 1, 12)
    seen = [(pick.choice([None, *range(3000)]), start + dt.timedelta(days=pick.choice([0, 1, 2, 9, 40]))) for _ in range(9000)]
    seen.append((None, start + dt.timedelta(days=80)))
    table = ParquetTable(spark, f"{scratch}/days", activity.DAILY_USERS)
    for part in (seen[:4000], seen[4000:], seen[:10]):
        activity.add_attempts(spark.createDataFrame(part, "userId long, submittedAt timestamp"), table)
    found = {(r.day, r.span_days): r.active_users for r in activity.active_users(table.read()).collect()}
    days = {at.date() for _, at in seen}
    assert set(found) == {(day, span) for day in days for span in (1, 7, 30)}
    for (day, span), count in found.items():
        exact = len({u for u, at in seen if u is not None and 0 <= (day - at.date()).days < span})
        assert abs(count - exact) <= max(1, 0.03 * exact)


def plain_templates(logs, least):
    def is_word(c):
        return c == "_" or unicodedata.category(c)[0] in "LMN"

    def cut(line):
        return re.findall(r"\x01+|\x02+", "".join("\x01" if is_word(c) else "\x02" for c in line))

    users = defaultdict(set)
    found = defaultdict(lambda: (set(), set()))
    for _, user, _, log in logs:
        for line in (log or "").split("\n"):
            at = 0
            for piece in cut(line):
                if user is not None and piece[0] == "\x01":
                    users[line[at : at + len(piece)]].add(user)
                at += len(piece)
    for attempt, user, problem, log in logs:
        for line in (log or "").split("\n"):
            at, out = 0, ""
            for piece in cut(line):
                word, end = line[at : at + len(piece)], at + len(piece)
                quoted = at > 0 and line[at - 1] in "'\"`‘’“”" and line[end : end + 1] in list("'\"`‘’“”")
                name = piece[0] == "\x01" and (quoted or re.fullmatch("[0-9]+", word) or len(users[word]) < least)
                out, at = out + ("*" if name else word), end
            template = " ".join(out.split())
            if template:
                found[problem, template][0].add(attempt)
                found[problem, template][1].update({user} - {None})
    return Counter((*key, len(attempts), len(known)) for key, (attempts, known) in found.items())


def test_compiler_messages_differ_by_words_that_many_users_meet(spark, data_dir):
    """The first logs are made up."""
    lines = ["main.cpp:{n}:5: error: ‘{w}’ was not declared", "error: expected ';' before '{w}'", "\tin {w}1 x_{n} é9  ", "", "'a'b' {n}"]
    pick = random.Random(9)
    logs = [
        (i, pick.choice([None, 1, 2, 3, 4]), pick.randint(1, 3), "\n".join(pick.choices(lines, k=3)).format(n=i, w=pick.choice("pqrst")))
        for i in range(80)
    ]
    logs += [*logs[:9], (90, 1, 1, None), (91, 1, 1, "")]
    table = spark.createDataFrame(logs, "submitId long, userId long, problemId long, judgeLog string")
    assert rows(compiler_messages.compiler_message_templates(table, users=3)) == plain_templates(logs, 3)
    stored = spark.read.parquet(f"{data_dir}/sf0.01/submissions.parquet").where("judgeLog is not null")
    logs = [tuple(r) for r in stored.select("submitId", "userId", "problemId", "judgeLog").collect()]
    assert rows(insights.compiler_message_templates(spark, f"{data_dir}/sf0.01")) == plain_templates(logs, 10)
