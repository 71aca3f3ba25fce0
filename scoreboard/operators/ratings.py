"""Ratings of users and problems on one scale, from who solved what.

The chance of a solved result is ``1 / (1 + exp(difficulty - skill))``. Skills and
difficulties minimise minus the log-likelihood of all results plus half the sum of
their squares. That function is convex with one minimum, found by Newton's method.

The linear system of each Newton step has a row for every user and problem and is
never built: skills are eliminated, and the rest is solved by conjugate gradients,
whose products are joins and sums over the results. Vectors are tables; only sums
of squares and products reach the driver.

The results are dealt to tasks by user once and stay there. The problems' values come
to them by broadcast, and each task sends back one sum for each of its problems.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.session import materialize

SCALE = 400 / math.log(10)
CENTRE = 1500.0
#: Length of the gradient at which skills and difficulties count as found; they are off by no more than it.
TOLERANCE = 1e-7
STEPS = 50
#: Results that one task holds, where there are more than the cores can share.
TASK_ROWS = 16_000_000
#: Problems up to which their values are broadcast; for more, each step shuffles the results.
BROADCAST_ROWS = 4_000_000

#: Joins the results with their users' and problems' values.
Meet = Callable[[DataFrame, DataFrame], DataFrame]


def _sums(rows: DataFrame, *values: Column) -> list[float]:
    return [value or 0.0 for value in rows.agg(*[F.sum(value) for value in values]).first()]


def _log1p_exp(x: Column) -> Column:
    """ln(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def _solve(meet: Meet, users: DataFrame, problems: DataFrame, precision: float) -> tuple[DataFrame, DataFrame]:
    """Newton's step ``move`` for each user and problem.

    ``users``, ``problems``: id, value (u or p), gradient g and curvature h;
    problems also have ``taken``, what the users' elimination takes from -g.
    """

    def spread(vector: DataFrame) -> DataFrame:
        """What the users' elimination takes from ``h * v``: problemId, taken."""
        pulled = F.sum(F.col("w") * F.col("v")).over(Window.partitionBy("userId"))
        shares = meet(users, vector).select("problemId", (F.col("w") * pulled / F.col("h")).alias("share"))
        return shares.groupBy("problemId").agg(F.sum("share").alias("taken"))

    rest = -F.col("g") - F.col("taken")
    state = materialize(problems.select("problemId", "p", "h", F.lit(0.0).alias("move"), rest.alias("r"), (rest / F.col("h")).alias("v")))
    size = first = _sums(state, F.col("r") * F.col("v"))[0]
    for _ in range(10 * STEPS):
        if size <= precision**2 * first or size == 0:
            break
        image = F.col("h") * F.col("v") - F.col("taken")
        state = materialize(state.join(spread(state.select("problemId", "p", "v")), "problemId").withColumn("q", image).drop("taken"))
        along, cross, square = _sums(
            state, F.col("v") * F.col("q"), F.col("r") * F.col("q") / F.col("h"), F.col("q") * F.col("q") / F.col("h")
        )
        step = size / along
        left = max(size - 2 * step * cross + step * step * square, 0.0)
        r = F.col("r") - step * F.col("q")
        state = state.select(
            "problemId",
            "p",
            "h",
            (F.col("move") + step * F.col("v")).alias("move"),
            r.alias("r"),
            (r / F.col("h") + left / size * F.col("v")).alias("v"),
        )
        size = left
    pull = F.sum(F.col("w") * F.col("move"))
    moves = meet(users, state.select("problemId", "p", "move")).groupBy("userId").agg(((pull - F.max("g")) / F.max("h")).alias("move"))
    return moves, state.select("problemId", "move")


def rate(results: DataFrame, tolerance: float = TOLERANCE) -> tuple[DataFrame, DataFrame]:
    """Skills (userId, tried, solved, value) and difficulties (problemId, ...) from tried and solved results.

    ``results`` has one row per user and problem: userId, problemId, tried, solved.
    """
    results = materialize(results)
    tables = {
        name: materialize(results.groupBy(name).agg(F.sum("tried").alias("tried"), F.sum("solved").alias("solved"), F.lit(0.0).alias("value"), F.lit(0.0).alias("move")))
        for name in ("userId", "problemId")
    }
    tasks = max(results.sparkSession.sparkContext.defaultParallelism, -(-results.count() // TASK_ROWS))
    few = tables["problemId"].count() <= BROADCAST_ROWS
    kept: list[DataFrame] = []

    def dealt(rows: DataFrame) -> DataFrame:
        """Rows kept where their users' results are."""
        kept.append(rows.repartition(tasks, "userId").sortWithinPartitions("userId").persist(StorageLevel.MEMORY_AND_DISK))
        kept[-1].count()  # plans know where rows are only once these are kept
        return kept[-1]

    def meet(users: DataFrame, problems: DataFrame) -> DataFrame:
        """Each result with its user's and its problem's values, the chance to solve it and its weight w."""
        both = held.join(users, "userId").join(F.broadcast(problems) if few else problems, "problemId")
        chance = 1 / (1 + F.exp(F.col("p") - F.col("u")))
        return both.withColumn("missed", F.col("solved") - F.col("tried") * chance).withColumn("w", F.col("tried") * chance * (1 - chance))

    before, step = math.inf, 1.0
    try:
        held = dealt(results)
        for _ in range(STEPS):
            while len(kept) > 1:
                kept.pop().unpersist()
            users, problems = (table.select(name, (F.col("value") + step * F.col("move")).alias(name[0])) for name, table in tables.items())
            gap = F.col("u") - F.col("p")
            loss = F.col("tried") * _log1p_exp(gap) - F.col("solved") * gap
            at_users = materialize(
                meet(users, problems)
                .groupBy("userId")
                .agg(F.max("u").alias("u"), (F.max("u") - F.sum("missed")).alias("g"), (1 + F.sum("w")).alias("h"), F.sum(loss).alias("loss"))
            )
            placed = dealt(at_users.drop("loss"))
            at_problems = materialize(
                meet(placed, problems)
                .groupBy("problemId")
                .agg(F.sum("missed").alias("missed"), F.sum("w").alias("w"), F.sum(F.col("w") * F.col("g") / F.col("h")).alias("taken"))
                .join(problems, "problemId")
                .select("problemId", "p", (F.col("p") + F.col("missed")).alias("g"), (1 + F.col("w")).alias("h"), "taken")
            )
            user_slope, user_square, total = _sums(at_users, F.col("g") * F.col("g"), F.col("u") * F.col("u"), F.col("loss"))
            problem_slope, problem_square = _sums(at_problems, F.col("g") * F.col("g"), F.col("p") * F.col("p"))
            total += (user_square + problem_square) / 2
            length = math.sqrt(user_slope + problem_slope)
            if total > before + 1e-9 * abs(before) and step > 1e-3:
                step /= 2  # too far: try half the way
                continue
            for name, table in tables.items():
                tables[name] = table.withColumn("value", F.col("value") + step * F.col("move")).withColumn("move", F.lit(0.0))
            if length <= tolerance:
                break
            before, step = total, 1.0
            moves = _solve(meet, placed, at_problems, min(0.3, length))
            for name, move in zip(("userId", "problemId"), moves):
                tables[name] = materialize(tables[name].drop("move").join(move, name))
    finally:
        for rows in kept:
            rows.unpersist()
    return tables["userId"], tables["problemId"]


def skill_ratings(results: DataFrame) -> DataFrame:
    """kind, id, tried, solved, rating: one row per user and per problem with results."""
    parts = [
        table.select(
            F.lit(kind).alias("kind"), F.col(name).alias("id"), "tried", "solved", (CENTRE + SCALE * F.col("value")).alias("rating")
        )
        for (kind, name), table in zip((("user", "userId"), ("problem", "problemId")), rate(results))
    ]
    return parts[0].unionAll(parts[1])
