"""Problems to try next: those finished by users who finished the same problems.

A candidate's score is the sum, over all users who finished it, of how many
problems they and the asking user both finished. How many users finished both of two
problems is counted once for each such pair. The scores of a course's users are then
sums over these counts, made in the tasks that hold them, so that the single terms,
of which there are very many, are never written or shuffled.

A user who finished very many problems would bring all pairs of them. Such a user
counts as one more problem instead: one that others have finished as often as they
share problems with that user, and that is linked to each problem the user finished.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreboard.functions.columns import active_flag
from scoreboard.session import materialize

SUGGESTIONS = 10
#: Finished problems up to which all pairs of a user's problems are counted, however few results there are.
MANY = 500
#: Rows of a course's users, and of its problems' links, that one task takes.
TASK_ROWS = 4_000_000
#: Numbers in the tables that a task adds up at once.
CELLS = 4_000_000

SCORES = "userId long, problemId long, score long"


def candidates(submissions: DataFrame, course_problems: DataFrame, finished: DataFrame) -> DataFrame:
    """userId, problemId: problems listed in a course where the user submitted and which they haven't finished."""
    offered = _courses(submissions).join(_listed(course_problems), "courseId").select("userId", "problemId").distinct()
    return offered.join(finished, ["userId", "problemId"], "left_anti")


def _courses(submissions: DataFrame) -> DataFrame:
    return submissions.where(F.col("userId").isNotNull()).select("userId", "courseId").distinct()


def _listed(course_problems: DataFrame) -> DataFrame:
    return course_problems.where(active_flag(course_problems)).select("courseId", "problemId").distinct()


def _course_scores(suggestions: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of users (userId, item, w) for problems (item, problemId, n): each user's best, with all ties for the last place."""

    def scores(users: pa.Table, links: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 3]
        if users.num_rows and links.num_rows:
            user, item, weight = (users[name].to_numpy() for name in ("userId", "item", "w"))
            order = np.argsort(user, kind="stable")
            user, item, weight = user[order], item[order], weight[order]
            items, row = np.unique(links["item"].to_numpy(), return_inverse=True)
            problems, column = np.unique(links["problemId"].to_numpy(), return_inverse=True)
            order = np.argsort(column, kind="stable")
            row, column, n = row[order], column[order], links["n"].to_numpy()[order]
            place = np.minimum(np.searchsorted(items, item), len(items) - 1)
            weight = np.where(items[place] == item, weight, 0)
            width = max(1, CELLS // len(items))
            for left in range(0, len(problems), width):
                some = problems[left : left + width]
                a, b = np.searchsorted(column, [left, left + width])
                table = np.zeros((len(items), len(some)), np.int64)
                table[row[a:b], column[a:b] - left] = n[a:b]
                found += _best(user, item, weight, place, table, some, suggestions)
        return pa.table([np.concatenate(part) for part in zip(*found)], names=["userId", "problemId", "score"])

    return scores


def _best(user, item, weight, place, table, problems, suggestions):
    """The best of ``problems`` for each user; rows are sorted by user, ``table`` has a row for each item."""
    starts = np.flatnonzero(np.r_[True, user[1:] != user[:-1]])
    step, first = max(1, CELLS // len(problems)), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + step)) - 1)
        begin, end = starts[first], starts[last] if last < len(starts) else len(user)
        sums = np.add.reduceat(table[place[begin:end]] * weight[begin:end, None], starts[first:last] - begin)
        done = np.minimum(np.searchsorted(problems, item[begin:end]), len(problems) - 1)
        known = problems[done] == item[begin:end]
        of = np.searchsorted(starts, np.arange(begin, end)[known], side="right") - 1 - first
        sums[of, done[known]] = 0
        least = np.ones(len(sums), np.int64)
        if len(problems) > suggestions:
            least = np.maximum(np.partition(sums, -suggestions, axis=1)[:, -suggestions], 1)
        i, j = np.nonzero(sums >= least[:, None])
        yield user[starts[first:last]][i], problems[j], sums[i, j]
        first = last


def recommend_problems(
    submissions: DataFrame,
    course_problems: DataFrame,
    results: DataFrame,
    suggestions: int = SUGGESTIONS,
    many: int | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """userId, position, problemId, score: each user's best candidates with a score above 0.

    ``results`` has ``userId, problemId, solved``; ties go to smaller problem ids. Users
    who finished more than ``many`` problems count as problems of their own; by default
    the limit grows with the root of all results.
    """
    finished = materialize(results.where(F.col("solved") > 0).select("userId", "problemId"))
    total, smallest = finished.agg(F.count("*"), F.min("problemId")).first()
    many = max(MANY, isqrt(total) // 2) if many is None else many
    sizes = finished.groupBy("userId").agg(F.count("*").alias("size"))
    # Few users finish so many problems: their number is below that of all results divided by the limit.
    numbers = materialize(
        sizes.where(F.col("size") > many).select("userId", (F.lit(smallest or 0) - F.row_number().over(Window.orderBy("userId"))).alias("peer"))
    )
    much = materialize(finished.join(numbers, "userId").select("peer", "problemId"))
    few = finished.join(numbers, "userId", "left_anti")
    courses, listed = materialize(_courses(submissions)), materialize(_listed(course_problems))

    # Small users' lists grow to many pairs, so the number of tasks follows the pairs.
    pairs = sizes.where(F.col("size") <= many).agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0
    few = few.repartition(pairs // task_rows + 1, "userId")
    together = few.withColumnRenamed("problemId", "item").join(few, "userId").groupBy("item", "problemId").agg(F.count("*").alias("n"))
    # Sorted rows take less space when they are written and shuffled again.
    single = much.select(F.col("peer").alias("item"), "problemId", F.lit(1).cast("long").alias("n"))
    links = materialize(together.unionAll(single).sortWithinPartitions("problemId", "item"))
    shared = much.join(finished, "problemId").groupBy("userId", F.col("peer").alias("item")).agg(F.count("*").alias("w"))
    weights = materialize(finished.select("userId", F.col("problemId").alias("item"), F.lit(1).cast("long").alias("w")).unionAll(shared))

    # A large course is cut both by users and by problems.
    asking = weights.join(numbers, "userId", "left_anti")
    per_user = asking.groupBy("userId").agg(F.count("*").alias("rows")).join(courses, "userId")
    per_problem = links.groupBy("problemId").agg(F.count("*").alias("rows")).join(listed, "problemId")
    user_parts, problem_parts = (
        part.groupBy("courseId").agg(F.ceil(F.sum("rows") / task_rows).cast("int").alias(name))
        for part, name in ((per_user, "user_parts"), (per_problem, "problem_parts"))
    )
    parts = materialize(user_parts.join(problem_parts, "courseId"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def one(key: str, count: str):
        return F.pmod(F.hash(key), F.col(count))

    key = ["courseId", "user_part", "problem_part"]
    users = asking.join(courses.join(parts, "courseId"), "userId").select(
        "courseId", one("userId", "user_parts").alias("user_part"), every("problem_parts").alias("problem_part"), "userId", "item", "w"
    )
    problems = links.join(listed.join(parts, "courseId"), "problemId").select(
        "courseId", every("user_parts").alias("user_part"), one("problemId", "problem_parts").alias("problem_part"), "item", "problemId", "n"
    )
    by_course = users.groupBy(*key).cogroup(problems.groupBy(*key)).applyInArrow(_course_scores(suggestions), SCORES)

    # Users with many finished problems are few, but may be in every course.
    asked = candidates(submissions.join(numbers, "userId", "left_semi"), course_problems, finished)
    theirs = weights.join(numbers, "userId", "left_semi").join(links, "item").groupBy("userId", "problemId").agg(F.sum(F.col("w") * F.col("n")).alias("score"))

    scores = by_course.distinct().unionAll(theirs.join(asked, ["userId", "problemId"], "left_semi"))
    best = Window.partitionBy("userId").orderBy(F.desc("score"), "problemId")
    ranked = scores.withColumn("position", F.row_number().over(best)).where(F.col("position") <= suggestions)
    return ranked.select("userId", "position", "problemId", "score")
