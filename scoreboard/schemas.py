"""Schemas of the input and result tables and the site's default values.

Input schemas list only the columns the jobs read; extra source columns are
ignored. Result schemas are fixed: they are what the result tables are created
with and what every job writes.
"""

from pyspark.sql import types as T

# Shown for a best-score group made outside any exam (a NULL exam id).
PRACTICE_EXAM_ID = -1
# Shown as maxScore for a group none of whose attempts was graded.
UNGRADED_SCORE = -1
# Stored for any id that is still NULL when a job writes its result.
MISSING_ID = 0

# Grouping keys of a best-score row, in their stored (nullable) form.
SCORE_KEYS = ("userId", "problemId", "examId", "courseId")

SUBMISSIONS = T.StructType(
    [
        T.StructField("submitId", T.LongType()),
        T.StructField("userId", T.LongType()),
        T.StructField("problemId", T.LongType()),
        T.StructField("examId", T.LongType()),
        T.StructField("courseId", T.LongType()),
        T.StructField("resultScore", T.IntegerType()),
    ]
)

# Stream readers need every column the jobs read, including the event time.
SUBMISSIONS_WITH_TIME = T.StructType(
    SUBMISSIONS.fields + [T.StructField("submittedAt", T.TimestampType())]
)

SUBMISSIONS_WITH_LANGUAGE = T.StructType(SUBMISSIONS.fields + [T.StructField("language", T.StringType())])

# What the compiler said, for attempts that failed to compile.
JUDGE_LOGS = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("submitId", "userId", "problemId")] + [T.StructField("judgeLog", T.StringType())]
)

# Points for each test case of a judged attempt.
TEST_SCORES = T.StructType(
    [
        T.StructField("submitId", T.LongType()),
        T.StructField("problemId", T.LongType()),
        T.StructField("testScores", T.ArrayType(T.IntegerType())),
    ]
)

# What became of the attempts: submitted, rejudged, deleted.
SUBMISSION_CHANGES = T.StructType(
    [T.StructField("changeId", T.LongType()), T.StructField("kind", T.StringType())] + SUBMISSIONS.fields
)

# The same with the time a change was received and the day its attempt was made.
TIMED_CHANGES = T.StructType(
    SUBMISSION_CHANGES.fields + [T.StructField("receivedAt", T.TimestampType()), T.StructField("submittedOn", T.DateType())]
)

PROBLEMS = T.StructType(
    [
        T.StructField("problemId", T.LongType()),
        T.StructField("defaultScore", T.IntegerType()),
    ]
)

COURSE_PROBLEMS = T.StructType(
    [
        T.StructField("courseProblemId", T.LongType()),
        T.StructField("problemId", T.LongType()),
        T.StructField("courseId", T.LongType()),
        T.StructField("isActive", T.IntegerType()),
    ]
)

BEST_SCORES = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("problemId", T.LongType()),
        T.StructField("examId", T.LongType()),
        T.StructField("courseId", T.LongType()),
        T.StructField("maxScore", T.IntegerType()),
        T.StructField("submitId", T.LongType()),
    ]
)

# Best scores per raw group as incremental jobs and streams store them: keys
# as stored (NULL kept) and a NULL maxScore for a group never graded.
RAW_BEST_SCORES = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("problemId", T.LongType()),
        T.StructField("examId", T.LongType()),
        T.StructField("courseId", T.LongType()),
        T.StructField("maxScore", T.IntegerType()),
        T.StructField("submitId", T.LongType()),
    ]
)

# userproblemscore: best scores plus the surrogate key Id.
USER_PROBLEM_SCORE = T.StructType([T.StructField("Id", T.LongType())] + BEST_SCORES.fields)

# problemsolvingresult, keyed by courseProblemId.
PROBLEM_SOLVING_RESULT = T.StructType(
    [
        T.StructField("courseProblemId", T.LongType()),
        T.StructField("problemId", T.LongType()),
        T.StructField("courseId", T.LongType()),
        T.StructField("submittedUser", T.LongType()),
        T.StructField("finishedUser", T.LongType()),
    ]
)

# rankingtable, keyed by userId.
RANKING_TABLE = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("rank", T.LongType()),
    ]
)
