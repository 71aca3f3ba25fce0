"""Spark jobs that keep the summary tables of a programming-exercise site current.

From a table or stream of judged attempts the package computes

* each user's best score per problem, exam and course (``userproblemscore``),
* attempt and completion counts for every active course listing
  (``problemsolvingresult``),
* a practice leaderboard in which tied users share a rank (``rankingtable``),

and keeps those results current in Parquet or JDBC tables through full
rebuilds, keyed upserts and Structured Streaming.

Sub-packages:

``functions``  column expressions (defaults, integer coercion, active flags)
``operators``  DataFrame -> DataFrame transforms
``sources``    readers and writers (Parquet tables, JDBC)
``plans``      jobs composed from the operators and sinks
``streaming``  Structured Streaming refresh
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "schemas", "session"]
