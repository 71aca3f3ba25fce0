"""Command line: run a job against a folder of source tables and a folder of result tables.

    python -m scoreboard seed     --source DIR --target DIR
    python -m scoreboard refresh  --source DIR --target DIR [--seed]
    python -m scoreboard stream   --source DIR --incoming DIR --target DIR --checkpoint DIR [--trigger "10 minutes"]
    python -m scoreboard database --url jdbc:... --properties FILE [--slices N]
    python -m scoreboard report   NAME --source DIR --output DIR

``--source`` holds ``problems``, ``courseproblems`` (and ``submissions`` for
the batch jobs) as ``<name>.parquet``; ``--target`` receives the result tables
``userproblemscore``, ``problemsolvingresult`` and ``rankingtable``. ``database``
refreshes them inside the site's database; its properties file has ``name=value``
lines for the driver: ``driver``, ``user``, ``password`` and others. On a
cluster, run through ``spark-submit`` with ``spark.checkpoint.dir`` set to a
shared folder.
"""

from __future__ import annotations

import argparse

from pyspark import SparkConf
from pyspark.sql import SparkSession

from scoreboard.plans import insights, jobs, reports
from scoreboard.plans.database import refresh_database
from scoreboard.session import RECOMMENDED_CONF, temporary_results
from scoreboard.sources.jdbc import KEY_SLICES, JdbcTarget
from scoreboard.sources.readers import SourceTables
from scoreboard.streaming import refresh as streaming


# Read-only queries by name.
REPORTS = {
    name: query
    for module in (reports, insights)
    for name, query in vars(module).items()
    if not name.startswith("_") and name.islower() and callable(query) and getattr(query, "__module__", "") == module.__name__
}


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("scoreboard")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    # No web UI unless the operator asks for one (--conf spark.ui.enabled=true).
    if SparkConf().get("spark.ui.enabled", None) is None:
        builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def read_properties(path: str) -> dict[str, str]:
    """``name=value`` lines of a file; blank lines and those that begin with # are skipped."""
    with open(path, encoding="utf-8") as file:
        lines = [line.strip() for line in file]
    pairs = [line.partition("=") for line in lines if line and not line.startswith("#")]
    return {name.strip(): value.strip() for name, _, value in pairs}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scoreboard")
    sub = parser.add_subparsers(dest="command", required=True)
    seed = sub.add_parser("seed", help="rebuild userproblemscore from all attempts")
    refresh = sub.add_parser("refresh", help="upsert solve statistics and the leaderboard")
    refresh.add_argument("--seed", action="store_true", help="rebuild best scores first")
    stream = sub.add_parser("stream", help="keep all three tables current from landing attempt files")
    stream.add_argument("--incoming", required=True, help="folder where attempt files land")
    stream.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
    stream.add_argument("--trigger", default=streaming.DEFAULT_TRIGGER)
    for command in (seed, refresh, stream):
        command.add_argument("--source", required=True)
        command.add_argument("--target", required=True)
    database = sub.add_parser("database", help="refresh all three tables inside one database")
    database.add_argument("--url", required=True, help="JDBC address of the database")
    database.add_argument("--properties", required=True, help="file of connection settings, name=value")
    database.add_argument("--slices", type=int, default=KEY_SLICES, help="parallel reads of each table")
    report = sub.add_parser("report", help="write one read-only query's result as Parquet")
    report.add_argument("name", choices=sorted(REPORTS))
    report.add_argument("--source", required=True)
    report.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "report":
        with temporary_results(spark):
            REPORTS[args.name](spark, args.source).write.mode("errorifexists").parquet(args.output)
        return
    if args.command == "database":
        refresh_database(JdbcTarget(spark, args.url, read_properties(args.properties)), args.slices).show()
        return
    sources = SourceTables(spark, args.source)
    # A long-running stream keeps only its two newest versions of each table.
    targets = jobs.SummaryTables.under(spark, args.target, keep_written=2 if args.command == "stream" else None)
    if args.command == "seed":
        jobs.seed_best_scores(spark, sources.submissions(), targets.userproblemscore)
    elif args.command == "refresh":
        jobs.refresh_all(spark, sources, targets, seed=args.seed).show()
    else:
        best_table = streaming.best_score_table(spark, f"{args.target}/best_scores_state")
        steps = [
            streaming.solve_stats_step(sources.problems, sources.course_problems, targets.problemsolvingresult),
            streaming.leaderboard_step(targets.rankingtable),
        ]
        query = streaming.stream_best_scores(
            streaming.submissions_stream(spark, args.incoming),
            best_table,
            args.checkpoint,
            trigger=args.trigger,
            steps=steps,
            query_name="scoreboard-refresh",
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
