"""The streaming refresh equals the batch jobs for any split of the input, across restarts."""

from __future__ import annotations

from scoreboard.operators import best, ranking, solving
from scoreboard.plans import jobs
from scoreboard.streaming import refresh as streaming
from tests.helpers import fixture_a, rows


def _land(df, folder, name):
    # Each landing appends new files to the folder the stream watches.
    df.coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_across_restart_and_replays(spark, scratch):
    submissions, problems, listings = fixture_a(spark)
    incoming = f"{scratch}/incoming"
    targets = jobs.SummaryTables.under(spark, f"{scratch}/tables")
    scores_table = streaming.best_score_table(spark, f"{scratch}/best")
    checkpoint = f"{scratch}/checkpoint"

    def run():
        steps = [
            streaming.solve_stats_step(lambda: problems, lambda: listings, targets.problemsolvingresult),
            streaming.leaderboard_step(targets.rankingtable),
        ]
        query = streaming.stream_best_scores(
            streaming.submissions_stream(spark, incoming, max_files_per_trigger=1),
            scores_table,
            checkpoint,
            available_now=True,
            steps=steps,
        )
        streaming.run_available(query)

    # Late and out-of-order rows: the highest ids land first.
    _land(submissions.where("submitId > 9"), incoming, "part-a")
    _land(submissions.where("submitId <= 4"), incoming, "part-b")
    run()
    # A restart picks up new files only; a repeated file changes nothing.
    _land(submissions.where("submitId > 4 AND submitId <= 9"), incoming, "part-c")
    _land(submissions.where("submitId <= 4"), incoming, "part-d")
    run()

    batch_scores = best.best_scores(submissions)
    assert rows(streaming.read_best_scores(scores_table)) == rows(batch_scores)
    assert rows(targets.problemsolvingresult.read()) == rows(solving.solve_stats(batch_scores, problems, listings))
    assert rows(targets.rankingtable.read()) == rows(ranking.leaderboard(batch_scores))


def test_stream_folds_batches_into_a_base_and_drops_folded_changes(spark, scratch):
    submissions, _, _ = fixture_a(spark)
    incoming = f"{scratch}/incoming"
    for i in range(5):
        _land(submissions.where(f"submitId % 5 = {i}"), incoming, str(i))
    table = streaming.best_score_table(spark, f"{scratch}/best", compact_every=2)
    query = streaming.stream_best_scores(
        streaming.submissions_stream(spark, incoming, max_files_per_trigger=1),
        table,
        f"{scratch}/checkpoint",
        available_now=True,
    )
    streaming.run_available(query)
    # Five batches: folded into a base after batches 1 and 3; batch 4 is a change folder.
    assert [batch for batch, _ in table._changes()] == [4]
    assert len(table.base.versions()) == 2
    assert rows(streaming.read_best_scores(table)) == rows(best.best_scores(submissions))


def test_replayed_change_folders_change_nothing(spark, scratch):
    from scoreboard.operators.best import raw_best_scores

    submissions, _, _ = fixture_a(spark)
    table = streaming.best_score_table(spark, f"{scratch}/best", compact_every=0)
    first = raw_best_scores(submissions.where("submitId <= 6"))
    table.append(first, 0)
    table.append(first, 0)
    table.append(raw_best_scores(submissions), 1)
    assert rows(streaming.read_best_scores(table)) == rows(best.best_scores(submissions))


def test_intermediate_scopes_are_per_thread(spark):
    import threading

    from scoreboard.session import materialize, temporary_results

    seen = {}

    def other_thread():
        # Written outside any block on this thread: must survive the main block.
        seen["df"] = materialize(spark.range(5).toDF("x"))

    with temporary_results(spark):
        worker = threading.Thread(target=other_thread)
        worker.start()
        worker.join()
        materialize(spark.range(3).toDF("y"))
    assert seen["df"].count() == 5


def test_an_unwritten_stream_table_reads_empty(spark, scratch):
    table = streaming.best_score_table(spark, f"{scratch}/nothing")
    assert not table.exists()
    assert streaming.read_best_scores(table).count() == 0


def test_a_new_checkpoint_starts_over_so_scores_can_fall(spark, scratch):
    submissions, _, _ = fixture_a(spark)
    table = streaming.best_score_table(spark, f"{scratch}/best", compact_every=2)

    def run(df, name, files):
        for i in range(files):
            _land(df.where(f"submitId % {files} = {i}"), f"{scratch}/{name}", str(i))
        source = streaming.submissions_stream(spark, f"{scratch}/{name}", max_files_per_trigger=1)
        streaming.run_available(
            streaming.stream_best_scores(source, table, f"{scratch}/checkpoint-{name}", available_now=True)
        )
        assert rows(streaming.read_best_scores(table)) == rows(best.best_scores(df))

    run(submissions, "first", 4)
    lower = submissions.selectExpr(
        "submitId", "if(submitId = 14, 99L, userId) userId", "problemId", "examId", "courseId", "resultScore - 10 resultScore"
    )
    run(lower, "corrected", 1)  # before the next compaction
    run(lower, "again", 4)  # and after it


def test_resuming_an_earlier_checkpoint_keeps_its_scores(spark, scratch):
    submissions, _, _ = fixture_a(spark)
    incoming = f"{scratch}/incoming"
    table = streaming.best_score_table(spark, f"{scratch}/best", compact_every=2)
    for last, checkpoint in ((6, "a"), (6, "b"), (9, "a"), (12, "b"), (14, "a")):
        first = {6: 1, 9: 7, 12: 10, 14: 13}[last]
        if (last, checkpoint) != (6, "b"):
            _land(submissions.where(f"submitId BETWEEN {first} AND {last}"), incoming, str(last))
        source = streaming.submissions_stream(spark, incoming, max_files_per_trigger=1)
        query = streaming.stream_best_scores(source, table, f"{scratch}/checkpoint-{checkpoint}", available_now=True)
        streaming.run_available(query)
        assert rows(streaming.read_best_scores(table)) == rows(best.best_scores(submissions.where(f"submitId <= {last}")))
