"""Streaming jobs: reports arrive as several files, in arrival order or reversed, and
the stream is stopped and restarted from its checkpoint half way; the final tables
must equal the batch definitions."""

import os

import pyarrow.parquet as pq
import pytest

from tally.sources.tables import Feeds
from tally.streaming import current_results, incremental, progress, streaming_sql
from tests.compare import assert_same_rows, duckdb_over


def _split_files(src: str, dest: str, parts: int, reverse: bool) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    paths = []
    os.makedirs(dest, exist_ok=True)
    for i, chunk in enumerate(chunks):
        path = os.path.join(dest, f"part-{i:04d}.parquet")
        paths.append(path)
        pq.write_table(chunk, path)
    return paths


@pytest.fixture(params=["arrival", "reversed"])
def staged_source(request, root, tmp_path):
    folder = os.path.join(root, "odd")
    src = os.path.join(folder, "cons_results.parquet")
    staging = str(tmp_path / "staging")
    files = _split_files(src, staging, 4, request.param == "reversed")
    return folder, files, str(tmp_path)


def _run_in_two_phases(start, spark, files, work):
    """Feed the first half of the files, stop, then the rest, restarting from the checkpoint."""
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    half = len(files) // 2
    for batch in (files[:half], files[half:]):
        for f in batch:
            os.link(f, os.path.join(incoming, os.path.basename(f)))
        start(spark, incoming, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    return table


def test_current_results_stream(spark, staged_source):
    folder, files, work = staged_source
    table = _run_in_two_phases(current_results.start_current_results, spark, files, work)
    got = current_results.read_current_results(spark, table)
    assert_same_rows(got, duckdb_over(folder), streaming_sql.STREAM_CURRENT_RESULTS_SQL)


def test_progress_stream(spark, staged_source):
    folder, files, work = staged_source
    table = _run_in_two_phases(progress.start_progress, spark, files, work)
    got = progress.read_progress(spark, table)
    assert_same_rows(got, duckdb_over(folder), streaming_sql.COUNT_PROGRESS_BY_HOUR_SQL)


def test_replaying_a_stream_changes_nothing(spark, staged_source):
    folder, files, work = staged_source
    table = _run_in_two_phases(current_results.start_current_results, spark, files, work)
    before = sorted(current_results.read_current_results(spark, table).collect())
    # Same checkpoint, no new files: nothing is applied twice.
    current_results.start_current_results(
        spark, os.path.join(work, "incoming"), table, os.path.join(work, "checkpoint")
    ).awaitTermination()
    assert sorted(current_results.read_current_results(spark, table).collect()) == before


@pytest.mark.parametrize("splits", [1, 3])
def test_incremental_fact_refresh_in_any_split(spark, root, tmp_path, splits):
    folder = os.path.join(root, "odd")
    cons_results = Feeds(spark, folder).cons_results
    table = str(tmp_path / "fact")
    cuts = [r[0] for r in cons_results.selectExpr("fetched_at").distinct().orderBy("fetched_at").collect()]
    points = [cuts[len(cuts) * k // splits] for k in range(1, splits)] + [None]
    for until in points:
        incremental.refresh(spark, cons_results, table, until=until)
    # A rerun with nothing new keeps the same version and rows.
    version = incremental.last_commit(spark, table)[0]
    assert incremental.refresh(spark, cons_results, table) == version
    assert_same_rows(incremental.read_fact(spark, table), duckdb_over(folder), streaming_sql.INCREMENTAL_FACT_REFRESH_SQL)


def test_incremental_refresh_rerun_after_failed_commit(spark, root, tmp_path):
    folder = os.path.join(root, "sf0.001")
    cons_results = Feeds(spark, folder).cons_results
    table = str(tmp_path / "fact")
    mid = cons_results.selectExpr("percentile_approx(fetched_at, 0.5)").first()[0]
    incremental.refresh(spark, cons_results, table, until=mid)
    # Simulate a run that wrote its data folders but died before committing.
    spark.range(1).write.mode("overwrite").parquet(os.path.join(table, "v=1", "fact"))
    incremental.refresh(spark, cons_results, table)
    assert_same_rows(incremental.read_fact(spark, table), duckdb_over(folder), streaming_sql.INCREMENTAL_FACT_REFRESH_SQL)
