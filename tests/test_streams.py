"""Tests that streams match batch results regardless of arrival order, batch size or restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from shelfwise.operators.popularity import item_stats
from shelfwise.plans import preparation_sql, streams_sql
from shelfwise.sources import files
from shelfwise.sources.schemas import TABLES
from shelfwise.sources.stored_table import VersionedTable
from shelfwise.sources.tables import Tables
from shelfwise.streaming import deliveries, live_lists, ratings, requests
from tests import awkward_tables
from tests.support import assert_tables_equal, rows, run_sql
from tests.test_fitted_queries import assert_live_recommendations

# Job factories. Each takes the static tables, a function that opens a stream, and the job path.
JOBS = {
    "ingest_raw_ratings": lambda t, s, path: deliveries.ingest(s("raw_ratings"), path),
    "prepare_ratings": lambda t, s, path: deliveries.prepare(
        s("raw_ratings"), t["raw_books"], path
    ),
    "book_stats": lambda t, s, path: ratings.book_stats(
        s("rating_events"), t["book_ratings"], path
    ),
    "daily_popular_books": lambda t, s, path: ratings.daily_popular_books(
        s("rating_events"), path
    ),
    "latest_ratings": lambda t, s, path: ratings.latest_ratings(
        s("rating_events"), path
    ),
    "model_error": lambda t, s, path: ratings.model_error(
        s("rating_events"), t.model(), path
    ),
    "user_requests": lambda t, s, path: requests.answer_user_requests(
        s("user_requests"), t["exported_recs"], path
    ),
    "search_targets": lambda t, s, path: requests.answer_searches(
        s("search_requests"), item_stats(t["book_ratings"]), path
    ),
    "recommendation_uptake": lambda t, s, path: requests.recommendation_uptake(
        s("user_requests"), s("rating_events"), t["exported_recs"], path
    ),
    "live_recommendations": lambda t, s, path: live_lists.live_recommendations(
        s("rating_events"), t["book_ratings"], t["book_factors"], path
    ),
}
STREAMED_TABLES = ("raw_ratings", "rating_events", "user_requests", "search_requests")
# The job is run and its output checked after each of these fractions of the rows has arrived.
CUMULATIVE_FRACTIONS = (0.35, 0.45, 1.0)


def deliver_in_batches(spark, job_name, base_dir):
    """Feed shuffled batches to a job, yielding its output and an input snapshot path after each."""
    records = awkward_tables.build()
    for table in STREAMED_TABLES:
        random.Random(job_name).shuffle(records[table])
        (base_dir / table).mkdir()

    def run_job(tables):
        def read_stream(table):
            return spark.readStream.schema(TABLES[table]).parquet(f"{base_dir}/{table}")

        return JOBS[job_name](tables, read_stream, f"{base_dir}/job").catch_up()

    for batch_id, (start, stop) in enumerate(
        zip((0, *CUMULATIVE_FRACTIONS), CUMULATIVE_FRACTIONS)
    ):
        snapshot = dict(records)
        for table in STREAMED_TABLES:
            snapshot[table] = records[table][: int(stop * len(records[table]))]
            batch = snapshot[table][int(start * len(records[table])) :]
            awkward_tables.write_parquet_file(
                base_dir / table / f"{batch_id}.parquet", table, batch
            )
        snapshot_dir = base_dir / f"so-far-{batch_id}"
        snapshot_dir.mkdir()
        awkward_tables.write(snapshot_dir, snapshot)
        while True:
            try:
                output = run_job(Tables(spark, snapshot_dir)).toArrow()
                break
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
        yield output, snapshot_dir
        if batch_id == 1:
            # Simulate a crash after the output is written but before the checkpoint commit.
            for commit_file in (base_dir / "job/checkpoint/commits").glob(
                f"*{batch_id}*"
            ):
                commit_file.unlink()


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Run all jobs concurrently, failing each once before every commit of its second batch."""
    original_write_note = files.write_note
    failed_paths = set()

    def write_with_injected_failure(session, path, note):
        if f"/{2:012d}/" in path and path not in failed_paths:
            failed_paths.add(path)
            raise InterruptedError("stopped by the test")
        original_write_note(session, path, note)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(5) as pool:
        patch.setattr(files, "write_note", write_with_injected_failure)
        futures = {
            name: pool.submit(
                list, deliver_in_batches(spark, name, tmp_path_factory.mktemp(name))
            )
            for name in JOBS
        }
    assert failed_paths
    return futures


def test_live_recommendations_reflect_ratings_after_each_micro_batch(runs):
    for output, snapshot_dir in runs["live_recommendations"].result():
        assert_live_recommendations(
            output.to_pandas(), lambda sql: run_sql(snapshot_dir, sql).to_pandas()
        )


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name != "live_recommendations"]
)
def test_output_matches_batch_query_after_each_micro_batch(runs, name):
    for output, snapshot_dir in runs[name].result():
        expected = run_sql(snapshot_dir, getattr(streams_sql, f"STREAM_{name.upper()}"))
        assert len(expected)
        assert_tables_equal(output.select(expected.column_names), expected)


def test_invalid_rows_are_quarantined_unchanged_exactly_once(spark, runs):
    _, snapshot_dir = runs["ingest_raw_ratings"].result()[-1]
    expected = run_sql(
        snapshot_dir,
        f"""SELECT raw_ratings.*, status, NULL FROM ({preparation_sql.INGEST_RAW_RATINGS})
        JOIN raw_ratings USING (src_order) WHERE status NOT IN ('clean', 'implicit') ORDER BY 1""",
    )
    quarantine = VersionedTable(
        spark, f"{snapshot_dir.parent}/job/quarantine", deliveries.QUARANTINE_SCHEMA
    )
    assert rows(quarantine.read()) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]


def test_running_job_picks_up_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    events_df = files.stream_reader(spark, TABLES["rating_events"]).parquet(
        str(landing_dir)
    )
    job = ratings.latest_ratings(events_df, f"{tmp_path}/job")
    query = job.start("100 milliseconds")
    try:
        for event_id, day, rating in [(1, 2, 9.0), (2, 1, 3.0)]:
            event = (event_id, datetime(2026, 3, day), 7, 5, rating, None)
            awkward_tables.write_parquet_file(
                tmp_path / "next", "rating_events", [event] * 3
            )
            (tmp_path / "next").rename(landing_dir / f"{event_id}.parquet")
            query.processAllAvailable()
            assert rows(job.result()) == [(7, 5, 1, 9.0, event_id)]
    finally:
        query.stop()
