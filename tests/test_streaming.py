"""Streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import gzip
import os
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reeltally.definitions import load_definition
from reeltally.plans import current
from reeltally.plans.ingest import load_revenue_files
from reeltally.sources.dataset import Dataset
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming import aggregates, bronze, feed, layers
from reeltally.streaming.backfill import split_into_chunks
from reeltally.streaming.job import StaleStreamError, StreamJob
from tests.support import (
    SimulatedCrash,
    make_bronze_movie_row,
    assert_matches_sql,
    bronze_movies,
    bronze_revenue,
    get_executed_plan,
    make_found_response,
    corrupt_files,
    report,
    collect_row_counts,
    create_session,
    stopping_before,
    write_csv,
)


def crash_before_checkpoint(job):
    """Crash the job after it writes a batch but before the checkpoint commit, forcing a replay."""

    def store_and_crash(batch_df, label):
        job.store(batch_df, label)
        raise SimulatedCrash("stored")

    with pytest.raises(StreamingQueryException, match="stored"):
        replace(job, store=store_and_crash).catch_up()


def run_batches_with_crashes(job, sink, batches_by_source):
    """Run three batches, crashing before the second's final write and after the third's."""
    for batch_index, batches in enumerate(zip(*batches_by_source.values())):
        for source, batch_df in zip(batches_by_source, batches):
            source.append(batch_df)
        if batch_index == 1:
            with stopping_before(
                getattr(sink, "storage", sink), StreamingQueryException
            ):
                job.catch_up()
        elif batch_index == 2:
            crash_before_checkpoint(job)
        job.catch_up()


def split_into_unordered_batches(df):
    return [
        df.filter(f"pmod(hash(title, loaded_at), 3) = {bucket}") for bucket in range(3)
    ]


@pytest.fixture
def data(spark, awkward):
    return Dataset(spark, awkward)


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("stream_movie_ranking", aggregates.ranking_job, aggregates.live_ranking),
        (
            "stream_theatrical_runs",
            aggregates.theatrical_runs_job,
            aggregates.theatrical_runs,
        ),
        (
            "stream_weekly_distributor_revenue",
            aggregates.weekly_revenue_job,
            aggregates.weekly_revenue,
        ),
        ("silver_revenue_upsert", layers.current_revenue_job, current.current_revenue),
    ],
)
def test_revenue_streams_recover_from_crashes(data, warehouse, name, job, table):
    warehouse.bronze_movies.append(data.bronze_movies())
    batches_by_source = {
        warehouse.bronze_revenue: split_into_unordered_batches(data.bronze_revenue())
    }
    run_batches_with_crashes(job(warehouse), table(warehouse), batches_by_source)
    assert_matches_sql(table(warehouse).read(), load_definition(name), data.folder)


def test_current_movies_job_recovers_from_crashes(data, warehouse):
    batches_by_source = {
        warehouse.bronze_movies: split_into_unordered_batches(data.bronze_movies())
    }
    table = current.current_movies(warehouse)
    run_batches_with_crashes(
        layers.current_movies_job(warehouse), table, batches_by_source
    )
    assert_matches_sql(
        table.read(), load_definition("dim_movie_upsert"), data.folder, ["movie_key"]
    )
    assert set(collect_row_counts(table.read(), "movie_key").values()) == {1}


def test_fact_feed_recovers_from_crashes(data, warehouse):
    warehouse.bronze_movies.append(data.bronze_movies())
    batches_by_source = {
        warehouse.bronze_revenue: split_into_unordered_batches(data.bronze_revenue())
    }
    run_batches_with_crashes(
        feed.fact_feed_job(warehouse), feed.fed_facts(warehouse), batches_by_source
    )
    for status, table in [("fact", feed.fed_facts), ("parked", feed.parked_reports)]:
        expected_sql = (
            f"SELECT * EXCLUDE (status) FROM ({load_definition('stream_fact_feed')})"
        )
        expected_sql += f" WHERE status = '{status}'"
        assert_matches_sql(table(warehouse).read(), expected_sql, data.folder)


def test_stream_stream_join_recovers_from_crashes(data, warehouse):
    batches_by_source = {
        warehouse.bronze_revenue: split_into_unordered_batches(data.bronze_revenue()),
        warehouse.bronze_movies: split_into_unordered_batches(data.bronze_movies()),
    }
    table = layers.enriched_reports(warehouse)
    run_batches_with_crashes(layers.enrichment_job(warehouse), table, batches_by_source)
    assert_matches_sql(
        table.read(), load_definition("stream_late_metadata_join"), data.folder
    )


def test_first_delivery_job_recovers_from_crashes(data, warehouse):
    batches_by_source = {
        warehouse.bronze_revenue: split_into_chunks(
            data.bronze_revenue(), "loaded_at", 3
        )
    }
    table = layers.first_deliveries(warehouse)
    run_batches_with_crashes(
        layers.first_delivery_job(warehouse), table, batches_by_source
    )
    assert_matches_sql(
        table.read(), load_definition("stream_silver_revenue_merge"), data.folder
    )


def test_closed_fetch_runs_stay_closed_across_restarts(data, warehouse):
    batches_by_source = {
        bronze.reply_log(warehouse): split_into_chunks(data.reply_log(), "call_id", 3)
    }
    run_batches_with_crashes(
        bronze.reply_job(warehouse), warehouse.bronze_movies, batches_by_source
    )
    accepted_df = bronze.accepted_calls(warehouse).read()
    assert_matches_sql(accepted_df, load_definition("stream_reply_accept"), data.folder)
    stored_df = warehouse.bronze_movies.read().selectExpr(
        "title", "response:imdbID::string"
    )
    assert collect_row_counts(stored_df) == collect_row_counts(
        accepted_df, "title", "imdb_id"
    )


def test_csv_stream_loads_files_once_and_shares_batch_load_history(warehouse, uploads):
    write_csv(uploads.path, "batch.csv", "r0,2024-01-05,A,1")
    load_revenue_files(warehouse, uploads)
    job = bronze.csv_load_job(warehouse, uploads)
    write_csv(uploads.path, "2024/first.csv", "r1,2024-01-05,A,1", "r2,no date,A,1")
    with stopping_before(warehouse.bronze_revenue, StreamingQueryException):
        job.catch_up()
    os.utime(
        write_csv(uploads.path, "dated long ago.csv", "r3,2024-01-05,A,1"), (1e9, 1e9)
    )
    job.catch_up()

    assert load_revenue_files(warehouse, uploads).files_read == 0
    assert collect_row_counts(warehouse.bronze_revenue.read(), "id") == Counter(
        [("r0",), ("r1",), ("r3",)]
    )
    assert collect_row_counts(warehouse.quarantine.read(), "record.id") == Counter(
        [("r2",)]
    )


def test_csv_stream_skips_processed_files_and_splits_large_files(
    spark, warehouse, uploads
):
    small_partition_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "200"}
    )
    source = replace(uploads, spark=small_partition_session, split_above=500)
    job = bronze.csv_load_job(
        Warehouse(small_partition_session, warehouse.root), source
    )
    processed_file = Path(uploads.path, "earlier.csv.gz")
    processed_file.write_bytes(gzip.compress(b"header\nr0,2024-01-05,A,1\n"))
    job.catch_up()

    corrupt_files(processed_file)
    write_csv(uploads.path, "large 100%.csv", *['r1,2024-01-05,"Two\nLines",1'] * 100)
    job.catch_up()
    assert collect_row_counts(warehouse.bronze_revenue.read(), "title") == {
        ("A",): 1,
        ("Two\nLines",): 100,
    }


def test_bronze_reset_does_not_double_count_stream_totals(warehouse, uploads):
    def create_jobs():
        return bronze.csv_load_job(warehouse, uploads), aggregates.weekly_revenue_job(
            warehouse
        )

    write_csv(uploads.path, "week.csv", "r1,2024-01-05,A,10")
    for job in create_jobs():
        job.catch_up()
    warehouse.reset("bronze")
    for job in create_jobs():
        with pytest.raises(StaleStreamError):
            job.catch_up()
        job.start_over()
        job.catch_up()
    assert collect_row_counts(
        aggregates.weekly_revenue(warehouse).read(), "total_revenue"
    ) == {(10,): 1}


def test_stream_rejects_source_with_inherited_rows(data):
    with pytest.raises(ValueError, match="inherits"):
        aggregates.weekly_revenue_job(data.warehouse())


def test_parked_reports_are_released_exactly_once_across_crashes(spark, warehouse):
    def ingest_reports(*titles):
        reports = (report(None, "2024-01-05", title, 1) for title in titles)
        warehouse.bronze_revenue.append(bronze_revenue(spark, *reports))
        feed.fact_feed_job(warehouse).catch_up()

    def add_movie_metadata(title):
        warehouse.bronze_movies.append(
            bronze_movies(
                spark, make_bronze_movie_row(title, make_found_response(title))
            )
        )

    facts = feed.fed_facts(warehouse)
    parked = feed.parked_reports(warehouse)
    with stopping_before(facts, StreamingQueryException):
        ingest_reports("A", "A", "B", "C")
    add_movie_metadata("A")
    ingest_reports("A")
    with stopping_before(parked):
        feed.release_parked(warehouse)
    ingest_reports("B")
    add_movie_metadata("B")
    for _ in range(2):
        feed.release_parked(warehouse)
        assert collect_row_counts(facts.read(), "imdb_id") == {("A",): 3, ("B",): 2}
        assert collect_row_counts(parked.read(), "title_jk") == {("C",): 1}


def test_late_report_merges_two_theatrical_runs_in_active_stream(spark, warehouse):
    def ingest_and_collect_runs(*days):
        reports = (report("r", day, "A", 1) for day in days)
        warehouse.bronze_revenue.append(bronze_revenue(spark, *reports))
        query.processAllAvailable()
        return collect_row_counts(
            aggregates.theatrical_runs(warehouse).read(), "first_date", "reports"
        )

    first_date = date(2024, 1, 1)
    last_date = date(2024, 2, 26)
    query = aggregates.theatrical_runs_job(warehouse).keep_running("100 milliseconds")
    try:
        assert ingest_and_collect_runs(first_date, last_date) == Counter(
            [(first_date, 1), (last_date, 1)]
        )
        assert ingest_and_collect_runs(date(2024, 1, 29)) == Counter([(first_date, 3)])
    finally:
        query.stop()


def test_micro_batch_joins_use_adaptive_query_execution(spark, warehouse):
    warehouse.bronze_revenue.append(
        bronze_revenue(spark, report("r", "2024-01-01", "A", 1))
    )
    plans = []

    def capture_join_plan(batch_df, label):
        plans.append(
            get_executed_plan(batch_df.join(warehouse.bronze_revenue.read(), "title"))
        )

    StreamJob(
        warehouse, "plans", warehouse.bronze_revenue.read_stream(), capture_join_plan
    ).catch_up()
    assert "AdaptiveSparkPlan" in plans[0]
