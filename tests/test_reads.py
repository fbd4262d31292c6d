"""Tests that builds avoid redundant table scans without changing their results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from reeltally.plans import queries
from reeltally.plans.chain import build_layers
from reeltally.plans.gold import merge_gold
from reeltally.plans.silver import clean_movies, flatten_ratings, merge_silver
from reeltally.sources.dataset import Dataset
from reeltally.sources.warehouse import Warehouse
from tests.support import (
    make_bronze_movie_row,
    bronze_movies,
    bronze_revenue,
    counting_jobs,
    make_found_response,
    report,
    collect_row_counts,
    write_dataset,
)

# All reports and responses below are synthetic test data.
NUM_ROWS = 5_000
START_DATE = date(2024, 1, 5)
REPORTS = [
    report(f"r{i}", START_DATE + timedelta(i % 9), "Mill", i) for i in range(NUM_ROWS)
]


def count_rows_read(spark, action):
    """Call `action` and return the number of rows Spark reads from storage while it runs."""
    with counting_jobs(spark) as job_ids:
        action()
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long sessions evict skipped stages first. Those read no rows, so they are safe to ignore.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in retained_stage_ids
    )


@pytest.fixture
def reported(spark, warehouse):
    """Return a warehouse with all reports in one file, so a null-ID filter cannot skip it."""
    reports = [
        *REPORTS,
        report(None, START_DATE, "Mill", 1),
        report("waiting", START_DATE, "Ash", 1),
    ]
    warehouse.bronze_revenue.append(bronze_revenue(spark, *reports).coalesce(1))
    return warehouse


def test_initial_gold_merge_scans_reports_once_for_both_dimensions(spark, reported):
    reported.bronze_movies.append(
        bronze_movies(spark, make_bronze_movie_row("Mill", make_found_response("tt5")))
    )
    merge_silver(reported)
    assert (
        2 * NUM_ROWS
        < count_rows_read(spark, lambda: merge_gold(reported))
        < 3 * NUM_ROWS
    )
    assert reported.fact_revenue.read().count() == NUM_ROWS + 1


def test_incremental_gold_merge_scans_existing_reports_once(spark, reported):
    build_layers(reported)
    reported.bronze_movies.append(
        bronze_movies(spark, make_bronze_movie_row("Ash", make_found_response("tt1")))
    )
    merge_silver(reported)
    assert (
        NUM_ROWS < count_rows_read(spark, lambda: merge_gold(reported)) < 1.1 * NUM_ROWS
    )
    assert collect_row_counts(reported.fact_revenue.read(), "revenue_id") == {
        ("waiting",): 1
    }


def test_late_arriving_metadata_handles_null_and_duplicate_ids_and_null_distributors(
    any_size, tmp_path
):
    warehouse = Warehouse(any_size, str(tmp_path))
    first_batch = [
        report("r1", "2024-01-01", "Mill", 1),
        report(None, "2024-01-01", "Mill", 2),
        report("r1", "1969-12-31", "Ash", 3, distributor="Early"),
        report(None, "2024-01-03", "Ash", 4),
        *[report("r2", "2024-01-03", "Ash", 5, distributor="Other")] * 2,
        report(None, "2024-01-04", "Unknown", 6),
        report("r3", "2024-01-05", " ", 7, distributor=""),
    ]
    second_batch = [report(None, "2024-01-06", "Ash", 8, distributor="Late")]
    late_responses = [
        make_bronze_movie_row("ash", make_found_response("tt1")),
        make_bronze_movie_row("", make_found_response("tt2")),
        make_bronze_movie_row(None, make_found_response("tt3")),
    ]
    for reports, responses in (
        (first_batch, [make_bronze_movie_row("Mill", make_found_response("tt5"))]),
        (second_batch, late_responses),
    ):
        warehouse.bronze_revenue.append(bronze_revenue(any_size, *reports))
        warehouse.bronze_movies.append(bronze_movies(any_size, *responses))
        build_layers(warehouse)

    facts = collect_row_counts(warehouse.fact_revenue.read(), "revenue")
    assert facts == {(1,): 1, (2,): 3, (4,): 2, (5,): 2, (7,): 1, (8,): 1}
    movies = collect_row_counts(warehouse.dim_movie.read(), "imdb_id", "distributor")
    assert movies == Counter(
        [("tt5", None), ("tt1", "Early"), ("tt2", ""), ("tt3", None)]
    )
    date_keys = sorted(row.date_key for row in warehouse.dim_date.read().collect())
    assert date_keys == [19691231, 20240101, 20240103, 20240105, 20240106]


def test_pipeline_restart_counts_each_stored_row_once(spark, tmp_path):
    folder = write_dataset(
        tmp_path,
        bronze_revenue=[*REPORTS, REPORTS[0], report(None, START_DATE, "Mill", 1)],
        bronze_movies=[make_bronze_movie_row("Mill", make_found_response("tt5"))],
    )
    row_counts_df = queries.full_chain_restart(spark, folder)
    num_rows_read = count_rows_read(spark, row_counts_df.collect)
    rows = sorted(row_counts_df.collect())
    assert num_rows_read == sum(row.row_count for row in rows if row.run_no == 3)

    def get_row_counts(table_name):
        return [row.row_count for row in rows if row.table_name == table_name]

    assert get_row_counts("bronze_revenue") == [NUM_ROWS + 2] * 3
    assert get_row_counts("silver_revenue") == [
        NUM_ROWS + 2,
        NUM_ROWS + 3,
        NUM_ROWS + 4,
    ]
    assert get_row_counts("fact_revenue") == [NUM_ROWS + 2, NUM_ROWS + 4, NUM_ROWS + 7]
    assert get_row_counts("silver_ratings") == [0] * 3


@pytest.fixture
def exported(spark, tmp_path):
    """Return responses parsed from JSON text, including duplicates and deliberately malformed ones."""
    rated_body = make_found_response(
        "tt5", Title="Mill", Ratings=[{"Source": "A", "Value": "7/10"}, {"Value": 5}]
    )
    numeric_body = '{"Response": "True", "imdbID": 7, "Year": 2000, "Year": 1e3, "imdbRating": 7.50}'
    bodies = [
        rated_body,
        rated_body,
        numeric_body,
        make_found_response(None),
        make_found_response("tt1", Ratings=None),
        "{",
        "[]",
        "",
        None,
    ]
    responses = [
        *(make_bronze_movie_row("Mill", body) for body in bodies),
        make_bronze_movie_row(None, make_found_response("tt2")),
    ]
    return Dataset(
        spark, write_dataset(tmp_path, bronze_movies=responses)
    ).bronze_movies()


def test_initial_silver_merge_evaluates_source_responses_once(spark, exported):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf
    def count_calls(title):
        call_count.add(1)
        return title

    responses_df = exported.withColumn(
        "title", count_calls.asNondeterministic()("title")
    )
    merge_silver(
        Warehouse.in_scratch(spark, movies=[responses_df.filter("title = 'Mill'")])
    )
    assert call_count.value == exported.count()


def test_shared_response_scan_matches_per_table_results(spark, exported):
    warehouse = Warehouse.in_scratch(spark, movies=[exported])
    merge_silver(warehouse, "first")
    assert count_rows_read(spark, lambda: merge_silver(warehouse, "first")) == 0
    transforms = {
        warehouse.silver_movies: clean_movies,
        warehouse.silver_ratings: flatten_ratings,
    }
    for table, transform in transforms.items():
        assert (
            collect_row_counts(table.read().drop("silver_loaded_at"))
            == collect_row_counts(transform(exported))
            != {}
        )
