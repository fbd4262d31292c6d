"""Tests for incremental silver and gold merges, recovery from interruptions and resets."""

from collections import Counter
from pathlib import Path

import pytest

from reeltally.definitions import load_definition
from reeltally.plans import queries
from reeltally.plans.chain import build_layers
from reeltally.plans.current import (
    current_movies,
    current_revenue,
    revenue_without_id_table,
    upsert_movies,
    upsert_revenue,
)
from reeltally.plans.gold import (
    RANKING_VIEW,
    merge_gold,
    ranking_view,
    get_stored_facts,
)
from reeltally.plans.ingest import load_revenue_files
from reeltally.plans.repair import repair_quarantine
from reeltally.plans.restatement import restate_rewritten_files
from reeltally.plans.silver import ENRICHED_VIEW, enriched_view, merge_silver
from reeltally.reports.market import compute_market_shares
from reeltally.reports.periods import build_weekday_profile
from reeltally.sources.dataset import Dataset
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.warehouse import BRONZE_TABLES, LAYER_TABLES, Warehouse
from tests.brute_force import InMemoryWarehouse, parse_json_object
from tests.support import (
    make_bronze_movie_row,
    assert_matches_sql,
    bronze_movies,
    bronze_revenue,
    connect_duckdb,
    counting_jobs,
    make_found_response,
    corrupt_files,
    report,
    collect_row_counts,
    stopping_before,
    write_csv,
)

REPORT_DATE = "2024-01-05"


@pytest.fixture
def loaded(spark, warehouse):
    matched = [
        report("r1", REPORT_DATE, "Mill", 10),
        report(None, REPORT_DATE, "Mill", 1),
    ]
    warehouse.bronze_revenue.append(
        bronze_revenue(spark, *matched, report("r2", REPORT_DATE, "Ash", 5))
    )
    warehouse.bronze_movies.append(
        bronze_movies(spark, make_bronze_movie_row(" MILL", make_found_response("tt5")))
    )
    return warehouse


def load_list_warehouse(folder):
    conn = connect_duckdb(folder)
    return InMemoryWarehouse(
        conn.sql(
            "SELECT id, report_date, title, revenue FROM bronze_revenue"
        ).fetchall(),
        conn.sql("SELECT title, response FROM bronze_movies").fetchall(),
        conn.sql("FROM service_replies").fetchall(),
    )


def test_second_run_is_insert_only_and_reset_allows_full_rebuild(spark, loaded):
    build_layers(loaded)
    initial_facts = collect_row_counts(loaded.fact_revenue.read())
    correction = report("r1", REPORT_DATE, "Mill", 99, distributor="Late")
    loaded.bronze_revenue.append(bronze_revenue(spark, correction))
    loaded.bronze_movies.append(
        bronze_movies(spark, make_bronze_movie_row("Ash", make_found_response("tt1")))
    )
    build_layers(loaded)

    facts_df = loaded.fact_revenue.read()
    movies_df = loaded.dim_movie.read()
    assert collect_row_counts(facts_df) > initial_facts
    assert collect_row_counts(facts_df, "revenue_id", "revenue") == {
        ("r1", 10): 1,
        ("r2", 5): 1,
        (None, 1): 3,
    }
    assert len(collect_row_counts(facts_df, "gold_loaded_at")) == 2
    for table in (loaded.silver_revenue, loaded.silver_movies):
        assert (
            len(collect_row_counts(table.read().select("silver_loaded_at").dropna()))
            == 2
        )
    assert collect_row_counts(movies_df, "movie_key", "imdb_id") == Counter(
        [(1, "tt5"), (2, "tt1")]
    )
    assert movies_df.filter("gold_loaded_at = gold_updated_at").count() == 2
    ranking = collect_row_counts(
        spark.table(RANKING_VIEW), "revenue_rank", "title", "total_revenue"
    )
    assert ranking == Counter([(1, "MILL", 13), (2, "Ash", 5)])
    assert spark.table(ENRICHED_VIEW).count() == 4

    loaded.reset()
    build_layers(loaded)
    rebuilt = collect_row_counts(
        loaded.dim_movie.read(), "movie_key", "imdb_id", "distributor"
    )
    assert rebuilt == Counter([(1, "tt1", None), (2, "tt5", "Late")])


def test_interrupted_build_keeps_committed_merges_and_resumes_on_rerun(loaded):
    for table in (loaded.silver_movies, loaded.fact_revenue):
        with stopping_before(table):
            build_layers(loaded, "nightly")
        assert loaded.silver_revenue.read().count() == 3
    movies = collect_row_counts(loaded.dim_movie.read())

    build_layers(loaded, "nightly")
    assert collect_row_counts(loaded.dim_movie.read()) == movies
    assert collect_row_counts(loaded.fact_revenue.read(), "revenue_id") == Counter(
        [("r1",), (None,)]
    )


def test_build_skips_already_merged_bronze_batches(spark, loaded):
    build_layers(loaded)
    for table in (loaded.bronze_revenue, loaded.bronze_movies):
        corrupt_files(*Path(table.path).rglob("*.parquet"))
    loaded.bronze_movies.append(
        bronze_movies(spark, make_bronze_movie_row("Ash", make_found_response("tt1")))
    )
    assert collect_row_counts(build_layers(loaded), "total_revenue") == Counter(
        [(13,), (5,)]
    )


def test_build_without_new_input_skips_fact_reads_and_dimension_writes(loaded):
    build_layers(loaded)
    corrupt_files(*Path(loaded.fact_revenue.path).rglob("*.parquet"))
    merge_gold(loaded, "idle")
    assert collect_row_counts(loaded.fact_revenue.added("idle"), "revenue_id") == {
        (None,): 1
    }
    assert len(loaded.dim_movie.labels()) == len(loaded.dim_date.labels()) == 1


def test_views_are_lazy_outlive_scratch_scope_and_reflect_table_changes(large, loaded):
    views = [
        make_view(Warehouse(large, loaded.root))
        for make_view in (enriched_view, ranking_view)
    ]
    build_layers(loaded)
    with counting_jobs(large) as jobs, scratch_scope(large):
        for view in views:
            view.register()
    assert jobs == []
    assert [large.table(view.name).count() for view in views] == [2, 1]
    loaded.reset()
    assert all(view.read().isEmpty() for view in views)


def test_restatement_replaces_file_rows_exactly_once_despite_interruptions(
    spark, warehouse, uploads
):
    warehouse.bronze_movies.append(
        bronze_movies(spark, make_bronze_movie_row("Mill", make_found_response("tt5")))
    )
    write_csv(uploads.path, "other.csv", f"r1,{REPORT_DATE},Mill,1")
    write_csv(
        uploads.path,
        "week.csv",
        f"r1,{REPORT_DATE},Mill,10",
        f"r2,{REPORT_DATE},Mill,$20",
    )
    load_revenue_files(warehouse, uploads)
    build_layers(warehouse)
    movies = collect_row_counts(warehouse.dim_movie.read())

    write_csv(uploads.path, "week.csv", "r1,2024-02-01,Mill,300")
    write_csv(uploads.path, "new.csv", f"r3,{REPORT_DATE},Mill,4000")
    for table in (
        warehouse.bronze_revenue,
        warehouse.silver_revenue,
        warehouse.fact_revenue,
    ):
        with stopping_before(table):
            restate_rewritten_files(warehouse, uploads)
    restate_rewritten_files(warehouse, uploads)
    facts = collect_row_counts(warehouse.fact_revenue.read())
    assert sorted(fact[1:4] for fact in facts) == [(20240105, 1, 1), (20240201, 1, 300)]
    assert collect_row_counts(warehouse.dim_movie.read()) == movies

    assert restate_rewritten_files(warehouse, uploads) == []
    assert collect_row_counts(warehouse.fact_revenue.read()) == facts
    assert repair_quarantine(warehouse).isEmpty()
    assert load_revenue_files(warehouse, uploads).files_read == 1
    assert collect_row_counts(build_layers(warehouse), "total_revenue") == {(4301,): 1}


def test_incremental_merges_match_full_merges_when_gold_lags_silver(
    spark, awkward, warehouse
):
    conn = connect_duckdb(awkward)
    reports, responses = (conn.sql(f"FROM {name}").fetchall() for name in BRONZE_TABLES)
    reference = InMemoryWarehouse([], [], [])
    for batch_index, with_gold in enumerate([True, False, True, True]):
        warehouse.bronze_revenue.append(bronze_revenue(spark, *reports[batch_index::4]))
        warehouse.bronze_movies.append(bronze_movies(spark, *responses[batch_index::4]))
        reference.revenue += [row[:4] for row in reports[batch_index::4]]
        reference.movies += [
            (title, body) for title, _, body, _ in responses[batch_index::4]
        ]
        merge_silver(warehouse)
        reference.merge_silver()
        if with_gold:
            merge_gold(warehouse)
            reference.merge_gold()
    assert dict(warehouse.row_counts(LAYER_TABLES).collect()) == reference.sizes()
    facts_df = warehouse.fact_revenue.read().join(warehouse.dim_date.read(), "date_key")
    assert collect_row_counts(facts_df, "revenue_id", "full_date") == Counter(
        reference.layers["fact_revenue"]
    )


def test_revenue_upserts_are_order_independent_and_idempotent(spark, warehouse):
    newer = [
        report("r1", REPORT_DATE, "Mill", 7, loaded="2024-03-01"),
        report(None, REPORT_DATE, "Mill", 1),
    ]
    older = [report("r1", REPORT_DATE, "Mill", 10, loaded="2024-02-01")]
    incomplete = [report("r1", None, "Mill", 99, loaded="2024-04-01")]
    for batch in (newer, older, older + incomplete):
        upsert_revenue(warehouse, bronze_revenue(spark, *batch))
    (row,) = current_revenue(warehouse).read().collect()
    assert (row.revenue, row.first_loaded_at.month, row.updated_at.month) == (7, 2, 3)
    assert collect_row_counts(
        revenue_without_id_table(warehouse).read(), "revenue"
    ) == {(1,): 1}


def test_movie_upsert_preserves_surrogate_key(spark, warehouse):
    upsert_movies(
        warehouse,
        bronze_movies(
            spark,
            make_bronze_movie_row("Mill", make_found_response("tt5", Metascore="50")),
        ),
    )
    updated_row = make_bronze_movie_row(
        "Mill", make_found_response("tt5", Metascore="60"), loaded="2024-01-01"
    )
    upsert_movies(
        warehouse,
        bronze_movies(
            spark, updated_row, make_bronze_movie_row("Ash", make_found_response("tt1"))
        ),
    )
    movies = collect_row_counts(
        current_movies(warehouse).read(), "movie_key", "imdb_id", "metascore"
    )
    assert movies == Counter([(1, "tt5", 60), (2, "tt1", None)])


@pytest.mark.parametrize("query", [queries.dim_movie_build, queries.dim_movie_upsert])
def test_movie_keys_are_sequential_from_one_and_stable_at_any_scale(
    spark, large, awkward, query
):
    movies = query(spark, awkward).collect()
    assert sorted(movie.movie_key for movie in movies) == list(
        range(1, len(movies) + 1)
    )
    assert Counter(query(large, awkward).collect()) == Counter(movies)


def test_reports_on_stored_star_schema_match_sql_definitions(spark, awkward):
    warehouse = Dataset(spark, awkward).warehouse()
    build_layers(warehouse)
    star = get_stored_facts(warehouse)
    dates_df = warehouse.dim_date.read()
    joined_df = star.facts.join(star.dim_movie, "movie_key").join(dates_df, "date_key")
    assert joined_df.count() == star.facts.count()
    assert_matches_sql(
        build_weekday_profile(star), load_definition("weekday_revenue_profile"), awkward
    )
    assert_matches_sql(
        compute_market_shares(star),
        load_definition("distributor_market_share"),
        awkward,
    )


def test_resumed_fetches_match_in_memory_reference(spark, folder):
    reference = load_list_warehouse(folder)
    expected = []
    for run_no in range(
        1, max((reply[1] for reply in reference.replies), default=1) + 1
    ):
        previous_count = len(reference.movies)
        outcome = reference.fetch(run_no)
        new_movies = reference.movies[previous_count:]
        expected += [
            (title, run_no, parse_json_object(body).get("imdbID"))
            for title, body in new_movies
        ]
        if outcome == "completed":
            break
    assert collect_row_counts(queries.metadata_fetch_resume(spark, folder)) == Counter(
        expected
    )


def test_pipeline_restart_matches_in_memory_reference(spark, awkward):
    reference = load_list_warehouse(awkward)
    uploaded = (
        connect_duckdb(awkward).sql(load_definition("revenue_csv_load")).fetchall()
    )
    reference.revenue += [row[:4] for row in uploaded]
    expected = []
    for run_no, outcome in enumerate(["stopped", "failed", "completed"], start=1):
        assert reference.fetch(run_no) == outcome
        if outcome != "failed":
            reference.merge_silver()
            reference.merge_gold()
        expected += [
            (run_no, name, reference.sizes()[name], outcome) for name in LAYER_TABLES
        ]
    assert collect_row_counts(queries.full_chain_restart(spark, awkward)) == Counter(
        expected
    )
