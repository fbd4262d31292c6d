"""Entry points that run the layer jobs on a dataset folder and return their output.

Jobs that write data get a new warehouse in the shared scratch folder. Jobs that demonstrate
incremental loading run twice: on the data before ``cutoff``, then on the full dataset.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.measures import total_or_zero
from reeltally.operators.joins import union_by_name
from reeltally.plans import (
    current,
    dimensions,
    fetch,
    gold,
    ingest,
    ranking,
    replies,
    silver,
)
from reeltally.plans.chain import build_layers, run_pipeline
from reeltally.plans.repair import repair_quarantine
from reeltally.plans.restatement import restate_rewritten_files
from reeltally.plans.totals import DerivedFacts
from reeltally.sources.archive import restore_uploads
from reeltally.sources.dataset import Dataset, split_at_cutoff
from reeltally.sources.scratch import new_scratch_path
from reeltally.sources.service import RecordedService
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import (
    GOLD_TABLES,
    LAYER_TABLES,
    SILVER_TABLES,
    Warehouse,
)

DEFAULT_CUTOFF = "2022-01-01"


def _with_run_no(table: Table) -> DataFrame:
    return union_by_name(
        table.added(label).withColumn("run_no", F.lit(int(label)))
        for label in table.labels()
    )


# File ingestion


def _load_csv_files(spark: SparkSession, folder: str) -> ingest.LoadResult:
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.in_scratch(spark, history=[dataset.load_history()])
    return ingest.load_revenue_files(warehouse, restore_uploads(dataset))


def revenue_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load new and rewritten CSV files and return the rows appended to bronze revenue."""
    return _load_csv_files(spark, folder).rows.drop("loaded_at")


def revenue_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files and return the quarantined records with their first invalid field."""
    rejects = _load_csv_files(spark, folder).rejects
    return rejects.select("source_file", "record.id", "bad_column", "bad_value")


def revenue_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files and return each file's load status and record counts."""
    return _load_csv_files(spark, folder).report()


def revenue_csv_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files, repair the recoverable rejects and return the repaired rows."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    ingest.load_revenue_files(warehouse, restore_uploads(dataset))
    return repair_quarantine(warehouse).drop("loaded_at")


# Fetching metadata


def missing_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles that the next metadata fetch will request."""
    dataset = Dataset(spark, folder)
    return fetch.find_titles_without_metadata(
        dataset.bronze_revenue(), dataset.bronze_movies()
    )


def metadata_fetch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch once from the recorded service and return the responses appended to bronze movies."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    run = fetch.fetch_metadata(warehouse, RecordedService(dataset.service_replies()))
    inserted = warehouse.bronze_movies.added(run.label)
    return inserted.selectExpr("title", "imdb_id", "to_json(response) AS response")


def _run_resumable_fetches(
    spark: SparkSession, folder: str
) -> tuple[Warehouse, list[fetch.FetchResult]]:
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    responses = dataset.service_replies()
    (last_run,) = responses.selectExpr("greatest(max(from_run), 1)").first()
    attempts = (RecordedService(responses, run_no) for run_no in range(1, last_run + 1))
    return warehouse, fetch.fetch_until_complete(warehouse, attempts)


def metadata_fetch_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the titles accepted by each fetch run.

    The fetch is retried until a run completes or the recorded responses stop changing.
    """
    warehouse, fetch_results = _run_resumable_fetches(spark, folder)
    return union_by_name(
        warehouse.bronze_movies.added(run.label).selectExpr(
            "title", f"{run_no} AS run_no", "imdb_id"
        )
        for run_no, run in enumerate(fetch_results, start=1)
    )


def metadata_fetch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch with retries and return each run's outcome, counts and service-reported reason."""
    _, fetch_results = _run_resumable_fetches(spark, folder)
    return fetch.build_fetch_report(spark, fetch_results)


def reply_log_accept(spark: SparkSession, folder: str) -> DataFrame:
    """Store the accepted responses of all logged runs and return every call with its verdict."""
    return replies.accept_reply_log(
        Warehouse.in_scratch(spark), Dataset(spark, folder).reply_log()
    )


def reply_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the call counts and outcome of each logged fetch run."""
    return replies.summarize_runs(Dataset(spark, folder).reply_log())


# Silver


def silver_revenue_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete revenue reports with trimmed values and a title join key."""
    return silver.clean_revenue(Dataset(spark, folder).bronze_revenue())


def silver_movies_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid responses into typed movie rows."""
    return silver.clean_movies(Dataset(spark, folder).bronze_movies())


def silver_ratings_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per rating, with its score normalized to a 0-100 scale."""
    return silver.flatten_ratings(Dataset(spark, folder).bronze_movies())


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three silver tables and return the enriched view over them."""
    return silver.build_silver(Dataset(spark, folder).warehouse())


def _build_silver_incrementally(
    spark: SparkSession, folder: str, cutoff: str, name: str
) -> DataFrame:
    for warehouse, label in Dataset(spark, folder).two_runs(cutoff):
        silver.merge_silver(warehouse, label, [name])
    return _with_run_no(warehouse.tables([name])[name]).drop("silver_loaded_at")


def silver_revenue_merge(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return silver revenue after two insert-only merges on id, with each row's run number."""
    return _build_silver_incrementally(spark, folder, cutoff, "silver_revenue")


def silver_movies_merge(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the main columns of silver movies after two insert-only merges on movie id."""
    return _build_silver_incrementally(
        spark, folder, cutoff, "silver_movies"
    ).selectExpr(
        "imdb_id",
        "title",
        "title_jk",
        "released_date",
        *schemas.MOVIE_SCORES.names,
        "run_no",
    )


def silver_ratings_merge(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return silver ratings after two insert-only merges on movie and rating source."""
    return _build_silver_incrementally(spark, folder, cutoff, "silver_ratings")


def silver_revenue_upsert(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the reports in two batches and return the current row for each report id."""
    warehouse = Warehouse.in_scratch(spark)
    for batch in split_at_cutoff(Dataset(spark, folder).bronze_revenue(), cutoff):
        current.upsert_revenue(warehouse, batch)
    return current.current_revenue(warehouse).read()


# Gold


def dim_movie_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the movie dimension: metadata, a surrogate key and one distributor from the reports."""
    movies = silver_movies_clean(spark, folder)
    revenue = silver_revenue_clean(spark, folder)
    responses = Dataset(spark, folder).bronze_movies()
    return dimensions.assign_movie_keys(
        dimensions.build_movie_attributes(movies, revenue), bound=responses
    )


def dim_date_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the dates on which a title with metadata had revenue."""
    movies = silver.get_valid_responses(Dataset(spark, folder).bronze_movies())
    return dimensions.build_dim_date(silver_revenue_clean(spark, folder), movies)


def _join_dim_movie(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    movies = warehouse.dim_movie.read().select("movie_key", "imdb_id", "title")
    return facts.join(movies, "movie_key")


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold and its silver inputs, and return the stored facts with movie id and title."""
    warehouse = Dataset(spark, folder).warehouse()
    silver.merge_silver(warehouse, names=gold.GOLD_INPUTS)
    gold.build_gold(warehouse)
    return _join_dim_movie(warehouse.fact_revenue.read(), warehouse).selectExpr(
        "revenue_id", "date_key", "movie_key", "imdb_id", "title", "revenue", "theaters"
    )


def dim_movie_merge(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the movie dimension after two runs, with stable sequential keys starting at 1."""
    for warehouse, label in Dataset(spark, folder).two_runs(cutoff):
        silver.merge_silver(warehouse, label, gold.GOLD_INPUTS)
        gold.merge_dim_movie(warehouse, label)
    return _with_run_no(warehouse.dim_movie).selectExpr(
        "movie_key", "imdb_id", "title", "distributor", "run_no"
    )


def fact_revenue_merge(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the facts after two runs. The second backfills revenue with late-arriving metadata."""
    for warehouse, label in Dataset(spark, folder).two_runs(cutoff):
        silver.merge_silver(warehouse, label, gold.GOLD_INPUTS)
        gold.merge_gold(warehouse, label)
    return _join_dim_movie(_with_run_no(warehouse.fact_revenue), warehouse).selectExpr(
        "revenue_id", "date_key", "imdb_id", "title", "revenue", "theaters", "run_no"
    )


def dim_movie_upsert(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Upsert the stored responses in two batches and return the current row for each movie."""
    warehouse = Warehouse.in_scratch(spark)
    for batch in split_at_cutoff(Dataset(spark, folder).bronze_movies(), cutoff):
        current.upsert_movies(warehouse, batch)
    return current.current_movies(warehouse).read()


def dim_movie_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each movie's score history with validity periods (SCD Type 2)."""
    warehouse = Dataset(spark, folder).warehouse()
    current.write_score_history(warehouse)
    return current.score_history_table(warehouse).read()


def revenue_scores_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each report to its movie's scores as of the start of the report date."""
    movies = silver.get_valid_responses(Dataset(spark, folder).bronze_movies())
    revenue = silver_revenue_clean(spark, folder)
    history = dim_movie_history(spark, folder)
    return current.join_scores_as_of(revenue, movies, history)


def rewritten_file_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the layers, restate rewritten files and compare each movie's facts before and after."""
    dataset = Dataset(spark, folder)
    warehouse = dataset.warehouse()
    silver.merge_silver(warehouse, names=gold.GOLD_INPUTS)
    gold.merge_gold(warehouse)
    before = warehouse.fact_revenue.read().selectExpr("movie_key", "revenue AS before")
    restate_rewritten_files(warehouse, restore_uploads(dataset))
    after = warehouse.fact_revenue.read().selectExpr("movie_key", "revenue AS after")

    snapshots = ("before", "after")
    per_key = before.unionByName(after, allowMissingColumns=True).groupBy("movie_key")
    per_key = per_key.agg(
        *(F.count(snapshot).alias(f"facts_{snapshot}") for snapshot in snapshots),
        *(F.sum(snapshot).alias(snapshot) for snapshot in snapshots),
    )
    return (
        _join_dim_movie(per_key, warehouse)
        .groupBy("imdb_id")
        .agg(
            *(
                F.sum(f"facts_{snapshot}").alias(f"facts_{snapshot}")
                for snapshot in snapshots
            ),
            *(
                total_or_zero(snapshot).alias(f"revenue_{snapshot}")
                for snapshot in snapshots
            ),
        )
    )


# Rankings


def movie_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all movies by revenue, matching the gold view after a single build."""
    facts = DerivedFacts(
        silver_revenue_clean(spark, folder), silver_movies_clean(spark, folder)
    )
    return ranking.rank_movies(facts)


def movie_ranking_refresh(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare the ranking after the second run with the ranking after the first."""
    rankings = []
    for warehouse, label in Dataset(spark, folder).two_runs(cutoff):
        silver.merge_silver(warehouse, label, gold.GOLD_INPUTS)
        rankings.append(gold.build_gold(warehouse, label))
    return ranking.compare_rankings(current=rankings[1], previous=rankings[0])


def movie_ranking_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Rank movies after deduplicating the reports, keeping the latest version of each."""
    dataset = Dataset(spark, folder)
    return ranking.rank_without_double_counting(
        current.get_latest_reports(dataset.bronze_revenue()),
        silver.get_valid_responses(dataset.bronze_movies()),
    )


# End-to-end pipeline


def full_chain_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline and return the ranking view, or no rows if the fetch failed."""
    dataset = Dataset(spark, folder)
    service = RecordedService(dataset.service_replies())
    run = run_pipeline(dataset.warehouse(), restore_uploads(dataset), service)
    return (
        run.ranking
        if run.succeeded
        else schemas.create_empty_df(spark, schemas.RANKING)
    )


def full_chain_restart(spark: SparkSession, folder: str, runs: int = 3) -> DataFrame:
    """Rerun the pipeline on one warehouse and return each table's row count after every run."""
    dataset = Dataset(spark, folder)
    root = new_scratch_path(spark, "warehouse")
    uploads = restore_uploads(dataset)
    count_deltas, bookmarks = [], {}
    for run_no in range(1, runs + 1):
        warehouse = dataset.warehouse(root)
        run = run_pipeline(
            warehouse, uploads, RecordedService(dataset.service_replies(), run_no)
        )
        counts = warehouse.row_counts(LAYER_TABLES, since=bookmarks)
        bookmarks = {
            name: table.end() for name, table in warehouse.tables(LAYER_TABLES).items()
        }
        count_deltas.append(
            counts.selectExpr(
                f"{run_no} AS run_no", "*", f"'{run.fetch.outcome}' AS fetch_outcome"
            )
        )
    # The pipeline is append-only, so a table's row count is the running total of its inserts.
    cumulative_window = Window.partitionBy("table_name").orderBy("run_no")
    return union_by_name(count_deltas).withColumn(
        "row_count", F.sum("row_count").over(cumulative_window)
    )


def layers_reset_rebuild(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return silver and gold table row counts after two incremental runs, a reset and a rebuild."""
    table_names = SILVER_TABLES + GOLD_TABLES
    for warehouse, label in Dataset(spark, folder).two_runs(cutoff):
        silver.merge_silver(warehouse, label)
        gold.merge_gold(warehouse, label)
    before_reset = warehouse.row_counts(table_names, "rows_before")
    warehouse.reset("silver")
    after_reset = warehouse.row_counts(table_names, "rows_after_reset")
    build_layers(warehouse)
    after_rebuild = warehouse.row_counts(table_names, "rows_rebuilt")
    return before_reset.join(after_reset, "table_name").join(
        after_rebuild, "table_name"
    )
