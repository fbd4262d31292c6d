"""Entry points that backfill a streaming job from a dataset directory and return its final table.

The data is replayed in chunks, and the job restarts from its checkpoint for each chunk.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.joins import union_by_name
from reeltally.plans.silver import merge_silver
from reeltally.sources.archive import build_file_writer
from reeltally.sources.dataset import Dataset
from reeltally.sources.scratch import new_scratch_path
from reeltally.sources.uploads import UploadFolder
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming import aggregates, bronze, feed, layers
from reeltally.streaming.backfill import backfill, split_into_chunks
from reeltally.streaming.job import StreamJob


def _run_job_on_all_revenue(
    spark: SparkSession, data_dir: str, job_factory: Callable[[Warehouse], StreamJob]
) -> Warehouse:
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, movies=[dataset.bronze_movies()])
    backfill(
        job_factory(warehouse), {warehouse.bronze_revenue: dataset.bronze_revenue()}
    )
    return warehouse


def stream_revenue_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files from a watched directory and return all rows appended to bronze."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark, history=[dataset.load_history()])
    file_listing = dataset.stage_files()
    uploads = UploadFolder(
        spark, new_scratch_path(spark, "uploads"), file_listing, in_parts=True
    )
    for chunk in split_into_chunks(file_listing, "uploaded_at", count=3):
        build_file_writer(chunk, dataset.stage_records()).text(uploads.path)
        bronze.csv_load_job(warehouse, uploads).catch_up()
    return warehouse.bronze_revenue.read().drop("loaded_at")


def stream_reply_accept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reply log and return the calls whose responses were accepted and stored."""
    warehouse = Warehouse.in_scratch(spark)
    history = {bronze.reply_log(warehouse): Dataset(spark, data_dir).reply_log()}
    backfill(bronze.reply_job(warehouse), history, order="call_id")
    return bronze.accepted_calls(warehouse).read()


def stream_silver_revenue_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned revenue, merged incrementally to keep the first delivery of each id."""
    warehouse = _run_job_on_all_revenue(spark, data_dir, layers.first_delivery_job)
    return layers.first_deliveries(warehouse).read()


def stream_fact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts built from streamed revenue and the reports parked for missing metadata."""
    warehouse = _run_job_on_all_revenue(spark, data_dir, feed.fact_feed_job)
    facts = feed.fed_facts(warehouse).read().selectExpr("'fact' AS status", "*")
    parked = feed.parked_reports(warehouse).read().selectExpr("'parked' AS status", "*")
    return facts.unionByName(parked)


def parked_revenue_release(
    spark: SparkSession, data_dir: str, middle_year: int = 2022
) -> DataFrame:
    """Return facts and parked reports after two late metadata deliveries, each with a release.

    Responses are split into three deliveries: those loaded before, in and after ``middle_year``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse_root = new_scratch_path(spark, "warehouse")
    period = F.signum(F.year("loaded_at") - middle_year)
    deliveries = [dataset.bronze_movies().filter(period == sign) for sign in (-1, 0, 1)]
    facts_by_release = []
    for release_no in range(len(deliveries)):
        warehouse = Warehouse(
            spark, warehouse_root, movies=deliveries[: release_no + 1]
        )
        merge_silver(warehouse, names=["silver_movies"])
        movies = warehouse.silver_movies.read()
        fact_table = feed.fed_facts(warehouse)
        if release_no == 0:
            history = {warehouse.bronze_revenue: dataset.bronze_revenue()}
            backfill(feed.fact_feed_job(warehouse, movies), history)
            new_facts = fact_table.read()
        else:
            new_facts = fact_table.added(feed.release_parked(warehouse, movies))
        facts_by_release.append(
            new_facts.selectExpr("'fact' AS status", "*", f"{release_no} AS release_no")
        )
    parked = feed.parked_reports(warehouse).read()
    return union_by_name(
        [
            *facts_by_release,
            parked.selectExpr("'parked' AS status", "*", "int(NULL) AS release_no"),
        ]
    )


def stream_late_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports joined to their metadata once both have arrived, in either order."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    history = {
        warehouse.bronze_revenue: dataset.bronze_revenue(),
        warehouse.bronze_movies: dataset.bronze_movies(),
    }
    backfill(layers.enrichment_job(warehouse), history)
    return layers.enriched_reports(warehouse).read()


def stream_movie_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie ranking, updated incrementally without rescanning old revenue."""
    warehouse = _run_job_on_all_revenue(spark, data_dir, aggregates.ranking_job)
    return aggregates.live_ranking(warehouse).read()


def stream_weekly_distributor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly revenue per distributor, with past weeks updated by late reports."""
    warehouse = _run_job_on_all_revenue(spark, data_dir, aggregates.weekly_revenue_job)
    return aggregates.weekly_revenue(warehouse).read()


def stream_theatrical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each title's reports into theatrical runs, split at gaps of over four weeks."""
    warehouse = _run_job_on_all_revenue(spark, data_dir, aggregates.theatrical_runs_job)
    return aggregates.theatrical_runs(warehouse).read()
