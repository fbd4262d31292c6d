"""Streaming jobs that clean, join and append individual reports downstream of bronze.

The state of these jobs is as large as the revenue data and never expires, so it is kept in Parquet
tables instead of a state store. Each micro-batch is then a regular join in which Spark can split
skewed titles. A small batch reads only the hash buckets that contain its keys.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators.joins import lookup_skewed, union_by_name
from reeltally.operators.merge import get_rows_to_insert
from reeltally.operators.reuse import materialize
from reeltally.plans import current
from reeltally.plans.silver import clean_revenue, get_valid_responses
from reeltally.schemas import DATE, DOLLARS, BOOLEAN, TEXT, TIMESTAMP, build_schema
from reeltally.session import run_concurrently
from reeltally.sources.bucketed import BucketedTable
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.job import StreamJob

FIRST_DELIVERIES = build_schema(schemas.CLEAN_REVENUE, loaded_at=TIMESTAMP)
_REPORT_FIELDS = build_schema(
    id=TEXT, revenue_date=DATE, title_jk=TEXT, revenue=DOLLARS
)
SEEN_REPORTS = build_schema(_REPORT_FIELDS, loaded_at=TIMESTAMP)
SEEN_RESPONSES = build_schema(title_jk=TEXT, imdb_id=TEXT, answered_at=TIMESTAMP)
ENRICHED_REPORTS = build_schema(
    _REPORT_FIELDS, imdb_id=TEXT, ready_at=TIMESTAMP, waited=BOOLEAN
)


def first_deliveries(warehouse: Warehouse) -> BucketedTable:
    """Return the table of cleaned revenue that keeps only the first delivery of each id."""
    return warehouse.bucketed_table("silver/first_deliveries", FIRST_DELIVERIES, "id")


def first_delivery_job(warehouse: Warehouse) -> StreamJob:
    """Build a job equivalent to one insert-only revenue merge per distinct ``loaded_at``."""
    table = first_deliveries(warehouse)

    def write_batch(reports: DataFrame, label: str) -> None:
        # Most ids are delivered once and need no deduplication, so look up only redelivered ids.
        redelivered_ids = (
            reports.groupBy("id")
            .agg(
                F.expr("min(loaded_at) AS earliest"), F.expr("max(loaded_at) AS latest")
            )
            .filter("earliest < latest")
        )
        new_reports = get_rows_to_insert(reports, table.read_near(reports), ["id"])
        joined = lookup_skewed(new_reports, materialize(redelivered_ids), "id", "left")
        table.append(joined.filter("earliest IS NULL OR loaded_at = earliest"), label)

    stream = clean_revenue(warehouse.bronze_revenue.read_stream(), "loaded_at")
    sources = [warehouse.bronze_revenue]
    return StreamJob(
        warehouse, "first-deliveries", stream, write_batch, sources, [table]
    )


def current_revenue_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts one row per report id, keeping the latest delivery."""
    source = warehouse.bronze_revenue
    write_batch = partial(current.upsert_revenue, warehouse)
    owned_tables = [
        current.current_revenue(warehouse).storage,
        current.revenue_without_id_table(warehouse),
    ]
    return StreamJob(
        warehouse,
        "current-revenue",
        source.read_stream(),
        write_batch,
        [source],
        owned_tables,
    )


def current_movies_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that upserts one row per movie, with the scores from its latest response."""
    source = warehouse.bronze_movies
    write_batch = partial(current.upsert_movies, warehouse)
    owned_tables = [current.current_movies(warehouse).storage]
    return StreamJob(
        warehouse,
        "current-movies",
        source.read_stream(),
        write_batch,
        [source],
        owned_tables,
    )


def enriched_reports(warehouse: Warehouse) -> Table:
    """Return the table of reports joined to every valid response for their title.

    ``ready_at`` is the time at which both sides became available.
    """
    return warehouse.table("silver/enriched_reports", ENRICHED_REPORTS)


def enrichment_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that joins the report and response streams with no limit on lateness."""
    seen_reports = warehouse.bucketed_table(
        "silver/seen_reports", SEEN_REPORTS, "title_jk"
    )
    seen_responses = warehouse.bucketed_table(
        "silver/seen_answers", SEEN_RESPONSES, "title_jk"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: seen_reports.append(batch_df.filter("imdb_id IS NULL"), label),
            lambda: seen_responses.append(
                batch_df.filter("imdb_id IS NOT NULL"), label
            ),
        )
        new_reports = seen_reports.added(label)
        new_responses = seen_responses.added(label)
        previous_labels = [x for x in seen_reports.labels() if x != label]
        join_results = [
            lookup_skewed(
                new_reports, seen_responses.read_near(new_reports), "title_jk"
            ),
            lookup_skewed(
                seen_reports.read_near(new_responses, previous_labels),
                new_responses,
                "title_jk",
            ),
        ]
        enriched = union_by_name(join_results).selectExpr(
            "*",
            "greatest(loaded_at, answered_at) AS ready_at",
            "answered_at > loaded_at AS waited",
        )
        enriched_reports(warehouse).append(enriched, label)

    reports = clean_revenue(warehouse.bronze_revenue.read_stream(), "loaded_at")
    responses = get_valid_responses(warehouse.bronze_movies.read_stream())
    stream = reports.select(SEEN_REPORTS.names).unionByName(
        responses.selectExpr("title_jk", "imdb_id", "loaded_at AS answered_at"),
        allowMissingColumns=True,
    )
    sources = [warehouse.bronze_revenue, warehouse.bronze_movies]
    owned_tables = [seen_reports, seen_responses, enriched_reports(warehouse)]
    return StreamJob(
        warehouse, "enrichment", stream, write_batch, sources, owned_tables
    )
