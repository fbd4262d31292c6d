"""Stream reports into the fact table, parking unmatched ones until their metadata arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.calendar import date_key
from reeltally.operators.joins import lookup, lookup_and_replicate, lookup_skewed
from reeltally.operators.reuse import materialize
from reeltally.plans.silver import clean_revenue, get_valid_responses
from reeltally.plans.totals import count_facts_per_report
from reeltally.schemas import DOLLARS, INT, TEXT, THEATERS, build_schema
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.job import StreamJob

FED_REPORTS = build_schema(
    revenue_id=TEXT,
    date_key=INT,
    title_jk=TEXT,
    imdb_id=TEXT,
    revenue=DOLLARS,
    theaters=THEATERS,
)

_RELEASE_LABEL_PREFIX = "release-"


def fed_facts(warehouse: Warehouse) -> Table:
    """Return the fact table written by the feed and by releases, which uses natural keys."""
    return warehouse.table("gold/fed_facts", FED_REPORTS)


def parked_reports(warehouse: Warehouse) -> Table:
    """Return the table of reports that have no matching metadata yet."""
    return warehouse.table("gold/parked_reports", FED_REPORTS)


def fact_feed_job(warehouse: Warehouse, movies: DataFrame | None = None) -> StreamJob:
    """Build a job that writes reports with matching metadata as facts and parks the rest.

    The metadata is a snapshot of ``movies`` taken when the job is built. It defaults to all valid
    responses in bronze.
    """
    title_links = _materialize_title_links(warehouse, movies)
    fact_table = fed_facts(warehouse)
    parked_table = parked_reports(warehouse)

    def write_batch(reports: DataFrame, label: str) -> None:
        unmatched = lookup_skewed(
            reports, _distinct_title_keys(title_links), "title_jk", "left_anti"
        )
        parked_table.append(unmatched.withColumn("imdb_id", F.lit(None)), label)
        # Exclude titles parked under this label, since a batch may be replayed with newer metadata.
        eligible_links = lookup(
            title_links,
            _distinct_title_keys(parked_table.added(label)),
            "title_jk",
            "left_anti",
        )
        fact_table.append(
            lookup_and_replicate(
                reports, materialize(eligible_links), "title_jk", "facts"
            ),
            label,
        )

    stream = clean_revenue(warehouse.bronze_revenue.read_stream()).select(
        F.col("id").alias("revenue_id"),
        date_key("revenue_date").alias("date_key"),
        "title_jk",
        "revenue",
        "theaters",
    )
    sources = [warehouse.bronze_revenue]
    return StreamJob(
        warehouse, "fact-feed", stream, write_batch, sources, [fact_table, parked_table]
    )


def release_parked(warehouse: Warehouse, movies: DataFrame | None = None) -> str:
    """Convert parked reports that now have metadata into facts and return the facts' batch label.

    Facts are appended first, under a label that identifies the parked batches they came from. If a
    release is interrupted, the next one finds that label and completes the cleanup. The feed must
    not be running.
    """
    fact_table = fed_facts(warehouse)
    parked_table = parked_reports(warehouse)
    fact_labels = fact_table.labels()
    if not set(parked_table.labels()) <= set(fact_labels):
        raise RuntimeError(
            "the fact feed was stopped within a batch; let it catch up first"
        )
    interrupted_prefix = f"{_RELEASE_LABEL_PREFIX}{parked_table.version()}-"
    for label in fact_labels:
        if label.startswith(interrupted_prefix):
            _remove_released_reports(parked_table, fact_table, label)

    label = (
        f"{_RELEASE_LABEL_PREFIX}{parked_table.version()}-{len(parked_table.labels())}"
    )
    reports = parked_table.read().drop("imdb_id")
    title_links = _materialize_title_links(warehouse, movies)
    fact_table.append(
        lookup_and_replicate(reports, title_links, "title_jk", "facts"), label
    )
    _remove_released_reports(parked_table, fact_table, label)
    return label


def _remove_released_reports(
    parked_table: Table, fact_table: Table, label: str
) -> None:
    """Remove the parked reports that were converted to facts under the given release label."""
    batch_labels = parked_table.labels()
    num_processed = int(label.rpartition("-")[2])
    released_keys = materialize(_distinct_title_keys(fact_table.added(label)))
    unmatched = lookup_skewed(
        parked_table.added(*batch_labels[:num_processed]),
        released_keys,
        "title_jk",
        "left_anti",
    )
    last_feed_batch = [
        x for x in batch_labels if not x.startswith(_RELEASE_LABEL_PREFIX)
    ][-1:]
    parked_table.replace(
        unmatched.unionByName(parked_table.added(*batch_labels[num_processed:])),
        label,
        finished=last_feed_batch,
    )


def _materialize_title_links(
    warehouse: Warehouse, movies: DataFrame | None
) -> DataFrame:
    movies = (
        get_valid_responses(warehouse.bronze_movies.read())
        if movies is None
        else movies
    )
    return materialize(count_facts_per_report(movies).drop("responses"))


def _distinct_title_keys(df: DataFrame) -> DataFrame:
    return df.select("title_jk").distinct()
