"""Fetches metadata for the titles that have revenue but no stored response."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.text import title_key
from reeltally.operators.joins import lookup
from reeltally.operators.reuse import materialize
from reeltally.plans.replies import (
    IS_TERMINAL_VERDICT,
    classify_replies,
    store_accepted,
)
from reeltally.schemas import INT, LONG, TEXT, build_schema
from reeltally.session import run_concurrently
from reeltally.sources.service import REFUSAL_STATUSES, MetadataService
from reeltally.sources.tables import Table, new_label
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPLETED = "completed"
INCOMPLETE = "incomplete"
STOPPED = "stopped"
FAILED = "failed"

CACHED_REPLIES = build_schema(title=TEXT, status=INT, body=TEXT)
FETCH_REPORT = build_schema(
    build_schema(run_no=INT, pending=LONG, inserted=LONG, skipped=LONG, unreached=LONG),
    build_schema(outcome=TEXT, end_title=TEXT, end_status=INT, reason=TEXT),
)

_MAX_REASON_LENGTH = 200


@dataclass(frozen=True)
class FetchResult:
    """The result of one fetch. ``label`` identifies the rows it added to bronze movies.

    ``unanswered`` counts the ``pending`` titles whose reply was lost with a task. ``reason`` is
    the body of the reply that stopped or failed the fetch.
    """

    label: str
    outcome: str
    pending: int
    inserted: int
    skipped: int
    unanswered: int
    end_title: str | None = None
    end_status: int | None = None
    reason: str | None = None

    @property
    def unreached(self) -> int:
        """The number of titles after the one that ended the fetch."""
        processed = (
            self.inserted
            + self.skipped
            + self.unanswered
            + (self.end_title is not None)
        )
        return self.pending - processed

    @property
    def cause(self) -> str:
        """The outcome, with a stop reported as either ``refused`` or ``limit_reached``."""
        if self.outcome != STOPPED:
            return self.outcome
        return "refused" if self.end_status in REFUSAL_STATUSES else "limit_reached"

    def __str__(self) -> str:
        counts = f"{self.inserted} inserted, {self.skipped} skipped, {self.unanswered} unanswered"
        if self.end_title is None:
            return f"{self.outcome}: {counts}"
        detail = f"HTTP {self.end_status}, {(self.reason or '')[:_MAX_REASON_LENGTH]!r}"
        return f"{self.outcome} at {self.end_title!r} ({detail}): {counts}, {self.unreached} unreached"


def cached_replies_table(warehouse: Warehouse) -> Table:
    """Return the table caching a metered service's replies past a fetch's cutoff, for reuse."""
    return warehouse.table("bronze/held_replies", CACHED_REPLIES)


def find_titles_without_metadata(
    bronze_revenue: DataFrame, bronze_movies: DataFrame
) -> DataFrame:
    """Return the distinct raw titles whose join key matches no stored response, valid or not."""
    join_key = title_key("title").alias("title_jk")
    raw_titles = bronze_revenue.filter("title IS NOT NULL").select("title").distinct()
    existing_keys = bronze_movies.select(join_key).distinct()
    return lookup(
        raw_titles.select("title", join_key), existing_keys, "title_jk", "left_anti"
    ).select("title")


def fetch_metadata(warehouse: Warehouse, service: MetadataService) -> FetchResult:
    """Request the missing titles in code point order and store the accepted responses.

    Only responses before the first stop or failure are stored. Nothing is stored for a skipped
    title, so the next fetch requests it again.
    """
    bronze = warehouse.bronze_revenue.read(), warehouse.bronze_movies.read()
    titles = materialize(find_titles_without_metadata(*bronze))
    cache_table = cached_replies_table(warehouse)
    replies = _fetch_replies(service, titles, cache_table.read())
    terminal = (
        replies.filter(IS_TERMINAL_VERDICT).drop("response").orderBy("title").first()
    )
    before_cutoff = F.lit(True) if terminal is None else F.col("title") < terminal.title
    processed = replies.filter(before_cutoff)
    label = new_label()

    verdicts = ("insert", "skip", "unanswered")
    verdict_counts = processed.selectExpr(
        *(f"count_if(verdict = '{verdict}')" for verdict in verdicts)
    )
    store = partial(store_accepted, warehouse, processed, label)
    pending, counts, _ = run_concurrently(
        warehouse.spark, titles.count, verdict_counts.first, store
    )
    if service.metered:
        reusable = replies.filter(
            ~before_cutoff & F.col("verdict").isin("insert", "skip")
        )
        cache_table.replace(reusable.withColumn("body", F.to_json("response")))

    if terminal is None:
        result = FetchResult(
            label, INCOMPLETE if counts[-1] else COMPLETED, pending, *counts
        )
    else:
        outcome = STOPPED if terminal.verdict == "stop" else FAILED
        result = FetchResult(
            label,
            outcome,
            pending,
            *counts,
            terminal.title,
            terminal.status,
            terminal.reason,
        )
    log.info("metadata fetch %s", result)
    return result


def _fetch_replies(
    service: MetadataService, titles: DataFrame, cached: DataFrame
) -> DataFrame:
    """Fetch and classify replies, materializing them so that requests aren't repeated."""
    fetched = service.answers(titles.join(cached, "title", "left_anti"))
    replies = fetched.unionByName(cached.join(titles, "title", "left_semi"))
    classified = classify_replies(replies.withColumn("reason", F.col("body")))
    return materialize(
        classified.withColumn(
            "reason", F.expr(f"if({IS_TERMINAL_VERDICT}, reason, NULL)")
        )
    )


def fetch_until_complete(
    warehouse: Warehouse, attempts: Iterable[MetadataService]
) -> list[FetchResult]:
    """Fetch once per attempt, resuming from the stored responses, until a fetch completes."""
    results = []
    for service in attempts:
        results.append(fetch_metadata(warehouse, service))
        if results[-1].outcome == COMPLETED:
            break
    return results


def build_fetch_report(
    spark: SparkSession, results: Iterable[FetchResult]
) -> DataFrame:
    """Build one row per fetch with its counts, outcome and terminal reply."""
    rows = [
        (run_no, r.pending, r.inserted, r.skipped, r.unreached + r.unanswered, r.cause)
        + (r.end_title, r.end_status, r.reason)
        for run_no, r in enumerate(results, start=1)
    ]
    return spark.createDataFrame(rows, FETCH_REPORT)
