"""Discover query entry points and register warehouse tables as Spark SQL views."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import queries as models
from reeltally.plans import current
from reeltally.plans import queries as plans
from reeltally.plans.gold import ranking_view
from reeltally.plans.silver import enriched_view
from reeltally.quality import queries as quality
from reeltally.reports import queries as reports
from reeltally.sources.warehouse import LAYER_TABLES, Warehouse
from reeltally.streaming import aggregates, bronze, feed, layers
from reeltally.streaming import queries as streaming

EntryPoint = Callable[[SparkSession, str], DataFrame]

_STREAMED_TABLES = (
    bronze.accepted_calls,
    layers.first_deliveries,
    current.current_revenue,
    current.current_movies,
    feed.fed_facts,
    feed.parked_reports,
    layers.enriched_reports,
    aggregates.live_ranking,
    aggregates.weekly_revenue,
    aggregates.theatrical_runs,
)


def entry_points() -> dict[str, EntryPoint]:
    """Return the public functions of all ``queries`` modules, keyed by name.

    Each function takes a Spark session and a dataset directory.
    """
    return {
        name: function
        for module in (plans, reports, quality, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def register_views(warehouse: Warehouse) -> None:
    """Register current table snapshots and the enriched and ranking views for ``spark.sql``."""
    for name, table in warehouse.tables(
        [*LAYER_TABLES, "load_history", "quarantine"]
    ).items():
        table.read().createOrReplaceTempView(name)
    for get_table in _STREAMED_TABLES:
        get_table(warehouse).read().createOrReplaceTempView(get_table.__name__)
    enriched_view(warehouse).register()
    ranking_view(warehouse).register()
