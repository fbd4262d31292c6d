"""Gold layer: insert-only merges into the star schema, and the ranking view on top of it."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators.merge import get_rows_to_insert
from reeltally.operators.reuse import materialize
from reeltally.operators.sieve import lookup_prefiltered
from reeltally.plans.dimensions import (
    build_dim_date,
    build_day_bitmaps,
    build_fact_revenue,
    build_movie_attributes,
    assign_movie_keys,
)
from reeltally.plans.ranking import rank_movies
from reeltally.plans.totals import StoredFacts
from reeltally.session import run_concurrently
from reeltally.sources.tables import Bookmarks, Increment
from reeltally.sources.views import View
from reeltally.sources.warehouse import MERGE_KEYS, Warehouse

RANKING_VIEW = "gold_movie_ranking"

# The silver tables that gold is built from.
GOLD_INPUTS = ("silver_revenue", "silver_movies")


def merge_dim_movie(
    warehouse: Warehouse,
    label: str | None = None,
    movies: DataFrame | None = None,
    revenue: DataFrame | None = None,
) -> None:
    """Insert silver movies with a new id. Existing rows keep their surrogate key and distributor.

    ``movies`` optionally restricts the input to silver movies that no earlier merge processed.
    ``revenue`` can replace silver revenue, provided it covers all distributors of those titles.
    """
    movies = warehouse.silver_movies.read() if movies is None else movies
    existing = warehouse.dim_movie.read()
    new_movies = get_rows_to_insert(movies, existing, MERGE_KEYS["dim_movie"])
    if revenue is None:
        revenue = warehouse.silver_revenue.read()
        if not existing.isEmpty():
            distributors = revenue.select("title_jk", "distributor").distinct()
            revenue = (
                distributors.limit(0)
                if new_movies.isEmpty()
                else _filter_by_titles(distributors, new_movies)
            )
    rows = assign_movie_keys(
        build_movie_attributes(new_movies, revenue), existing, bound=movies
    )
    audit_columns = dict.fromkeys(
        ("gold_loaded_at", "gold_updated_at"), F.localtimestamp()
    )
    warehouse.dim_movie.append(rows.withColumns(audit_columns), label)


def _merge_dim_date(warehouse: Warehouse, revenue: DataFrame) -> None:
    # Safe to broadcast: one row per calendar day, regardless of the revenue table's size.
    existing_dates = F.broadcast(warehouse.dim_date.read().select("full_date"))
    dates = build_dim_date(revenue, warehouse.silver_movies.read())
    warehouse.dim_date.append(dates.join(existing_dates, "full_date", "left_anti"))


def _merge_dimensions(
    warehouse: Warehouse, reports: DataFrame | None, movies: DataFrame | None
) -> None:
    """Merge the given silver rows, if any, into the dimensions, scanning the reports once.

    ``reports`` must include every report whose title key appears in ``movies``.
    """
    merge_movies = warehouse.dim_movie.create
    merge_dates = warehouse.dim_date.create
    revenue = schemas.create_empty_df(warehouse.spark, schemas.CLEAN_REVENUE)
    if reports is not None:
        revenue = (
            reports
            if movies is None
            else materialize(build_day_bitmaps(reports, "distributor"))
        )
        merge_dates = partial(_merge_dim_date, warehouse, revenue)
    if movies is not None:
        merge_movies = partial(merge_dim_movie, warehouse, None, movies, revenue)
    run_concurrently(warehouse.spark, merge_movies, merge_dates)


def _none_if_empty(df: DataFrame) -> DataFrame | None:
    return None if df.isEmpty() else df


def _filter_by_titles(
    revenue: DataFrame, movies: DataFrame, also: Column | None = None
) -> DataFrame:
    """Return reports that match a small set of movies on title key or that satisfy ``also``."""
    title_keys = materialize(movies.select("title_jk").distinct())
    return lookup_prefiltered(revenue, title_keys, ["title_jk"], "left_semi", also=also)


def _build_facts(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    lookup_tables = (warehouse.silver_movies, warehouse.dim_movie, warehouse.dim_date)
    facts = build_fact_revenue(reports, *(table.read() for table in lookup_tables))
    return facts.withColumn("gold_loaded_at", F.localtimestamp())


def _read_silver_increments(
    warehouse: Warehouse, bookmarks: Bookmarks
) -> tuple[Increment, Increment, Bookmarks]:
    increments = {
        name: table.since(bookmarks.get(name))
        for name, table in warehouse.tables(GOLD_INPUTS).items()
    }
    return *increments.values(), {
        name: increment.end for name, increment in increments.items()
    }


def merge_gold(warehouse: Warehouse, label: str | None = None) -> None:
    """Merge both dimensions, then insert facts for silver reports whose id has no fact yet.

    The candidates are new reports, old reports with late-arriving metadata, and old reports with
    a null id, which never match an existing fact. One scan of the old reports finds the last two.

    Each merge commits separately, so the next call resumes after an interruption. Once a call
    with this ``label`` has completed, repeating it is a no-op.
    """
    target = warehouse.fact_revenue
    if target.has(label):
        return
    revenue, movies, bookmarks = _read_silver_increments(warehouse, target.bookmarks())
    candidates, new_movies, id_is_null = (
        revenue.new,
        _none_if_empty(movies.new),
        F.isnull("id"),
    )
    if revenue.old is not None and new_movies is not None:
        candidates = candidates.union(
            materialize(_filter_by_titles(revenue.old, new_movies, also=id_is_null))
        )
    candidates_or_none = _none_if_empty(candidates)

    # Facts carry their report's id, so already loaded reports are dropped before the joins fan out.
    existing_ids = target.read().selectExpr("revenue_id AS id")
    _, reports = run_concurrently(
        warehouse.spark,
        lambda: _merge_dimensions(warehouse, candidates_or_none, new_movies),
        lambda: (
            candidates
            if candidates_or_none is None
            else get_rows_to_insert(candidates, existing_ids, ["id"])
        ),
    )
    if revenue.old is not None and new_movies is None:
        reports = reports.union(revenue.old.filter(id_is_null))
    target.append(_build_facts(warehouse, reports), label, bookmarks)


def restate_facts(warehouse: Warehouse, label: str) -> None:
    """Rebuild the fact table from all silver reports. The dimensions remain insert-only."""
    revenue, movies, bookmarks = _read_silver_increments(warehouse, {})
    _merge_dimensions(
        warehouse, _none_if_empty(revenue.new), _none_if_empty(movies.new)
    )
    warehouse.fact_revenue.replace(
        _build_facts(warehouse, revenue.new), label, bookmarks
    )


def get_stored_facts(warehouse: Warehouse) -> StoredFacts:
    """Return the warehouse's current facts and movie dimension for reporting."""
    return StoredFacts(warehouse.fact_revenue.read(), warehouse.dim_movie.read())


def ranking_view(warehouse: Warehouse) -> View:
    """Return a view over the gold tables that ranks movies by revenue."""
    return View(RANKING_VIEW, lambda: rank_movies(get_stored_facts(warehouse)))


def build_gold(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Merge the star schema and return the ranking view."""
    merge_gold(warehouse, label)
    return ranking_view(warehouse).register()
