"""Builds the star schema's dimension and fact rows from silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.calendar import date_key
from reeltally.operators.joins import lookup, lookup_and_replicate
from reeltally.operators.numbering import with_row_number
from reeltally.operators.reuse import materialize
from reeltally.session import can_broadcast

# Eight 64-bit words that form the bitmap of a 512-day span.
_DAY_BITMAP_COLUMNS = [f"word{index}" for index in range(8)]


def with_distributor(movies: DataFrame, distributors: DataFrame) -> DataFrame:
    """Add the lexicographically smallest distributor for each movie's title key."""
    min_distributors = distributors.groupBy("title_jk").agg(
        F.expr("min(distributor) AS distributor")
    )
    return lookup(movies, min_distributors, "title_jk", "left")


def build_movie_attributes(movies: DataFrame, revenue: DataFrame) -> DataFrame:
    """Build the movie dimension's attributes, one row per clean movie row."""
    # Spark uses a sort aggregate for min() on strings, so deduplicate with a hash aggregate first.
    distributors = revenue.select("title_jk", "distributor").distinct()
    return with_distributor(movies, distributors).selectExpr(
        *schemas.MOVIE_ATTRIBUTES.names
    )


def assign_movie_keys(
    new_movies: DataFrame,
    existing: DataFrame | None = None,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Prepend a consecutive ``movie_key``, ordered by id and title, after the maximum existing key.

    Keys are deterministic regardless of input partitioning. ``bound`` is an optional materialized
    table with at least as many rows as ``new_movies``.
    """
    max_key = None if existing is None else existing.agg(F.max("movie_key")).first()[0]
    order = ["imdb_id", "title", F.xxhash64(F.to_json(F.struct(*new_movies.columns)))]
    numbered = with_row_number(
        new_movies, order, "movie_key", (max_key or 0) + 1, bound
    )
    return numbered.selectExpr("movie_key", *new_movies.columns)


def build_day_bitmaps(revenue: DataFrame, *keys: str) -> DataFrame:
    """Build a bitmap of reported days per title key, additional ``keys`` and 512-day ``span``."""
    bitmap_aggs = (
        F.expr(f"bit_or(if(day >> 6 & 7 = {index}, 1L << (day & 63), 0)) AS {word}")
        for index, word in enumerate(_DAY_BITMAP_COLUMNS)
    )
    title_days = revenue.selectExpr("title_jk", *keys, "unix_date(revenue_date) AS day")
    return title_days.groupBy("title_jk", *keys, F.expr("day >> 9 AS span")).agg(
        *bitmap_aggs
    )


def build_dim_date(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Build one row per day on which a title with metadata had revenue, not a full calendar.

    Reports are reduced with :func:`build_day_bitmaps` before any shuffle. Callers that already
    have the bitmaps can pass them as ``revenue``.
    """
    bitmaps = (
        build_day_bitmaps(revenue) if "revenue_date" in revenue.columns else revenue
    )
    matched = bitmaps.join(movies.select("title_jk").distinct(), "title_jk")
    spans = matched.groupBy("span").agg(
        F.array(*map(F.bit_or, _DAY_BITMAP_COLUMNS)).alias("words")
    )
    days = (
        spans.selectExpr("*", "explode(sequence(0, 511)) AS day")
        .filter("bit_get(words[day >> 6], day & 63) = 1")
        .selectExpr("date_from_unix_date(span * 512 + day) AS full_date")
    )
    return days.withColumn("date_key", date_key("full_date")).selectExpr(
        "date_key",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "monthname(full_date) AS month_name",
        "day(full_date) AS day_of_month",
        "dayofweek(full_date) - 1 AS day_of_week",
        "dayname(full_date) AS day_name",
        "weekofyear(full_date) AS week_of_year",
    )


def build_title_links(movies: DataFrame, *attributes: str) -> DataFrame:
    """Count the ``responses`` that link each title key to an ``imdb_id``.

    Counts are also grouped by the dimension ``attributes`` that come from the metadata.
    """
    metadata_cols = [
        name for name in attributes if name not in ("imdb_id", "distributor")
    ]
    return movies.groupBy("title_jk", "imdb_id", *metadata_cols).agg(
        F.expr("count(*) AS responses")
    )


def build_fact_revenue(
    revenue: DataFrame, movies: DataFrame, dim_movie: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build one fact per match of revenue to movies (on title key) and ``dim_movie`` (on id).

    The movie side is resolved to surrogate keys and materialized first. The revenue rows then need
    one narrow join on title key, and aren't shuffled if Spark broadcasts the other side.
    """
    keyed_links = lookup(
        build_title_links(movies), dim_movie.select("imdb_id", "movie_key"), "imdb_id"
    )
    bridge = materialize(keyed_links.drop("imdb_id"))
    if not can_broadcast(bridge):
        # Each task has far fewer titles than reports, and a hash join avoids sorting the reports.
        bridge = bridge.hint("shuffle_hash")
    # Safe to broadcast: two values per calendar day, regardless of revenue volume.
    date_keys = F.broadcast(
        dim_date.selectExpr("full_date AS revenue_date", "date_key")
    )
    reports = revenue.join(date_keys, "revenue_date")
    return lookup_and_replicate(
        reports, bridge, "title_jk", times="responses"
    ).selectExpr("id AS revenue_id", "date_key", "movie_key", "revenue", "theaters")
