"""Silver layer: cleaned revenue, flattened movies and ratings, and the enriched revenue view."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.documents import elements, get_json_field
from reeltally.functions.parsing import padded_number, score_out_of_100, written_date
from reeltally.functions.text import title_key
from reeltally.operators.joins import lookup_skewed
from reeltally.operators.merge import get_rows_to_insert
from reeltally.operators.reuse import evaluate_once, materialize_documents
from reeltally.session import run_concurrently
from reeltally.sources.scratch import scratch_scope
from reeltally.sources.tables import Bookmark, Increment
from reeltally.sources.views import View
from reeltally.sources.warehouse import MERGE_KEYS, SILVER_TABLES, Warehouse

ENRICHED_VIEW = "silver_enriched"

# Movie columns copied from the response as raw text: column name -> JSON field.
TEXT_FIELDS = {
    "release_year": "Year",
    "rated": "Rated",
    "runtime": "Runtime",
    "genre": "Genre",
    "director": "Director",
    "writer": "Writer",
    "actors": "Actors",
    "plot": "Plot",
    "language": "Language",
    "country": "Country",
    "awards": "Awards",
    "poster_url": "Poster",
    "type": "Type",
    "dvd": "DVD",
    "box_office_raw": "BoxOffice",
    "production": "Production",
    "website": "Website",
    "api_response": "Response",
}

# Typed movie columns: column name -> (JSON field, parser).
TYPED_FIELDS = {
    "released_date": ("Released", written_date),
    "metascore": ("Metascore", partial(padded_number, kind=schemas.WHOLE_DECIMAL)),
    "imdb_rating": ("imdbRating", partial(padded_number, kind=schemas.RATING)),
    "imdb_votes": (
        "imdbVotes",
        partial(padded_number, kind=schemas.WHOLE_DECIMAL, ignoring=","),
    ),
    "box_office": (
        "BoxOffice",
        partial(padded_number, kind=schemas.WHOLE_DECIMAL, ignoring="$,"),
    ),
}

IS_COMPLETE = "report_date IS NOT NULL AND title IS NOT NULL AND revenue IS NOT NULL"


def clean_revenue(bronze_revenue: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop incomplete reports, trim text and add the title key, passing through ``extra_cols``."""
    return bronze_revenue.filter(IS_COMPLETE).select(
        "id",
        F.expr("report_date AS revenue_date"),
        F.expr("trim(title) AS title"),
        title_key("title").alias("title_jk"),
        "revenue",
        "theaters",
        F.expr("trim(distributor) AS distributor"),
        *extra_cols,
    )


def is_valid_response() -> Column:
    """Return a predicate for bronze API responses that found a movie and include its IMDb id."""
    return (get_json_field("response", "Response") == "True") & get_json_field(
        "response", "imdbID"
    ).isNotNull()


def get_valid_responses(bronze_movies: DataFrame) -> DataFrame:
    """Return valid responses: ``title``, ``title_jk``, ``imdb_id``, ``response``, ``loaded_at``.

    The title comes from the request and the id from the response.
    """
    responses = bronze_movies.withColumn("response", evaluate_once("response"))
    return responses.filter(is_valid_response()).select(
        F.expr("trim(title) AS title"),
        title_key("title").alias("title_jk"),
        get_json_field("response", "imdbID").alias("imdb_id"),
        "response",
        "loaded_at",
    )


def clean_movies(bronze_movies: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten each valid response into a typed row. Unparseable numbers and dates become null."""
    columns = {
        column: get_json_field("response", field)
        for column, field in TEXT_FIELDS.items()
    }
    for column, (field, parser) in TYPED_FIELDS.items():
        columns[column] = parser(get_json_field("response", field))
    flattened = get_valid_responses(bronze_movies).withColumns(columns)
    return flattened.selectExpr(*schemas.CLEAN_MOVIES.names, *extra_cols)


def flatten_ratings(bronze_movies: DataFrame) -> DataFrame:
    """Explode valid responses into one row per rating, using the title returned by the API."""
    ratings = get_valid_responses(bronze_movies).select(
        "imdb_id",
        get_json_field("response", "Title").alias("title"),
        F.explode(elements("response", "Ratings")).alias("rating"),
    )
    raw_value = get_json_field("rating", "Value")
    return ratings.select(
        "imdb_id",
        "title",
        get_json_field("rating", "Source").alias("rating_source"),
        raw_value.alias("rating_value_raw"),
        score_out_of_100(raw_value).alias("rating_score_100"),
    )


def enrich_revenue(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Join each cleaned revenue row to every cleaned movie row with the same title key."""
    excluded_cols = ("title", "title_jk", "imdb_id", "dvd", "production", "website")
    movie_cols = [
        "imdb_id",
        *(name for name in schemas.CLEAN_MOVIES.names if name not in excluded_cols),
    ]
    joined = lookup_skewed(
        revenue, movies.selectExpr("title_jk", *movie_cols), "title_jk"
    )
    return joined.selectExpr(*schemas.CLEAN_REVENUE.names, *movie_cols)


_CLEANERS = {
    "silver_revenue": ("bronze_revenue", clean_revenue),
    "silver_movies": ("bronze_movies", clean_movies),
    "silver_ratings": ("bronze_movies", flatten_ratings),
}


def _merge_table(
    warehouse: Warehouse, name: str, increment: Increment, label: str | None
) -> None:
    source, clean = _CLEANERS[name]
    target = warehouse.tables([name])[name]
    keys = MERGE_KEYS[name]
    inserts = get_rows_to_insert(clean(increment.new), target.read(), keys)
    if increment.old is not None:
        # Previously processed rows are reinserted only if their key is null, as in the last merge.
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        inserts = inserts.union(
            target.added(target.labels()[-1])
            .filter(has_null_key)
            .select(inserts.columns)
        )
    timestamped = inserts.withColumn("silver_loaded_at", F.localtimestamp())
    target.append(timestamped, label, bookmarks={source: increment.end})


def _merge_from_bookmark(
    warehouse: Warehouse,
    source: str,
    seen: Bookmark | None,
    names: list[str],
    label: str | None,
) -> None:
    """Merge into the silver tables that share the same bronze source and bookmark."""
    increment = warehouse.tables([source])[source].since(seen)
    with scratch_scope(warehouse.spark):
        if len(names) > 1 and seen is None and increment.end.inherited:
            # Unlike warehouse responses, those inherited from a dataset are reparsed on every read.
            increment = increment._replace(new=materialize_documents(increment.new))
        merges = (
            partial(_merge_table, warehouse, name, increment, label) for name in names
        )
        run_concurrently(warehouse.spark, *merges)


def merge_silver(
    warehouse: Warehouse, label: str | None = None, names: Sequence[str] = SILVER_TABLES
) -> None:
    """Insert all cleaned bronze rows whose merge key is not yet in the silver tables.

    Only the bronze batches added since the last merge need to be read. The merges run concurrently
    and commit independently. Retrying with the same ``label`` after an interruption runs only the
    unfinished merges.
    """
    targets = defaultdict(list)
    for name, target in warehouse.tables(names).items():
        if not target.has(label):
            source, _ = _CLEANERS[name]
            targets[source, target.bookmarks().get(source)].append(name)
    merges = [
        partial(_merge_from_bookmark, warehouse, *start, targets[start], label)
        for start in targets
    ]
    if merges:
        run_concurrently(warehouse.spark, *merges)


def restate_revenue(warehouse: Warehouse, label: str) -> None:
    """Overwrite silver revenue with a full refresh from bronze, equivalent to an initial merge."""
    bronze = warehouse.bronze_revenue.since(None)
    cleaned = clean_revenue(bronze.new).withColumn(
        "silver_loaded_at", F.localtimestamp()
    )
    warehouse.silver_revenue.replace(cleaned, label, {"bronze_revenue": bronze.end})


def enriched_view(warehouse: Warehouse) -> View:
    """Return the view that joins silver revenue to silver movies."""
    revenue = warehouse.silver_revenue
    movies = warehouse.silver_movies
    return View(ENRICHED_VIEW, lambda: enrich_revenue(revenue.read(), movies.read()))


def build_silver(warehouse: Warehouse, label: str | None = None) -> DataFrame:
    """Merge the three silver tables and return the enriched view."""
    merge_silver(warehouse, label)
    return enriched_view(warehouse).register()
