"""Tables that reflect corrections, which the insert-only layers ignore by design."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators.history import join_as_of, build_validity_periods
from reeltally.operators.joins import lookup, lookup_skewed
from reeltally.operators.merge import greatest_per_key, get_upsert_candidates
from reeltally.operators.reuse import materialize
from reeltally.plans.dimensions import assign_movie_keys
from reeltally.plans.silver import clean_movies, clean_revenue
from reeltally.schemas import BOOLEAN, INT, LONG, TEXT, TIMESTAMP, build_schema
from reeltally.session import run_concurrently
from reeltally.sources.tables import KeyedTable, Table
from reeltally.sources.warehouse import Warehouse

CURRENT_REVENUE_SCHEMA = build_schema(
    schemas.CLEAN_REVENUE, first_loaded_at=TIMESTAMP, updated_at=TIMESTAMP
)
REVENUE_WITHOUT_ID_SCHEMA = build_schema(schemas.CLEAN_REVENUE, loaded_at=TIMESTAMP)
CURRENT_MOVIES_SCHEMA = build_schema(
    build_schema(imdb_id=TEXT, movie_key=LONG, title=TEXT),
    schemas.MOVIE_SCORES,
    gold_loaded_at=TIMESTAMP,
    gold_updated_at=TIMESTAMP,
)
SCORE_HISTORY_SCHEMA = build_schema(
    build_schema(imdb_id=TEXT, version=INT),
    schemas.MOVIE_SCORES,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
)

# Tiebreakers for rows with the same load timestamp: the row with the greatest values is kept.
_REPORT_TIEBREAKERS = (
    "revenue",
    "revenue_date",
    "title",
    "theaters",
    "distributor",
    "title_jk",
)
_SCORE_TIEBREAKERS = ("imdb_votes", "imdb_rating", "metascore", "box_office")


def current_revenue(warehouse: Warehouse) -> KeyedTable:
    """Return the table with exactly one row per report id, holding its latest figures."""
    return KeyedTable(
        warehouse.table("silver/current_revenue", CURRENT_REVENUE_SCHEMA), ("id",)
    )


def revenue_without_id_table(warehouse: Warehouse) -> Table:
    """Return the table of complete reports that have no id and so cannot be corrected."""
    return warehouse.table("silver/revenue_without_id", REVENUE_WITHOUT_ID_SCHEMA)


def current_movies(warehouse: Warehouse) -> KeyedTable:
    """Return the table with one row per movie: its stable surrogate key and latest scores."""
    return KeyedTable(
        warehouse.table("gold/current_movies", CURRENT_MOVIES_SCHEMA), ("imdb_id",)
    )


def score_history_table(warehouse: Warehouse) -> Table:
    """Return the table of each movie's scores and their validity periods (SCD Type 2)."""
    return warehouse.table("gold/score_history", SCORE_HISTORY_SCHEMA)


def _get_latest_per_id(reports: DataFrame) -> DataFrame:
    order = ["updated_at", *_REPORT_TIEBREAKERS]
    return greatest_per_key(
        reports, ["id"], order, ["first_loaded_at"], few_repeats=True
    )


def _get_reports_with_id(bronze_revenue: DataFrame) -> DataFrame:
    reports = clean_revenue(bronze_revenue, "loaded_at").filter("id IS NOT NULL")
    return reports.selectExpr(
        *schemas.CLEAN_REVENUE.names,
        "loaded_at AS first_loaded_at",
        "loaded_at AS updated_at",
    )


def get_latest_reports(bronze_revenue: DataFrame) -> DataFrame:
    """Return the most recently loaded complete row for each report id."""
    return _get_latest_per_id(_get_reports_with_id(bronze_revenue))


def upsert_revenue(
    warehouse: Warehouse, batch: DataFrame, label: str | None = None
) -> None:
    """Upsert bronze reports into current revenue. Batches may be replayed or out of order."""
    table = current_revenue(warehouse)
    latest = _get_latest_per_id(
        get_upsert_candidates(_get_reports_with_id(batch), table.read(), table.keys)
    )
    reports_without_id = clean_revenue(batch, "loaded_at").filter("id IS NULL")
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(latest, label),
        lambda: revenue_without_id_table(warehouse).append(reports_without_id, label),
    )


def upsert_movies(
    warehouse: Warehouse, batch: DataFrame, label: str | None = None
) -> None:
    """Upsert bronze responses into current movies. Existing movies keep their surrogate key."""
    table = current_movies(warehouse)
    existing = table.read()
    incoming = clean_movies(batch, "loaded_at").selectExpr(
        "imdb_id",
        "bigint(NULL) AS movie_key",
        "title",
        *schemas.MOVIE_SCORES.names,
        "loaded_at AS gold_loaded_at",
        "loaded_at AS gold_updated_at",
    )
    latest = materialize(
        greatest_per_key(
            get_upsert_candidates(incoming, existing, table.keys),
            keys=["imdb_id"],
            order=["gold_updated_at", *_SCORE_TIEBREAKERS, "title"],
            least=["gold_loaded_at", "movie_key"],
        )
    )
    is_new = F.isnull("movie_key")
    new_movies = assign_movie_keys(
        latest.filter(is_new).drop("movie_key"), existing, bound=latest
    )
    table.upsert(latest.filter(~is_new).unionByName(new_movies), label)


def write_score_history(warehouse: Warehouse) -> None:
    """Rebuild the score history from all stored responses."""
    responses = clean_movies(warehouse.bronze_movies.read(), "loaded_at")
    snapshots = greatest_per_key(
        responses, ["imdb_id", "loaded_at"], _SCORE_TIEBREAKERS
    )
    periods = build_validity_periods(
        snapshots, "imdb_id", "loaded_at", schemas.MOVIE_SCORES.names
    )
    score_history_table(warehouse).replace(periods)


def join_scores_as_of(
    revenue: DataFrame, movies: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each clean report to the scores as of the start of its day, once per matching movie.

    Scores are resolved per distinct movie and date first, so the reports need only one join.
    """
    score_cols = ["version", *schemas.MOVIE_SCORES.names]
    date_col = "revenue_date"
    title_links = movies.select("title_jk", "imdb_id").distinct()
    movie_dates = materialize(
        lookup(revenue.select("title_jk", date_col).distinct(), title_links, "title_jk")
    )
    scores = join_as_of(
        movie_dates.select("imdb_id", date_col).distinct(),
        history,
        "imdb_id",
        date_col,
        score_cols,
    )
    scored = lookup_skewed(
        revenue,
        lookup(movie_dates, scores, ["imdb_id", date_col]),
        ["title_jk", date_col],
    )
    return scored.select("id", date_col, "imdb_id", "revenue", *score_cols)
