"""The ranking of movies by revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.measures import ratio, total
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import with_lazy_rank
from reeltally.plans.totals import YEAR_GRAIN, Facts

# Dimension rows that agree in these columns share one row of the ranking.
RANKING_GROUP_COLUMNS = (
    "title",
    "release_year",
    "distributor",
    "genre",
    "director",
    "imdb_rating",
)


def compute_movie_metrics(totals: DataFrame) -> DataFrame:
    """The ranking's rows without their rank. Means are taken per fact, not per day."""
    return (
        YEAR_GRAIN.merge(totals, *RANKING_GROUP_COLUMNS)
        .groupBy(*RANKING_GROUP_COLUMNS)
        .agg(
            total("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"), F.sum("row_count")).alias("avg_daily_revenue"),
            F.expr("max(best_revenue) AS best_daily_revenue"),
            F.sum(YEAR_GRAIN.days).alias("days_in_data"),
            ratio(F.sum("theaters"), F.sum("rows_with_theaters")).alias("avg_theaters"),
        )
    )


def rank_totals(totals: DataFrame) -> DataFrame:
    """The ranking, from yearly fact totals that carry the ``RANKED_BY`` columns. Starts no job."""
    ranked = with_lazy_rank(
        compute_movie_metrics(totals), "total_revenue", "revenue_rank"
    )
    return ranked.selectExpr(*schemas.RANKING.names)


def rank_movies(facts: Facts) -> DataFrame:
    """All movies by total revenue, with daily mean, best day, days reported and mean theaters."""
    return rank_totals(facts.totals(*RANKING_GROUP_COLUMNS))


def compare_rankings(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Each movie's total and rank beside its earlier ones, which are null for a new entry."""
    before = previous.selectExpr(
        *RANKING_GROUP_COLUMNS,
        "total_revenue AS previous_total",
        "revenue_rank AS previous_rank"
    )
    now = current.selectExpr(*RANKING_GROUP_COLUMNS, "total_revenue", "revenue_rank")
    return lookup(now, before, RANKING_GROUP_COLUMNS, "left", match_nulls=True)


def rank_without_double_counting(reports: DataFrame, responses: DataFrame) -> DataFrame:
    """Rank movie ids, giving each title key to the movie of its earliest valid response.

    ``reports`` should hold one row per report id, so that each report counts exactly once.
    """
    owners = responses.groupBy("title_jk").agg(
        F.expr("min(struct(loaded_at, imdb_id)).imdb_id AS imdb_id")
    )
    owned = lookup(YEAR_GRAIN.total(reports, "title_jk"), owners, "title_jk")
    years = YEAR_GRAIN.merge(owned, "imdb_id", least=["title_jk"])
    movies = years.groupBy("imdb_id").agg(
        F.expr("min(title_jk) AS title_jk"),
        total("revenue").alias("total_revenue"),
        F.expr("sum(row_count) AS reports"),
        F.sum(YEAR_GRAIN.days).alias("days_in_data"),
    )
    return with_lazy_rank(movies, "total_revenue", "revenue_rank")
