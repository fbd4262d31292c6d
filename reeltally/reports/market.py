"""Yearly revenue reports by distributor and genre."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.measures import ratio, total
from reeltally.functions.text import listed_names
from reeltally.operators.ranking import with_rank
from reeltally.operators.reuse import materialize
from reeltally.plans.totals import YEARLY_REVENUE_GRAIN, Facts
from reeltally.reports.periods import with_year_share

UNKNOWN_GENRE = "Unknown"


def _aggregate_by_movie_year(facts: Facts, attribute_col: str) -> DataFrame:
    totals_df = facts.totals("imdb_id", attribute_col, grain=YEARLY_REVENUE_GRAIN)
    by_year = totals_df.groupBy(
        F.expr("year(period) AS year"), "imdb_id", attribute_col
    )
    return by_year.agg(F.expr("sum(revenue) AS revenue"))


def compute_market_shares(facts: Facts) -> DataFrame:
    """Compute revenue, market share, rank and prior-year revenue per year and distributor."""
    yearly_df = materialize(
        _aggregate_by_movie_year(facts, "distributor")
        .groupBy("year", "distributor")
        .agg(total("revenue").alias("total_revenue"), F.expr("count(*) AS movies"))
    )
    prior_year_window = (
        Window.partitionBy("distributor").orderBy("year").rangeBetween(-1, -1)
    )
    ranked_df = with_rank(
        yearly_df, "total_revenue", "year_rank", ["year"], bound=yearly_df
    )
    return with_year_share(
        ranked_df, "total_revenue", "market_share", yearly_df
    ).select(
        *yearly_df.columns,
        "market_share",
        "year_rank",
        F.max("total_revenue").over(prior_year_window).alias("previous_revenue"),
    )


def compute_genre_revenue(facts: Facts) -> DataFrame:
    """Compute yearly revenue per genre, both in full and split evenly across a movie's genres."""
    parsed_genres = listed_names("genre")
    genres = F.when(F.size(parsed_genres) > 0, parsed_genres).otherwise(
        F.lit([UNKNOWN_GENRE])
    )
    return (
        _aggregate_by_movie_year(facts, "genre")
        .withColumn("genres", genres)
        .withColumn("genre", F.explode("genres"))
        .groupBy("year", "genre")
        .agg(
            total("revenue").alias("total_revenue"),
            F.sum(ratio("revenue", F.size("genres"))).alias("shared_revenue"),
            F.expr("count(DISTINCT imdb_id) AS movies"),
        )
    )
