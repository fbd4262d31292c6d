"""Reports that correlate ratings with revenue and compare rating sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import ratio
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import exact_median
from reeltally.operators.reuse import materialize
from reeltally.plans.totals import YEARLY_REVENUE_GRAIN, Facts

# Minimum score difference, in points, for a movie to count as disputed.
DISAGREEMENT_THRESHOLD = 30


def get_max_scores(ratings_df: DataFrame) -> DataFrame:
    """Return the maximum ``score`` per movie and source, ignoring null sources and scores."""
    scored_df = ratings_df.filter(
        "rating_source IS NOT NULL AND rating_score_100 IS NOT NULL"
    )
    return scored_df.groupBy("imdb_id", "rating_source").agg(
        F.expr("max(rating_score_100) AS score")
    )


def correlate_with_revenue(ratings_df: DataFrame, facts: Facts) -> DataFrame:
    """Compute the Pearson correlation between score and log revenue for each rating source."""
    totals_df = facts.totals("imdb_id", grain=YEARLY_REVENUE_GRAIN)
    revenue_df = totals_df.groupBy("imdb_id").agg(F.expr("sum(revenue) AS revenue"))
    movies_df = materialize(
        lookup(get_max_scores(ratings_df), revenue_df.filter("revenue > 0"), "imdb_id")
    )
    # Computed manually because Spark's corr() raises an error when either column has zero variance.
    correlation_sql = """
        if(count(*) >= 3 AND min(score) < max(score) AND min(revenue) < max(revenue),
           try_divide(covar_pop(score, ln(revenue)), stddev_pop(score) * stddev_pop(ln(revenue))),
           NULL) AS correlation"""
    source_stats_df = movies_df.groupBy("rating_source").agg(
        F.expr("count(*) AS movies"),
        ratio(F.sum("score"), F.count("*")).alias("avg_score"),
        F.expr(correlation_sql),
    )
    medians_df = exact_median(movies_df, "revenue", "median_revenue", ["rating_source"])
    return source_stats_df.join(medians_df, "rating_source").selectExpr(
        "rating_source", "movies", "avg_score", "median_revenue", "correlation"
    )


def compare_sources(ratings_df: DataFrame) -> DataFrame:
    """Compare each pair of rating sources on the movies that both have scored.

    Scores are deduplicated per movie and source before the self-join, so a movie contributes at
    most one row to each source pair, even if it appears in multiple responses.
    """
    scores_df = materialize(get_max_scores(ratings_df))
    left_df = scores_df.toDF("imdb_id", "source_a", "score_a")
    right_df = scores_df.toDF("imdb_id", "source_b", "score_b")
    score_gap = F.expr("abs(score_a - score_b)")
    movie_count = F.count("*")
    return (
        left_df.join(right_df, "imdb_id")
        .filter("source_a < source_b")
        .groupBy("source_a", "source_b")
        .agg(
            movie_count.alias("movies"),
            ratio(F.sum("score_a"), movie_count).alias("avg_score_a"),
            ratio(F.sum("score_b"), movie_count).alias("avg_score_b"),
            ratio(F.sum(score_gap), movie_count).alias("avg_gap"),
            F.expr("count_if(score_a > score_b) AS a_higher"),
            F.count_if(score_gap >= DISAGREEMENT_THRESHOLD).alias("disputed"),
        )
    )
