"""Director and actor rankings by movie revenue and by co-star network centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import total
from reeltally.functions.text import listed_names
from reeltally.operators.cooccurrence import (
    count_partners,
    prepare_memberships,
    page_rank,
)
from reeltally.operators.ranking import with_rank
from reeltally.operators.reuse import materialize
from reeltally.plans.totals import YEARLY_REVENUE_GRAIN, Facts
from reeltally.session import run_concurrently


def rank_people(facts: Facts) -> DataFrame:
    """Rank directors and actors within each role by the total revenue of their movies."""
    credits_df = (
        facts.totals("imdb_id", "director", "actors", grain=YEARLY_REVENUE_GRAIN)
        .groupBy("imdb_id", "director", "actors")
        .agg(F.expr("sum(revenue) AS revenue"))
        .selectExpr(
            "*", "stack(2, 'director', director, 'actor', actors) AS (role, names)"
        )
    )
    people_df = (
        credits_df.withColumn("person", F.explode(listed_names("names")))
        .groupBy("role", "person", "imdb_id")
        .agg(F.expr("sum(revenue) AS revenue"))
        .groupBy("role", "person")
        .agg(
            total("revenue").alias("total_revenue"),
            F.expr("count(*) AS movies"),
            F.expr("min(struct(-revenue, imdb_id)).imdb_id AS top_imdb_id"),
        )
    )
    return with_rank(people_df, "total_revenue", "role_rank", ["role"])


def rank_cast_network(
    movies_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the co-star count and PageRank over shared movies for each actor with a co-star."""
    credits_df = movies_df.select(
        F.col("imdb_id").alias("team"),
        F.explode(listed_names("actors")).alias("member"),
    )
    memberships = prepare_memberships(credits_df.distinct())
    co_star_counts_df, scores_df = run_concurrently(
        movies_df.sparkSession,
        lambda: materialize(count_partners(memberships)),
        lambda: page_rank(memberships, iterations, damping),
    )
    return co_star_counts_df.join(scores_df, "member").toDF(
        "actor", "co_stars", "score"
    )
