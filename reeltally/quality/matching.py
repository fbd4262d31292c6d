"""Title matching audits: unmatched titles, false matches and movie ids that share titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.documents import get_json_field
from reeltally.functions.measures import total
from reeltally.functions.parsing import written_date
from reeltally.functions.text import title_key
from reeltally.operators.components import connected_components
from reeltally.operators.joins import lookup, lookup_skewed
from reeltally.operators.ranking import with_rank
from reeltally.operators.reuse import materialize
from reeltally.operators.similarity import edit_distance_join
from reeltally.plans.silver import IS_COMPLETE, is_valid_response

# A larger gap between the release date and the first revenue date suggests a false match.
MAX_RELEASE_GAP_DAYS = 365


def find_unmatched_titles(
    bronze_revenue: DataFrame, bronze_movies: DataFrame
) -> DataFrame:
    """Return title keys with no valid response, ranked by revenue to prioritize fetching."""
    join_key = title_key("title").alias("title_jk")
    title_stats = (
        bronze_revenue.filter(IS_COMPLETE)
        .groupBy(join_key)
        .agg(
            F.expr("count(*) AS revenue_rows"),
            total("revenue").alias("total_revenue"),
            F.expr("count(DISTINCT title) AS spellings"),
            F.expr("min(report_date) AS first_date"),
            F.expr("max(report_date) AS last_date"),
        )
    )
    valid_counts = bronze_movies.groupBy(join_key).agg(
        F.count_if(is_valid_response()).alias("valid")
    )
    unmatched = (
        lookup(title_stats, valid_counts, "title_jk", "left")
        .filter("coalesce(valid, 0) = 0")
        .selectExpr(
            "title_jk",
            "if(valid IS NULL, 'not_stored', 'invalid_response') AS reason",
            *title_stats.columns[1:],
        )
    )
    return with_rank(unmatched, "total_revenue", "priority")


def find_suspect_matches(revenue: DataFrame, responses: DataFrame) -> DataFrame:
    """Find matches with a different response title or a release date far from the first revenue."""
    title_mismatch = title_key(get_json_field("response", "Title")) != F.col("title_jk")
    matches = responses.groupBy("title_jk", "imdb_id").agg(
        F.min(written_date(get_json_field("response", "Released"))).alias(
            "released_date"
        ),
        (F.count_if(title_mismatch) > 0).alias("title_mismatch"),
    )
    opening_dates = revenue.groupBy("title_jk").agg(
        F.expr("min(revenue_date) AS opening_date")
    )
    return (
        lookup(matches, opening_dates, "title_jk")
        .withColumn("gap_days", F.datediff("opening_date", "released_date"))
        .selectExpr(
            "title_jk",
            "imdb_id",
            "opening_date",
            "released_date",
            "gap_days",
            f"coalesce(abs(gap_days) > {MAX_RELEASE_GAP_DAYS}, false) AS date_mismatch",
            "title_mismatch",
        )
        .filter("date_mismatch OR title_mismatch")
    )


def suggest_matches(
    revenue: DataFrame, movies: DataFrame, max_distance: int = 2, min_length: int = 6
) -> DataFrame:
    """Fuzzy-match unmatched title keys to the nearest known key within ``max_distance`` edits."""
    has_min_length = F.length("title_jk") >= min_length
    known_titles = materialize(
        movies.filter(has_min_length)
        .groupBy("title_jk")
        .agg(F.expr("min(imdb_id) AS imdb_id"))
    )
    revenue_titles = revenue.select("title_jk").distinct().filter(has_min_length)
    unmatched = revenue_titles.join(known_titles, "title_jk", "left_anti")
    best_matches = (
        edit_distance_join(unmatched, known_titles.select("title_jk"), max_distance)
        .groupBy("probe")
        .agg(
            F.expr("min(struct(distance, target)) AS best"),
            F.expr("count(*) AS candidates"),
        )
        .selectExpr("probe", "best.target AS title_jk", "best.distance", "candidates")
    )
    return lookup(best_matches, known_titles, "title_jk").selectExpr(
        "probe AS title_jk",
        "title_jk AS matched_title_jk",
        "imdb_id",
        "distance",
        "candidates",
    )


def cluster_movie_ids(responses: DataFrame) -> DataFrame:
    """Group movie ids into connected components linked by shared request or response titles."""
    title_keys = F.array_compact(
        F.array("title_jk", title_key(get_json_field("response", "Title")))
    )
    links = materialize(
        responses.select("imdb_id", F.explode(title_keys).alias("title_jk")).distinct()
    )
    # Linking each title's ids to its minimum id gives the same components as linking all pairs.
    min_ids = links.groupBy("title_jk").agg(F.expr("min(imdb_id) AS anchor"))
    edges = lookup_skewed(links, min_ids, "title_jk", scatter_by="imdb_id")
    components = connected_components(edges.drop("title_jk"))

    # Count each title only under its minimum id, and reduce to one row per id.
    title_weights = links.selectExpr("imdb_id", "0 AS titles").union(
        min_ids.selectExpr("anchor", "1")
    )
    title_counts = title_weights.groupBy("imdb_id").agg(F.expr("sum(titles) AS titles"))
    clustered = materialize(
        lookup(
            title_counts, components.toDF("imdb_id", "component"), "imdb_id", "left"
        ).selectExpr("imdb_id", "coalesce(component, imdb_id) AS group_id", "titles")
    )
    cluster_sizes = clustered.groupBy("group_id").agg(
        F.expr("count(*) AS group_movies"), F.expr("sum(titles) AS group_titles")
    )
    return lookup_skewed(
        clustered.drop("titles"), cluster_sizes, "group_id", scatter_by="imdb_id"
    )
