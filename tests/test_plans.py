"""Tests for physical plan properties that only appear and matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from reeltally.operators.cooccurrence import prepare_memberships, page_rank
from reeltally.operators.joins import lookup, lookup_and_replicate, lookup_skewed
from reeltally.operators.merge import get_rows_to_insert
from reeltally.operators.ranking import filter_top_ranked, with_lazy_rank, with_rank
from reeltally.plans import queries
from reeltally.plans.dimensions import build_dim_date, build_fact_revenue
from reeltally.plans.totals import YEARLY_REVENUE_GRAIN, compute_movie_totals
from reeltally.quality.matching import cluster_movie_ids
from reeltally.reports.titles import aggregate_by_title_day
from tests.support import LARGE_DATA_CONF, get_executed_plan, create_session

NUM_ROWS = 30_000

# Scale Spark's partition size thresholds down to match the small test data.
SMALL_PARTITIONS_CONF = LARGE_DATA_CONF | {
    "spark.sql.files.minPartitionNum": "8",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_skewed_revenue(session):
    """Return clean revenue data in which one title and one ID each account for a third of the rows."""
    return session.range(0, NUM_ROWS, 1, 16).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS id",
        "string(if(id % 3 = 1, 0, id % 2000)) AS title_jk",
        "DATE '2024-01-01' AS revenue_date",
        "xxhash64(id) AS revenue",
        "xxhash64(id, 1) AS theaters",
    )


@pytest.fixture(scope="module")
def skewed(spark):
    return make_skewed_revenue(create_session(spark, SMALL_PARTITIONS_CONF))


def max_rows_per_task(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow().column("task")
    )
    return max(partition_ids.value_counts().field("counts").to_pylist())


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, sample, capsys):
    aggregate_by_title_day(queries.silver_revenue_clean(spark, sample)).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "[IsNotNull(report_date), IsNotNull(title), IsNotNull(revenue)]" in plan
    scanned_columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1])
    assert scanned_columns == ["report_date", "title", "revenue", "theaters"]


@pytest.mark.parametrize(
    "query", [queries.silver_movies_clean, queries.silver_ratings_flatten]
)
def test_response_is_parsed_once(spark, sample, query):
    assert get_executed_plan(query(spark, sample)).count("parseJson") == 1


def test_missing_titles_prunes_response_column(spark, sample):
    assert "response" not in get_executed_plan(queries.missing_titles(spark, sample))


def test_hot_key_is_split_in_join_to_own_aggregate(skewed):
    joined_df = lookup(skewed, skewed.groupBy("title_jk").count(), "title_jk")
    assert max_rows_per_task(joined_df) < NUM_ROWS / 10


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.adaptive.enabled": "false"},
        {
            "spark.sql.shuffle.partitions": "2001",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        },
    ],
)
def test_hot_key_is_split_without_aqe_or_with_many_partitions(spark, settings):
    df = make_skewed_revenue(create_session(spark, SMALL_PARTITIONS_CONF | settings))
    joined_df = lookup_skewed(df, df.select("title_jk").distinct(), "title_jk")
    assert max_rows_per_task(joined_df) < NUM_ROWS / 10


@pytest.mark.parametrize("stored_id", ["concat('other ', id)", "concat(id, '000')"])
@pytest.mark.parametrize("by_spark", ["true", "false"])
def test_hot_id_is_split_in_merge(spark, stored_id, by_spark):
    settings = SMALL_PARTITIONS_CONF | {"spark.sql.adaptive.skewJoin.enabled": by_spark}
    source_df = make_skewed_revenue(create_session(spark, settings))
    target_df = source_df.selectExpr(f"{stored_id} AS id")
    assert (
        max_rows_per_task(get_rows_to_insert(source_df, target_df, ["id"]))
        < NUM_ROWS / 10
    )


def test_hot_title_is_split_in_fact_join(skewed):
    movies_df = skewed.selectExpr("title_jk", "title_jk AS imdb_id").distinct()
    dim_movie_df = movies_df.selectExpr("imdb_id", "bigint(imdb_id) AS movie_key")
    dim_date_df = skewed.selectExpr(
        "revenue_date AS full_date", "20240101 AS date_key"
    ).distinct()
    assert (
        max_rows_per_task(
            build_fact_revenue(skewed, movies_df, dim_movie_df, dim_date_df)
        )
        < NUM_ROWS / 10
    )


def test_movie_with_many_titles_aggregates_to_one_total(skewed):
    links_df = skewed.selectExpr(
        "string(revenue) AS title_jk", "id AS imdb_id", "1L AS responses"
    )
    title_totals_df = links_df.selectExpr(
        "title_jk", "DATE '2024-01-01' AS period", "5L AS best_revenue", "5L AS revenue"
    )
    movie_totals_df = compute_movie_totals(
        title_totals_df, links_df, YEARLY_REVENUE_GRAIN
    )
    assert max_rows_per_task(movie_totals_df) < NUM_ROWS / 10
    (hot_key_row,) = movie_totals_df.filter("imdb_id = '0'").collect()
    assert (hot_key_row.best_revenue, hot_key_row.revenue) == (
        5,
        5 * (NUM_ROWS // 3) ** 2,
    )


def test_large_movie_id_cluster_is_distributed_without_aqe_skew_join(spark):
    settings = SMALL_PARTITIONS_CONF | {"spark.sql.adaptive.skewJoin.enabled": "false"}
    responses_df = make_skewed_revenue(create_session(spark, settings)).selectExpr(
        "id AS title_jk", "string(revenue) AS imdb_id", "parse_json('{}') AS response"
    )
    clusters_df = cluster_movie_ids(responses_df)
    assert max_rows_per_task(clusters_df) < NUM_ROWS / 10
    assert (
        clusters_df.filter(
            f"group_movies = {NUM_ROWS // 3} AND group_titles = 1"
        ).count()
        == NUM_ROWS // 3
    )


def test_single_row_replication_is_distributed_across_tasks(skewed):
    df = skewed.sparkSession.range(1)
    replicated_df = lookup_and_replicate(
        df, df.withColumn("times", F.lit(100 * NUM_ROWS)), "id", "times"
    )
    assert max_rows_per_task(replicated_df) < 10 * NUM_ROWS


def test_global_rank_is_distributed_despite_ties(skewed):
    assert max_rows_per_task(with_rank(skewed, "id", "rank")) < NUM_ROWS / 10


def test_lazy_rank_is_distributed_and_evaluates_input_once(skewed):
    totals_df = skewed.selectExpr("revenue", "nullif(int(id) - 500, 7) AS total")
    ranked_df = with_lazy_rank(totals_df, "total", "rank")
    assert max_rows_per_task(ranked_df) < NUM_ROWS / 10
    assert get_executed_plan(ranked_df).count("Range (") == 1
    assert sorted(ranked_df.collect()) == sorted(
        with_rank(totals_df, "total", "rank").collect()
    )


def count_shuffled_rows(plan):
    """Return the number of shuffle records written by all exchanges in an executed physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    children_total = sum(
        count_shuffled_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    if plan.nodeName() != "Exchange":
        return children_total
    return children_total + plan.metrics().apply("shuffleRecordsWritten").value()


def test_dim_date_is_built_without_shuffling_revenue_rows(large, sample):
    revenue_df = queries.silver_revenue_clean(large, sample)
    dates_df = build_dim_date(revenue_df, queries.silver_movies_clean(large, sample))
    dates_df.collect()
    assert (
        0
        < count_shuffled_rows(dates_df._jdf.queryExecution().executedPlan())
        < revenue_df.count() / 10
    )


def test_page_rank_salts_hot_actor_and_movie_keys_and_reuses_exchanges(skewed):
    memberships_df = prepare_memberships(
        skewed.selectExpr("title_jk AS team", "id AS member").distinct()
    )
    plan = get_executed_plan(page_rank(memberships_df, iterations=3, damping=0.85))
    assert (
        len(re.findall(r"ReusedExchange .*hashpartitioning\((member|pot).*salt", plan))
        >= 4
    )


def test_top_n_applies_partial_window_group_limit_before_shuffle(skewed):
    plan = get_executed_plan(
        filter_top_ranked(skewed, "revenue", "rank", ["revenue_date"], top=10)
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)
