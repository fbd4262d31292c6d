"""Reconciliation audits from bronze to the fact table, covering dropped rows and join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import ratio, total, total_or_zero
from reeltally.functions.text import title_key
from reeltally.operators.joins import lookup, union_by_name
from reeltally.plans.silver import IS_COMPLETE
from reeltally.plans.totals import count_facts_per_report
from reeltally.sources.warehouse import MERGE_KEYS, Warehouse

# Tolerance range for reported revenue, as a percentage of the box office total.
AGREEMENT_RANGE_PERCENT = (80, 120)


def _compute_fanout(movies: DataFrame) -> DataFrame:
    return (
        count_facts_per_report(movies)
        .groupBy("title_jk")
        .agg(
            F.expr("sum(responses) AS responses"),
            F.expr("count(*) AS imdb_ids"),
            F.expr("sum(facts) AS multiplier"),
        )
    )


def _aggregate_by_title(revenue: DataFrame) -> DataFrame:
    return revenue.groupBy("title_jk").agg(
        F.expr("count(*) AS revenue_rows"), total("revenue").alias("reported_revenue")
    )


def reconcile_layers(bronze_revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Return yearly counts and revenue for bronze, incomplete, unmatched, matched and fact rows."""
    join_key = F.when(F.expr(IS_COMPLETE), title_key("title")).alias("title_jk")
    title_totals = bronze_revenue.groupBy(
        F.expr("year(report_date) AS year"), join_key
    ).agg(F.expr("count(*) AS reports"), F.expr("sum(revenue) AS revenue"))
    weights = {
        "bronze": "1",
        "incomplete": "int(title_jk IS NULL)",
        "unmatched": "int(title_jk IS NOT NULL AND multiplier IS NULL)",
        "matched": "int(multiplier IS NOT NULL)",
        "fact": "coalesce(multiplier, 0)",
    }
    metrics = []
    for name, weight in weights.items():
        metrics.append(F.expr(f"sum(reports * {weight}) AS {name}_rows"))
        metrics.append(
            total_or_zero(F.expr(f"revenue * {weight}")).alias(f"{name}_revenue")
        )
    return (
        lookup(title_totals, _compute_fanout(movies), "title_jk", "left")
        .groupBy("year")
        .agg(*metrics)
    )


def find_fanout_titles(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Return titles whose fact revenue is inflated by join fan-out, with the excess amount."""
    fanout_titles = _compute_fanout(movies).filter("multiplier > 1")
    return fanout_titles.join(_aggregate_by_title(revenue), "title_jk").selectExpr(
        "*", "reported_revenue * (multiplier - 1) AS excess_revenue"
    )


def check_merge_keys(warehouse: Warehouse) -> DataFrame:
    """Check that the merge key of each silver and gold table is non-null and unique."""
    checks = []
    for name, table in warehouse.tables(MERGE_KEYS).items():
        keys = MERGE_KEYS[name]
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        key_counts = table.read().groupBy(*keys).agg(F.expr("count(*) AS copies"))
        checks.append(
            key_counts.selectExpr("copies", f"{keys_not_null} AS filled").selectExpr(
                f"'{name}' AS table_name",
                "coalesce(sum(copies), 0) AS row_count",
                "coalesce(sum(if(filled, 0, copies)), 0) AS null_key_rows",
                "count_if(filled) AS distinct_keys",
                "count_if(filled AND copies > 1) AS repeated_keys",
                "coalesce(max(if(filled, copies, 0)), 0) AS max_rows_per_key",
            )
        )
    return union_by_name(checks).selectExpr(
        "*", "null_key_rows = 0 AND repeated_keys = 0 AS passed"
    )


def reconcile_box_office(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Compare each movie's box office total from the metadata with the sum of its daily reports."""
    max_box_office = F.expr("max(box_office) AS box_office")
    links = movies.groupBy("imdb_id", "title_jk").agg(max_box_office)
    min_pct, max_pct = AGREEMENT_RANGE_PERCENT
    # A box office total that overflows 38 digits when scaled far exceeds any reported revenue.
    verdict_expr = f"""
        CASE WHEN coverage IS NULL THEN 'unknown'
             WHEN reported_revenue * 100 > try_multiply(box_office, {max_pct}) THEN 'over'
             WHEN reported_revenue * 100 >= try_multiply(box_office, {min_pct}) THEN 'agrees'
             ELSE 'under' END AS verdict"""
    coverage = ratio("reported_revenue", F.expr("if(box_office > 0, box_office, NULL)"))
    return (
        lookup(links, _aggregate_by_title(revenue), "title_jk", "left")
        .groupBy("imdb_id")
        .agg(max_box_office, total("reported_revenue").alias("reported_revenue"))
        .withColumn("coverage", coverage)
        .selectExpr("*", verdict_expr)
    )
