"""Data quality audits of ingested revenue reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.calendar import LATE_AFTER_DAYS, RUN_GAP_DAYS, days_until
from reeltally.operators.joins import lookup_skewed
from reeltally.operators.reuse import materialize
from reeltally.plans.silver import IS_COMPLETE


def profile_file_quality(bronze_revenue: DataFrame) -> DataFrame:
    """Count missing values, negative revenue, duplicate ids and late reports per source file."""
    file_stats = (
        bronze_revenue.withColumn("delay", days_until("report_date", "loaded_at"))
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if(NOT ({IS_COMPLETE})) AS incomplete_rows"),
            F.expr("count_if(id IS NULL) AS null_id_rows"),
            F.expr("count_if(revenue < 0) AS negative_rows"),
            F.expr(f"count_if(delay > {LATE_AFTER_DAYS}) AS late_rows"),
            F.expr("max(delay) AS max_delay_days"),
            F.expr("min(report_date) AS first_date"),
            F.expr("max(report_date) AS last_date"),
        )
    )
    # Most ids are unique and cannot be resent or surplus, so only duplicate ids are joined back.
    duplicate_ids = (
        bronze_revenue.groupBy("id")
        .agg(F.expr("count(*) AS copies"), F.expr("min(loaded_at) AS first_loaded_at"))
        .filter("copies > 1")
    )
    duplicate_stats = (
        lookup_skewed(bronze_revenue, materialize(duplicate_ids), "id")
        .groupBy("source_file")
        .agg(
            F.expr("count_if(loaded_at > first_loaded_at) AS resent_rows"),
            F.expr("count(*) - count(DISTINCT id) AS surplus_id_rows"),
        )
    )
    return file_stats.join(duplicate_stats, "source_file", "left").selectExpr(
        "source_file",
        "row_count",
        "incomplete_rows",
        "null_id_rows",
        "negative_rows",
        "coalesce(resent_rows, 0) AS resent_rows",
        "coalesce(surplus_id_rows, 0) AS surplus_id_rows",
        "late_rows",
        "max_delay_days",
        "first_date",
        "last_date",
    )


def find_ignored_corrections(bronze_revenue: DataFrame) -> DataFrame:
    """Find revenue updates to existing ids that an insert-only merge after each load would skip."""
    reports = bronze_revenue.filter(IS_COMPLETE).select(
        "id", "source_file", "revenue", "loaded_at"
    )
    changed_ids = (
        reports.groupBy("id")
        .agg(
            F.expr("min(loaded_at) AS first_loaded_at"),
            F.expr(
                "min(loaded_at) < max(loaded_at) AND min(revenue) < max(revenue) AS changed"
            ),
        )
        .filter("changed")
    )
    candidates = materialize(lookup_skewed(reports, materialize(changed_ids), "id"))
    originals = (
        candidates.filter("loaded_at = first_loaded_at")
        .select("id", "revenue")
        .distinct()
    )
    corrections = lookup_skewed(candidates, originals, ["id", "revenue"], "left_anti")
    first_revenue = originals.groupBy("id").agg(F.expr("max(revenue) AS first_revenue"))
    return lookup_skewed(corrections, first_revenue, "id").select(
        "id",
        "source_file",
        "revenue",
        "first_revenue",
        F.expr("CAST(revenue - first_revenue AS DECIMAL(38, 0)) AS difference"),
        days_until("first_loaded_at", "loaded_at").alias("days_later"),
    )


def find_duplicates_across_ids(revenue: DataFrame) -> DataFrame:
    """Find cleaned reports that differ only by id, which a merge on id cannot deduplicate."""
    content_cols = ("title_jk", "revenue_date", "revenue", "theaters", "distributor")
    hashed = revenue.filter("id IS NOT NULL").withColumn(
        "hash", F.xxhash64(*content_cols)
    )
    # Nearly all rows are unique, so filter them out by content hash before comparing ids.
    duplicate_hashes = hashed.groupBy("hash").count().filter("count > 1")
    return (
        lookup_skewed(hashed, materialize(duplicate_hashes), "hash", "left_semi")
        .groupBy(*content_cols)
        .agg(F.expr("count(DISTINCT id) AS ids"), F.expr("min(id) AS smallest_id"))
        .filter("ids > 1")
        .withColumn("excess_revenue", F.expr("revenue * (ids - 1)"))
    )


def find_reporting_gaps(revenue: DataFrame) -> DataFrame:
    """Find date ranges with no reports within each of a title's theatrical runs."""
    prev_date = F.lag("revenue_date").over(
        Window.partitionBy("title_jk").orderBy("revenue_date")
    )
    return (
        revenue.select("title_jk", "revenue_date")
        .distinct()
        .withColumn("step", F.datediff("revenue_date", prev_date))
        .filter(F.col("step").between(2, RUN_GAP_DAYS))
        .selectExpr(
            "title_jk",
            "date_sub(revenue_date, step - 1) AS first_missing_date",
            "date_sub(revenue_date, 1) AS last_missing_date",
            "step - 1 AS missing_days",
        )
    )
