"""Sketch-based approximations that scan the reports once and shuffle only small summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reeltally.schemas import INT, LONG, TEXT, build_schema
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse

TITLE_SKETCHES = build_schema(
    year=INT, distributor=TEXT, reports=LONG, titles=BinaryType()
)

# Minimum theater count for a wide release.
WIDE_RELEASE_THEATERS = 600

_HLL_BUCKET_BITS = 14  # 0.8% standard error
_KLL_SIZE = 8192  # about 0.04% rank error


def title_sketches_table(warehouse: Warehouse) -> Table:
    """Return the table of HyperLogLog title sketches per year and distributor."""
    return warehouse.table("gold/title_sketches", TITLE_SKETCHES)


def build_title_sketches(revenue_df: DataFrame) -> DataFrame:
    """Build rows for :func:`title_sketches_table`. Sketches of new reports can be appended."""
    return revenue_df.groupBy(F.expr("year(revenue_date) AS year"), "distributor").agg(
        F.expr("count(*) AS reports"),
        # Hash the key first because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("title_jk"), _HLL_BUCKET_BITS).alias("titles"),
    )


def estimate_distinct_titles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct title counts per distributor and year, per year, and overall."""
    level_sql = (
        "CASE grouping_id() WHEN 0 THEN 'distributor' WHEN 1 THEN 'year' ELSE 'all' END"
    )
    rollup_df = sketches_df.rollup("year", "distributor").agg(
        F.expr(f"{level_sql} AS level"),
        F.expr("sum(reports) AS reports"),
        F.expr("hll_sketch_estimate(hll_union_agg(titles)) AS titles_estimate"),
    )
    return rollup_df.selectExpr(
        "level", "year", "distributor", "reports", "titles_estimate"
    )


def estimate_revenue_quantiles(revenue_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of revenue per year and release size.

    The sketch stores integers, so every estimate is a revenue value present in the input.
    """
    release_size_sql = f"""
        CASE WHEN theaters >= {WIDE_RELEASE_THEATERS} THEN 'wide'
             WHEN theaters IS NOT NULL THEN 'limited'
             ELSE 'unknown' END AS release_size"""
    sketches_df = revenue_df.groupBy(
        F.expr("year(revenue_date) AS year"), F.expr(release_size_sql)
    ).agg(
        F.expr("count(*) AS reports"),
        F.expr(f"kll_sketch_agg_bigint(bigint(revenue), {_KLL_SIZE}) AS sketch"),
    )
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS DECIMAL(18, 0)) AS p{p}"
        for p in (50, 90, 99)
    )
    return sketches_df.selectExpr("year", "release_size", "reports", *quantile_exprs)


def estimate_frequent_titles(
    revenue_df: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find all titles with at least ``min_share`` of a year's reports, and none below half that.

    The frequent-items sketch has an error of at most 3.5 * reports / tracked items. It is sized to
    keep that below 1/8 of ``min_share``, so a threshold of 3/4 is safe for any row order.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(32 / min_share)
    yearly_df = revenue_df.groupBy(F.expr("year(revenue_date) AS year")).agg(
        F.expr("count(*) AS year_reports"),
        F.expr(f"approx_top_k(title_jk, {top_k}, {max_items_tracked}) AS leaders"),
    )
    titles_df = yearly_df.selectExpr(
        "year", "inline(leaders) AS (title_jk, reports_estimate)", "year_reports"
    )
    return titles_df.filter(
        F.col("reports_estimate") >= 0.75 * min_share * F.col("year_reports")
    )
