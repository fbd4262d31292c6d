"""Revenue reports aggregated by calendar period."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.measures import ratio, total
from reeltally.operators.joins import lookup
from reeltally.operators.ranking import filter_top_ranked
from reeltally.operators.reuse import materialize
from reeltally.plans.totals import YEARLY_REVENUE_GRAIN, YEAR_GRAIN, Facts, Grain

MONTH_GRAIN = Grain(
    period="trunc(revenue_date, 'month')",
    sums=YEAR_GRAIN.sums,
    day_no="day(revenue_date) - 1",
    day_count=31,
)

_WEEKS_INTO_YEAR = "int((dayofyear(revenue_date) - 1) DIV 7)"

# One period per year and weekday, keyed by that weekday's first date in the year.
WEEKDAY_GRAIN = Grain(
    period=f"date_sub(revenue_date, 7 * {_WEEKS_INTO_YEAR})",
    sums={
        "revenue": "sum(revenue)",
        "screened_revenue": "sum(if(theaters > 0, revenue, NULL))",
        "theaters": "sum(if(theaters > 0, theaters, NULL))",
    },
    day_no=_WEEKS_INTO_YEAR,
    day_count=53,
)


def with_year_share(
    df: DataFrame, amount_col: str, output_col: str, population_df: DataFrame
) -> DataFrame:
    """Add ``output_col``: ``amount_col`` divided by its yearly total in ``population_df``."""
    year_totals_df = population_df.groupBy("year").agg(
        F.sum(amount_col).alias(output_col)
    )
    return lookup(df, year_totals_df, "year", "left").withColumn(
        output_col, ratio(amount_col, output_col)
    )


def get_top_movies_by_year(facts: Facts, top_n: int = 10) -> DataFrame:
    """Return each year's top movies by revenue earned in that year."""
    grain = replace(YEAR_GRAIN, sums=YEARLY_REVENUE_GRAIN.sums)
    totals_df = grain.merge(
        facts.totals("imdb_id", "title", grain=grain), "imdb_id", least=["title"]
    )
    movie_years_df = materialize(
        totals_df.select(
            F.expr("year(period) AS year"),
            "imdb_id",
            "title",
            F.expr("CAST(revenue AS DECIMAL(38, 0)) AS year_revenue"),
            grain.days.alias("days_in_data"),
        )
    )
    top_movies_df = filter_top_ranked(
        movie_years_df, "year_revenue", "year_rank", ["year"], top_n
    )
    return with_year_share(
        top_movies_df, "year_revenue", "year_share", movie_years_df
    ).selectExpr(
        "year",
        "imdb_id",
        "title",
        "year_rank",
        "year_revenue",
        "days_in_data",
        "year_share",
    )


def build_calendar_rollup(facts: Facts) -> DataFrame:
    """Roll up totals by month, quarter and year, with a grand total."""
    levels = ("year", "quarter", "month")
    calendar_cols = {level: F.expr(f"{level}(period)") for level in levels}
    movie_months_df = materialize(facts.totals("imdb_id", grain=MONTH_GRAIN))
    totals_df = (
        MONTH_GRAIN.merge(movie_months_df)
        .withColumns(calendar_cols)
        .rollup(*levels)
        .agg(
            total("revenue").alias("total_revenue"),
            F.expr("sum(row_count) AS fact_rows"),
            F.sum(MONTH_GRAIN.days).alias("days"),
            ratio(F.sum("theaters"), F.sum("rows_with_theaters")).alias("avg_theaters"),
        )
    )
    movie_counts_df = (
        movie_months_df.withColumns(calendar_cols)
        .rollup(*levels)
        .agg(F.expr("count(DISTINCT imdb_id) AS movies"))
    )
    level_sql = """
        CASE WHEN month IS NOT NULL THEN 'month'
             WHEN quarter IS NOT NULL THEN 'quarter'
             WHEN year IS NOT NULL THEN 'year'
             ELSE 'all' END AS level"""
    return lookup(totals_df, movie_counts_df, levels, match_nulls=True).selectExpr(
        level_sql,
        *levels,
        "total_revenue",
        "fact_rows",
        "movies",
        "days",
        "avg_theaters",
    )


def build_weekday_profile(facts: Facts) -> DataFrame:
    """Break down each year's revenue by day of the week, in total and per theater."""
    weekdays_df = WEEKDAY_GRAIN.merge(facts.totals(grain=WEEKDAY_GRAIN)).withColumns(
        {"year": F.year("period"), "days": WEEKDAY_GRAIN.days}
    )
    return weekdays_df.select(
        "year",
        F.expr("dayofweek(period) - 1 AS day_of_week"),
        F.expr("dayname(period) AS day_name"),
        F.expr("CAST(revenue AS DECIMAL(38, 0)) AS total_revenue"),
        "days",
        ratio("revenue", "days").alias("revenue_per_day"),
        ratio("revenue", F.sum("revenue").over(Window.partitionBy("year"))).alias(
            "year_share"
        ),
        ratio("screened_revenue", "theaters").alias("revenue_per_theater"),
    )
