"""Daily and weekly revenue trends per title. These reports need no metadata.

Revenue is pre-aggregated by title and day or week, so each title's window partition has at most
one row per calendar day, regardless of how many theaters report it.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.calendar import week_start
from reeltally.functions.measures import ratio, total, total_or_zero
from reeltally.operators.ranking import with_rank
from reeltally.operators.reuse import evaluate_once


def title_date_window() -> WindowSpec:
    """Return a per-title window ordered by date, for range frames measured in calendar days."""
    return Window.partitionBy("title_jk").orderBy(F.unix_date("revenue_date"))


def aggregate_by_title_day(revenue_df: DataFrame) -> DataFrame:
    """Compute ``day_revenue`` and maximum ``theaters`` per title join key and date."""
    return revenue_df.groupBy("title_jk", "revenue_date").agg(
        total("revenue").alias("day_revenue"), F.expr("max(theaters) AS theaters")
    )


def with_age_in_days(daily_df: DataFrame) -> DataFrame:
    """Add ``age``: the number of calendar days since the title's first revenue date."""
    opening_date = F.first("revenue_date").over(title_date_window())
    return daily_df.withColumn("age", F.datediff("revenue_date", opening_date))


def get_weekly_top_titles(revenue_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top titles with their rank and revenue in the previous week."""
    reports_df = revenue_df.withColumn("week_start", week_start("revenue_date"))
    weekly_df = reports_df.groupBy("week_start", "title_jk").agg(
        total("revenue").alias("week_revenue")
    )
    title_window = Window.partitionBy("title_jk").orderBy("week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(title_window)) == 7
    )
    ranked_df = with_rank(
        weekly_df, "week_revenue", "week_rank", ["week_start"], bound=reports_df
    ).select(
        "week_start",
        "title_jk",
        "week_rank",
        "week_revenue",
        F.when(is_consecutive, F.lag("week_rank").over(title_window)).alias(
            "previous_rank"
        ),
        F.when(is_consecutive, F.lag("week_revenue").over(title_window)).alias(
            "previous_revenue"
        ),
        F.row_number().over(title_window).cast("bigint").alias("weeks_reported"),
    )
    return ranked_df.filter(F.col("week_rank") <= top_n)


def summarize_opening_weeks(revenue_df: DataFrame) -> DataFrame:
    """Compute each title's opening-week revenue, second-week hold and total-to-opening multiple."""
    titles_df = (
        with_age_in_days(aggregate_by_title_day(revenue_df))
        .groupBy("title_jk")
        .agg(
            F.expr("min(revenue_date) AS opening_date"),
            total(F.expr("if(age < 7, day_revenue, NULL)")).alias("opening_revenue"),
            total_or_zero(F.expr("if(age DIV 7 = 1, day_revenue, NULL)")).alias(
                "second_week"
            ),
            total("day_revenue").alias("total_revenue"),
            F.expr("max(if(age < 7, theaters, NULL)) AS opening_theaters"),
            F.expr("max_by(revenue_date, struct(day_revenue, -age)) AS best_date"),
        )
    )
    positive_opening_revenue = F.expr("if(opening_revenue > 0, opening_revenue, NULL)")
    return titles_df.select(
        "title_jk",
        "opening_date",
        "opening_revenue",
        F.col("second_week").alias("second_week_revenue"),
        "total_revenue",
        "opening_theaters",
        ratio("second_week", positive_opening_revenue).alias("second_week_hold"),
        ratio("total_revenue", positive_opening_revenue).alias("multiple"),
        "best_date",
    )


def compute_running_totals(revenue_df: DataFrame) -> DataFrame:
    """Compute the running total, rolling 7-day total and daily rank per title and date."""
    daily_df = aggregate_by_title_day(revenue_df).drop("theaters")
    ranked_df = with_age_in_days(
        with_rank(
            daily_df, "day_revenue", "day_rank", ["revenue_date"], bound=revenue_df
        )
    )
    running_total = F.sum("day_revenue").over(title_date_window())
    week_ago_window = title_date_window().rangeBetween(Window.unboundedPreceding, -7)
    return ranked_df.select(
        *daily_df.columns,
        running_total.alias("running_total"),
        (
            running_total - F.zeroifnull(F.sum("day_revenue").over(week_ago_window))
        ).alias("last_7_days"),
        F.expr("age + 1 AS day_no"),
        "day_rank",
    )


def find_daily_outliers(
    revenue_df: DataFrame,
    radius_days: int = 7,
    factor: int = 10,
    min_neighbours: int = 4,
) -> DataFrame:
    """Find days when a title's revenue differs from its rolling median by over ``factor`` times."""
    window_revenues = F.collect_list("day_revenue").over(
        title_date_window().rangeBetween(-radius_days, radius_days)
    )

    def build_neighbour_sql(index_sql: str) -> str:
        """Build SQL that indexes into the sorted revenues, skipping the current day's value."""
        return (
            f"get(nearby, {index_sql} + int(get(nearby, {index_sql}) >= day_revenue))"
        )

    median_terms = (
        build_neighbour_sql("int((neighbour_days - 1) DIV 2)"),
        build_neighbour_sql("int(neighbour_days DIV 2)"),
    )
    day_revenue = F.col("day_revenue")
    twice_median = F.col("twice_usual")
    direction = F.when(2 * day_revenue > factor * twice_median, "high")
    return (
        aggregate_by_title_day(revenue_df)
        .withColumn("nearby", window_revenues)
        .withColumn("nearby", evaluate_once(F.sort_array("nearby")))
        .withColumn("neighbour_days", F.size("nearby") - 1)
        .filter(F.col("neighbour_days") >= min_neighbours)
        .withColumn(
            "twice_usual", F.expr(" + ".join(median_terms)).cast(schemas.WHOLE_DECIMAL)
        )
        .withColumn(
            "direction", direction.when(2 * factor * day_revenue < twice_median, "low")
        )
        .filter("twice_usual > 0 AND direction IS NOT NULL")
        .selectExpr(
            "title_jk",
            "revenue_date",
            "day_revenue",
            "double(twice_usual) / 2 AS usual_revenue",
            "neighbour_days",
            "direction",
        )
    )
