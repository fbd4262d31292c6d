"""Revenue models: each title's twelve-week total and its daily revenue one week ahead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import total
from reeltally.models.regression import FitResult, fit_and_evaluate, training_median
from reeltally.operators.reuse import materialize
from reeltally.reports.titles import (
    title_date_window,
    aggregate_by_title_day,
    with_age_in_days,
)

EARLY_DAYS, TOTAL_DAYS = 14, 84

# A week-over-week theater count ratio above this threshold indicates a gradual rollout.
_WIDENING_THRESHOLD = 1.3

_TOTAL_FEATURES = {
    "expected_growth": "ln(guess / early_revenue)",
    "still_playing": "double(playing)",
    "widening": "double(widens)",
    "widening_trend": "double(widens) * least(greatest(trend, -1), 1)",
    "widening_growth": "double(widens) * ln(guess / early_revenue)",
    "days_reported": f"early_days / {EARLY_DAYS}",
    "scale": "double(playing) * ln(early_revenue)",
}

_FORECAST_FEATURES = {
    "off_level": "this_week - level",
    "off_level_full_week": "if(days_this_week >= 6, this_week - level, 0)",
    "days_missing": "7 - days_this_week",
    "no_trend": "double(last_week IS NULL)",
    "trend": "least(greatest(coalesce(this_week - last_week, 0), -1), 1)",
    "no_long_trend": "double(third_week IS NULL)",
    "long_trend": "least(greatest(coalesce(this_week - third_week, 0), -2), 0)",
    "small_opening": "double(age < 7 AND coalesce(screens <= 50, false))",
    "widening_early": "double(widens AND age < 21)",
    "widening_late": "double(widens AND age >= 21)",
    **{
        f"weekday_{day}": f"double(weekday(revenue_date) = {day})"
        for day in range(1, 7)
    },
}


def _alias_features(features: dict[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in features.items()]


def twelve_week_cases(revenue: DataFrame) -> DataFrame:
    """Build one example per title with early revenue. ``guess`` and features use only weeks 1-2."""
    lagged_revenue = F.max("day_revenue").over(title_date_window().rangeBetween(-7, -7))
    is_early = f"age < {EARLY_DAYS}"
    is_second_week = "age BETWEEN 7 AND 13"
    title_stats = (
        with_age_in_days(aggregate_by_title_day(revenue))
        .withColumn("week_before", lagged_revenue)
        .groupBy("title_jk")
        .agg(
            F.expr("min(revenue_date) AS opening_date"),
            total(F.expr(f"if({is_early}, day_revenue, 0)")).alias("early_revenue"),
            total(F.expr(f"if(age < {TOTAL_DAYS}, day_revenue, 0)")).alias(
                "actual_revenue"
            ),
            F.expr(f"count_if({is_early}) AS early_days"),
            F.expr("bool_or(age BETWEEN 12 AND 13) AS playing"),
            F.expr(
                f"coalesce(median(if({is_second_week}, ln(day_revenue) - ln(week_before), NULL)),"
                " -0.5) AS trend"
            ),
            # Cap relative to the previous week to avoid extrapolating a single data entry error.
            F.expr(
                f"double(sum(if({is_second_week}, greatest(least(day_revenue, 4 * week_before), 0),"
                " 0))) AS second_week"
            ),
            F.expr(
                f"coalesce(max(if({is_second_week}, theaters, NULL))"
                f" > {_WIDENING_THRESHOLD} * max(if(age < 7, theaters, NULL)), false) AS widens"
            ),
        )
    )
    retention_sql = "least(exp(trend), 0.75)"
    estimate_sql = f"early_revenue + if(playing, second_week * {retention_sql} / (1 - {retention_sql}), 0) AS guess"
    examples = title_stats.filter("early_revenue > 0").selectExpr("*", estimate_sql)
    return examples.selectExpr(
        "*", "double(actual_revenue) AS actual", *_alias_features(_TOTAL_FEATURES)
    )


def fit_twelve_week_revenue(revenue: DataFrame, train_before: str) -> FitResult:
    """Train on titles that opened before ``train_before`` and predict totals for the rest.

    Only titles whose first twelve weeks have elapsed are included. The baseline multiplies early
    revenue by the training set's median ratio of total to early revenue.
    """
    last_date = revenue.agg(F.max("revenue_date")).scalar()
    is_complete = F.date_add("opening_date", TOTAL_DAYS - 1) <= last_date
    examples = twelve_week_cases(revenue).filter(is_complete & (F.col("actual") > 0))
    examples = materialize(
        examples.withColumn("training", F.col("opening_date") < train_before)
    )
    return fit_and_evaluate(
        examples,
        list(_TOTAL_FEATURES),
        baseline=F.col("early_revenue")
        * training_median(examples, "actual / early_revenue"),
        output=[
            "title_jk",
            "early_revenue",
            "actual_revenue",
            "predicted AS predicted_revenue",
        ],
    )


def _trimmed_mean_level(lag_weeks: int) -> Column:
    """Average ``level`` over seven days, excluding the min and max given three or more values."""
    window = title_date_window().rangeBetween(-7 * lag_weeks - 6, -7 * lag_weeks)
    num_days, level_sum, low, high = (
        f("level").over(window) for f in (F.count, F.sum, F.min, F.max)
    )
    return F.when(num_days > 2, (level_sum - low - high) / (num_days - 2)).when(
        num_days > 0, level_sum / num_days
    )


def week_ahead_cases(revenue: DataFrame) -> DataFrame:
    """Build a week-ahead example from each day with revenue, using features up to that day."""
    date_window = title_date_window()
    this_week = date_window.rangeBetween(-6, 0)
    last_week = date_window.rangeBetween(-13, -7)
    is_widening = F.max("theaters").over(this_week) > _WIDENING_THRESHOLD * F.max(
        "theaters"
    ).over(last_week)
    forecast_origins = (
        with_age_in_days(aggregate_by_title_day(revenue))
        .filter("day_revenue > 0")
        .selectExpr(
            "* EXCEPT (theaters)",
            "double(theaters) AS theaters",
            "ln(day_revenue) AS level",
        )
        .withColumns(
            {
                "this_week": _trimmed_mean_level(0),
                "last_week": _trimmed_mean_level(1),
                "third_week": _trimmed_mean_level(2),
                "days_this_week": F.count("level").over(this_week),
                "screens": F.max("theaters").over(this_week),
                "widens": F.coalesce(is_widening, F.lit(False)),
                "actual_revenue": F.max("day_revenue").over(
                    date_window.rangeBetween(7, 7)
                ),
            }
        )
    )
    return forecast_origins.selectExpr(
        "title_jk",
        "date_add(revenue_date, 7) AS revenue_date",
        "day_revenue AS week_before_revenue",
        "actual_revenue",
        "double(day_revenue) AS guess",
        "double(actual_revenue) AS actual",
        *_alias_features(_FORECAST_FEATURES),
    )


def fit_week_ahead_revenue(revenue: DataFrame, train_before: str) -> FitResult:
    """Train on dates before ``train_before`` and forecast the remaining dates.

    The baseline is a seasonal naive forecast: the revenue from the same day a week earlier.
    """
    examples = week_ahead_cases(revenue).filter("actual IS NOT NULL")
    return fit_and_evaluate(
        materialize(
            examples.withColumn("training", F.col("revenue_date") < train_before)
        ),
        list(_FORECAST_FEATURES),
        baseline=F.col("guess"),
        output=[*examples.columns[:4], "predicted AS predicted_revenue"],
    )
