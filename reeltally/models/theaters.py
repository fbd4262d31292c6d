"""Imputation of missing theater counts in revenue reports.

Bookings change weekly, counted from the opening day, so the best predictor is another day in the
same week of the run. The model relies on revenue when no such day exists, and for titles that are
reported per theater.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.models.regression import FitResult, fit_and_evaluate, training_median
from reeltally.operators.joins import lookup_skewed
from reeltally.operators.reuse import materialize
from reeltally.reports.titles import with_age_in_days

_FEATURES = {
    "no_evidence": "double(near IS NULL)",
    "revenue_alone": "if(near IS NULL, takings, 0)",
    "revenue_gap_per_cinema": "if(near.reports > 2, takings - near.takings, 0)",
    "revenue_gap_other_week": "if(near.age DIV 7 != age DIV 7, takings - near.takings, 0)",
    "weeks_later": "least(greatest(coalesce(age DIV 7 - near.age DIV 7, 0), -2), 2)",
}


def _nearest_other_day(reports: DataFrame) -> DataFrame:
    """Return ``age`` and the nearest other day's training statistics (``near``) per title and date.

    The current day's rows are excluded to prevent target leakage into the training examples.
    """
    daily_stats = reports.groupBy("title_jk", "revenue_date").agg(
        F.expr("count_if(training) AS reports"),
        F.expr("avg(if(training, ln(actual), NULL)) AS screens"),
        F.expr("avg(if(training, takings, NULL)) AS takings"),
    )
    training_stats = F.expr(
        "if(reports > 0, struct(age, reports, screens, takings), NULL)"
    )

    def get_preceding_stats(order):
        window = Window.partitionBy("title_jk").orderBy(order)
        return F.last(training_stats, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    prefer_later = """
        earlier IS NULL
        OR (abs(later.age DIV 7 - age DIV 7), later.age - age)
           < (abs(earlier.age DIV 7 - age DIV 7), age - earlier.age)"""
    return (
        with_age_in_days(daily_stats)
        .withColumns(
            {
                "earlier": get_preceding_stats(F.asc("age")),
                "later": get_preceding_stats(F.desc("age")),
            }
        )
        .withColumn("near", F.expr(f"if({prefer_later}, later, earlier)"))
        .select("title_jk", "revenue_date", "age", "near")
    )


def fit_theaters(revenue: DataFrame, test_day: int = 15) -> FitResult:
    """Impute missing theater counts, holding out day ``test_day`` of each month as the test set.

    The baseline always predicts the median of the training rows.
    """
    reports = revenue.selectExpr(
        "* EXCEPT (title, distributor)",
        f"coalesce(theaters > 0 AND day(revenue_date) != {test_day}, false) AS training",
        "if(theaters > 0, double(theaters), NULL) AS actual",
        "ln(greatest(abs(revenue), 1)) AS takings",
    )
    valid_reports = reports.filter("theaters IS NULL OR theaters > 0")
    passthrough_cols = ["id", "title_jk", "revenue_date", "revenue", "theaters"]
    join_keys = ["title_jk", "revenue_date"]
    examples = materialize(
        lookup_skewed(valid_reports, _nearest_other_day(reports), join_keys).selectExpr(
            *passthrough_cols,
            "training",
            "actual",
            "exp(coalesce(near.screens, 0)) AS guess",
            *(f"{expression} AS {name}" for name, expression in _FEATURES.items()),
        )
    )
    return fit_and_evaluate(
        examples,
        list(_FEATURES),
        baseline=F.lit(training_median(examples, "actual")),
        output=[*passthrough_cols, "predicted AS predicted_theaters"],
    )
