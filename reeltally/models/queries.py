"""Entry points that fit the models on a dataset folder and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import curves, revenue, theaters
from reeltally.models.regression import FitResult, record_fit
from reeltally.plans.queries import silver_revenue_clean
from reeltally.sources.warehouse import Warehouse


def _record_and_get_predictions(
    spark: SparkSession, name: str, fit: FitResult
) -> DataFrame:
    record_fit(Warehouse.in_scratch(spark), name, fit)
    return fit.predictions


def revenue_decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each title's week-over-week revenue retention over its first eight weeks."""
    return curves.fit_decay(silver_revenue_clean(spark, folder))


def total_revenue_model(
    spark: SparkSession, folder: str, train_before: str = "2022-01-01"
) -> DataFrame:
    """Predict twelve-week revenue for held-out titles from their first two weeks."""
    fit = revenue.fit_twelve_week_revenue(
        silver_revenue_clean(spark, folder), train_before
    )
    return _record_and_get_predictions(spark, "twelve_week_revenue", fit)


def daily_revenue_forecast(
    spark: SparkSession, folder: str, train_before: str = "2023-01-01"
) -> DataFrame:
    """Forecast each active title's daily revenue one week ahead, from ``train_before`` onward."""
    fit = revenue.fit_week_ahead_revenue(
        silver_revenue_clean(spark, folder), train_before
    )
    return _record_and_get_predictions(spark, "week_ahead_revenue", fit)


def missing_theaters_model(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing theater counts and predict the counts of held-out reports."""
    return _record_and_get_predictions(
        spark, "theaters", theaters.fit_theaters(silver_revenue_clean(spark, folder))
    )


def run_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster titles into four groups by their revenue distribution over the first six weeks."""
    clustered = curves.cluster_shapes(
        curves.compute_run_shapes(silver_revenue_clean(spark, folder))
    )
    curves.write_mean_shapes(Warehouse.in_scratch(spark), clustered)
    return clustered.selectExpr("title_jk", "shape[0] AS first_week_share", "cluster")
