"""Tests for model accuracy on held-out data and for target leakage."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from reeltally.definitions import prepend_dependencies
from reeltally.models import queries
from reeltally.models.regression import model_runs, predict, record_fit
from reeltally.models.revenue import (
    fit_twelve_week_revenue,
    fit_week_ahead_revenue,
    twelve_week_cases,
    week_ahead_cases,
)
from reeltally.models.theaters import fit_theaters
from reeltally.plans.queries import silver_revenue_clean
from tests.support import assert_same_rows, connect_duckdb

TWELVE_WEEKS_SQL = prepend_dependencies("""
-- uses: reports
SELECT
    title_jk,
    sum(revenue) FILTER (revenue_date - opening < 14) AS early_revenue,
    sum(revenue) FILTER (revenue_date - opening < 84) AS actual_revenue,
    opening < '2022-01-01' AS training
FROM (SELECT *, min(revenue_date) OVER (PARTITION BY title_jk) AS opening FROM reports)
WHERE opening + 83 <= (SELECT max(revenue_date) FROM reports)
GROUP BY title_jk, opening
HAVING early_revenue > 0 AND actual_revenue > 0
""")
WEEK_AHEAD_SQL = prepend_dependencies("""
-- uses: reports
WITH days AS (SELECT title_jk, revenue_date, sum(revenue) AS actual FROM reports GROUP BY ALL)
SELECT title_jk, revenue_date, week_before, actual, revenue_date < '2023-01-01' AS training
FROM (SELECT title_jk, revenue_date + 7 AS revenue_date, actual AS week_before FROM days)
JOIN days USING (title_jk, revenue_date)
WHERE week_before > 0 AND actual > 0
""")
THEATERS_SQL = prepend_dependencies("""
-- uses: reports
SELECT
    id, title_jk, revenue_date, revenue, theaters,
    theaters IS NOT NULL AND day(revenue_date) != 15 AS training
FROM reports
WHERE theaters IS NULL OR theaters > 0
""")
SIX_WEEKS_SQL = prepend_dependencies("""
-- uses: reports
WITH aged AS (
    SELECT *, revenue_date - min(revenue_date) OVER (PARTITION BY title_jk) AS age FROM reports
),
weeks AS (
    SELECT title_jk, week, greatest(sum(revenue) FILTER (age // 7 = week), 0)::DOUBLE AS amount
    FROM aged, range(6) AS numbers (week)
    GROUP BY title_jk, week
)
SELECT title_jk, list(amount ORDER BY week) FROM weeks GROUP BY title_jk HAVING sum(amount) > 0
""")


@pytest.fixture(scope="module")
def many_titles(data_root):
    return str(data_root / "sf0.1")


def mean_absolute_log_error(predicted, actual):
    return np.abs(np.log(np.array(predicted, float) / np.array(actual, float))).mean()


def training_median(cases, expression):
    return cases.filter("training").aggregate(f"median({expression})").fetchall()[0][0]


def held_out(fit, cases):
    """Assert that predictions cover exactly the held-out cases and return their columns as arrays."""
    expected_cases = cases.filter("NOT training").select("* EXCLUDE (training)")
    rows = [tuple(row) for row in fit.predictions.collect()]
    assert_same_rows([row[:-1] for row in rows], expected_cases.fetchall())
    return [np.array(column) for column in zip(*rows)]


def assert_beats_baseline(fit, error, baseline_error, max_error_ratio):
    assert (fit.error, fit.baseline_error) == pytest.approx(
        (error, baseline_error), rel=0.01
    )
    assert error <= max_error_ratio * baseline_error


def test_twelve_week_model_beats_median_multiplier_baseline_and_is_saved(
    spark, many_titles, warehouse
):
    revenue_df = silver_revenue_clean(spark, many_titles)
    fit = fit_twelve_week_revenue(revenue_df, "2022-01-01")
    cases = connect_duckdb(many_titles).sql(TWELVE_WEEKS_SQL)
    titles, early_revenue, actual, predicted = held_out(fit, cases)
    baseline = early_revenue.astype(float) * training_median(
        cases, "actual_revenue / early_revenue"
    )
    assert_beats_baseline(
        fit,
        mean_absolute_log_error(predicted, actual),
        mean_absolute_log_error(baseline, actual),
        0.9,
    )

    record_fit(warehouse, "twelve_weeks", fit)
    run = model_runs(warehouse).read().first()
    assert (run.error, run.baseline_error) == (fit.error, fit.baseline_error)
    rescored_df = predict(PipelineModel.load(run.path), twelve_week_cases(revenue_df))
    predictions_by_title = dict(rescored_df.select("title_jk", "predicted").collect())
    assert [predictions_by_title[title] for title in titles] == pytest.approx(predicted)


def test_week_ahead_forecast_beats_seasonal_naive_baseline(spark, sample):
    fit = fit_week_ahead_revenue(silver_revenue_clean(spark, sample), "2023-01-01")
    *_, week_before, actual, predicted = held_out(
        fit, connect_duckdb(sample).sql(WEEK_AHEAD_SQL)
    )
    assert_beats_baseline(
        fit,
        mean_absolute_log_error(predicted, actual),
        mean_absolute_log_error(week_before, actual),
        0.8,
    )


def test_theater_model_halves_baseline_error_without_target_leakage(spark, sample):
    revenue_df = silver_revenue_clean(spark, sample)
    fit = fit_theaters(revenue_df)
    cases = connect_duckdb(sample).sql(THEATERS_SQL)
    *_, theaters, predicted = held_out(fit, cases)
    has_label = np.not_equal(theaters, None)
    median = training_median(cases, "theaters")
    errors = (
        mean_absolute_log_error(estimate, theaters[has_label])
        for estimate in (predicted[has_label], median)
    )
    assert_beats_baseline(fit, *errors, 0.5)

    masked_theaters = F.expr("if(day(revenue_date) = 15 AND theaters > 0, 1, theaters)")
    masked_fit = fit_theaters(revenue_df.withColumn("theaters", masked_theaters))
    assert_same_rows(
        *(result.predictions.drop("theaters").collect() for result in (masked_fit, fit))
    )


@pytest.mark.parametrize(
    ("cases_of", "settled"),
    [
        (twelve_week_cases, "opening_date + 13 <= '2021-06-30'"),
        (week_ahead_cases, "revenue_date - 7 <= '2021-06-30'"),
    ],
)
def test_features_do_not_leak_future_data(spark, sample, cases_of, settled):
    revenue_df = silver_revenue_clean(spark, sample)
    with_future, without_future = (
        cases_of(df).filter(settled).drop("actual", "actual_revenue").collect()
        for df in (revenue_df, revenue_df.filter("revenue_date <= '2021-06-30'"))
    )
    assert_same_rows(with_future, without_future)


def test_clusters_are_compact_and_assign_titles_to_nearest_centroid(spark, sample):
    weekly_revenue = connect_duckdb(sample).sql(SIX_WEEKS_SQL)
    shapes_by_title = {
        title: np.array(amounts) / sum(amounts)
        for title, amounts in weekly_revenue.fetchall()
    }
    titles, first_week_shares, clusters = zip(
        *queries.run_shape_clusters(spark, sample).collect()
    )
    assert sorted(titles) == sorted(shapes_by_title)
    assert set(clusters) == {0, 1, 2, 3}

    shapes, clusters = np.array([shapes_by_title[title] for title in titles]), np.array(
        clusters
    )
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assert first_week_shares == pytest.approx(shapes[:, 0])
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert ((shapes - centroids[clusters]) ** 2).sum() <= 0.4 * (
        (shapes - shapes.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("data", ["awkward", "nothing"])
@pytest.mark.parametrize(
    ("query", "least"),
    [
        (queries.total_revenue_model, 1),
        (queries.daily_revenue_forecast, 1),
        (queries.missing_theaters_model, 1),
        (queries.run_shape_clusters, 0),
    ],
)
def test_predictions_are_finite_on_any_input(request, spark, query, least, data):
    result_df = query(spark, request.getfixturevalue(data))
    assert all(least <= row[-1] < np.inf for row in result_df.collect())
