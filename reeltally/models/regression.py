"""Regression training and evaluation shared by all predictive models.

Revenue spans many orders of magnitude and contains 100x data entry errors. The metric is therefore
the mean absolute log ratio of predicted to actual, and training minimizes the same loss. The model
is a linear correction, in log space, to an initial estimate supplied by each prediction task.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.reuse import materialize
from reeltally.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from reeltally.sources.tables import Table, new_label
from reeltally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_RUNS_SCHEMA = build_schema(
    name=TEXT,
    path=TEXT,
    test_cases=LONG,
    error=DOUBLE,
    baseline_error=DOUBLE,
    trained_at=TIMESTAMP,
)

_IRLS_ITERATIONS = 3
_L2_PENALTY = 0.001
_MIN_RESIDUAL = 0.02
_MAX_CORRECTION = 12


@dataclass(frozen=True, eq=False)
class FitResult:
    """A fitted model, its predictions, and the model and baseline errors on the test set.

    If the training set is empty, ``model`` is None and predictions use the initial estimate.
    """

    model: PipelineModel | None
    predictions: DataFrame
    test_cases: int
    error: float | None
    baseline_error: float | None


def train(examples: DataFrame, features: Sequence[str]) -> PipelineModel | None:
    """Fit ``ln(actual / guess)`` by least absolute deviations.

    Uses iteratively reweighted least squares (IRLS): each iteration is one distributed fit,
    weighted by the inverse of the previous absolute residuals.
    """
    if examples.isEmpty():
        return None
    train_df = examples.withColumns(
        {
            "features": array_to_vector(F.array(*features)),
            "label": F.expr("ln(actual / guess)"),
        }
    )
    estimator = GeneralizedLinearRegression(
        family="gaussian", weightCol="weight", regParam=_L2_PENALTY
    )
    weight_sql = "1D"
    for _ in range(_IRLS_ITERATIONS):
        model = estimator.fit(train_df.withColumn("weight", F.expr(weight_sql)))
        terms = " + ".join(
            f"{coef}D * {name}" for coef, name in zip(model.coefficients, features)
        )
        weight_sql = (
            f"1 / greatest(abs({model.intercept}D + {terms} - label), {_MIN_RESIDUAL}D)"
        )
    return PipelineModel(
        [VectorAssembler(inputCols=list(features), outputCol="features"), model]
    )


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add a ``predicted`` column whose values are finite and at least 1."""
    scored = (
        examples.withColumn("prediction", F.lit(0.0))
        if model is None
        else model.transform(examples)
    )
    predicted_sql = f"greatest(guess * exp(least(prediction, {_MAX_CORRECTION})), 1D)"
    return scored.withColumn("predicted", F.expr(predicted_sql)).drop(
        "features", "prediction"
    )


def training_median(examples: DataFrame, expression: str) -> float:
    """Return an expression's training set median (0.01% rank error), or 1 if the set is empty."""
    median_sql = f"coalesce(percentile_approx({expression}, 0.5), 1D)"
    return examples.filter("training").selectExpr(median_sql).first()[0]


def fit_and_evaluate(
    examples: DataFrame,
    features: Sequence[str],
    baseline: Column,
    output: Sequence[str],
) -> FitResult:
    """Train on the rows flagged ``training``, then predict and evaluate on the rest.

    ``examples`` contains the features and the positive doubles ``guess`` and ``actual``; ``actual``
    is null for unlabeled rows. ``output`` lists the SQL expressions to select for the predictions.
    """
    model = train(examples.filter("training"), features)
    predictions = predict(model, examples.filter("NOT training")).withColumn(
        "baseline", baseline
    )
    predictions = materialize(predictions.drop(*features))
    metrics = predictions.selectExpr(
        "count(actual)",
        "avg(abs(ln(predicted / actual)))",
        "avg(abs(ln(baseline / actual)))",
    )
    return FitResult(model, predictions.selectExpr(*output), *metrics.first())


def model_runs(warehouse: Warehouse) -> Table:
    """Return the table of training runs, with each model's path, error and baseline error."""
    return warehouse.table("models/runs", MODEL_RUNS_SCHEMA)


def record_fit(warehouse: Warehouse, name: str, fit: FitResult) -> None:
    """Save the model to the warehouse, then record and log its evaluation metrics."""
    path = None
    if fit.model is not None:
        path = f"{warehouse.root}/models/{name}/{new_label()}"
        fit.model.save(path)
    run_values = (name, path, fit.test_cases, fit.error, fit.baseline_error)
    run_df = warehouse.spark.range(1).select(
        *map(F.lit, run_values), F.localtimestamp()
    )
    model_runs(warehouse).append(run_df.toDF(*MODEL_RUNS_SCHEMA.names))
    log.info("%s at %s: %d test cases, error %s against the baseline's %s", *run_values)
