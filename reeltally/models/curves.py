"""Decay fitting and clustering of each title's revenue curve over its first weeks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reeltally.operators.reuse import materialize
from reeltally.reports.titles import aggregate_by_title_day, with_age_in_days
from reeltally.schemas import DOUBLE, INT, LONG, build_schema
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse

SHAPE_WEEKS = 6

MEAN_SHAPES_SCHEMA = build_schema(cluster=INT, titles=LONG, shape=ArrayType(DOUBLE))


def fit_decay(revenue: DataFrame, days: int = 56, min_points: int = 7) -> DataFrame:
    """Fit exponential decay to each title's first days: opening level and weekly retention."""
    points = with_age_in_days(aggregate_by_title_day(revenue)).filter(
        (F.col("age") < days) & (F.col("day_revenue") > 0)
    )
    curves = points.groupBy("title_jk").agg(
        F.expr("int(count(*)) AS points"),
        F.expr("exp(regr_intercept(ln(day_revenue), age)) AS opening_level"),
        F.expr("exp(7 * regr_slope(ln(day_revenue), age)) AS weekly_hold"),
    )
    return curves.filter(F.col("points") >= min_points)


def compute_run_shapes(revenue: DataFrame) -> DataFrame:
    """Compute each title's ``shape``: revenue shares for weeks 1-6, with negative weeks as 0."""
    weekly_totals_sql = ", ".join(
        f"double(greatest(sum(day_revenue) FILTER (WHERE age DIV 7 = {week}), 0))"
        for week in range(SHAPE_WEEKS)
    )
    return (
        with_age_in_days(aggregate_by_title_day(revenue))
        .groupBy("title_jk")
        .agg(F.expr(f"array({weekly_totals_sql}) AS weeks"))
        .withColumn("earned", F.expr("aggregate(weeks, 0D, (sum, week) -> sum + week)"))
        .filter("earned > 0")
        .selectExpr("title_jk", "transform(weeks, week -> week / earned) AS shape")
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered by descending first-week revenue share."""
    shapes = materialize(shapes)
    # Spark's k-means can fail if it is asked for more clusters than there are distinct points.
    num_clusters = shapes.select("shape").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return shapes.withColumn("cluster", F.lit(0))
    points = shapes.withColumn("features", array_to_vector("shape"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3).fit(points)
    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda cluster_id: -centroids[cluster_id][0]
    )
    cluster = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(points).select(
        *shapes.columns, cluster.cast("int").alias("cluster")
    )


def mean_shapes(warehouse: Warehouse) -> Table:
    """Return the table of title counts and mean shapes per cluster."""
    return warehouse.table("models/mean_shapes", MEAN_SHAPES_SCHEMA)


def write_mean_shapes(warehouse: Warehouse, clustered: DataFrame) -> None:
    """Compute each cluster's mean shape and overwrite the stored table."""
    mean_shape = F.array(
        *(F.expr(f"avg(shape[{week}])") for week in range(SHAPE_WEEKS))
    )
    means = clustered.groupBy("cluster").agg(
        F.expr("count(*) AS titles"), mean_shape.alias("shape")
    )
    mean_shapes(warehouse).replace(means)
