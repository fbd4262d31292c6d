"""Skew handling for operators that sort each group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup
from reeltally.operators.reuse import materialize
from reeltally.session import get_shuffle_partitions

ROWS_PER_TASK_CONF = "spark.reeltally.rowsPerTask"

# Bounds on the rows-per-task limit when it isn't configured.
_LOWEST_LIMIT = 1_000_000
_HIGHEST_LIMIT = 20_000_000

Operator = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    *,
    ordinary: Operator,
    hot: Operator,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to the groups that fit in one task and ``hot`` to the larger ones.

    Both operators must give the same result; ``ordinary`` is cheaper. If ``by`` is empty, all rows
    form one group. ``bound`` is a DataFrame that is cheap to count and has at least as many rows
    per group as ``df``. If it is omitted, ``df`` is materialized so that it isn't computed twice.
    """
    if bound is None:
        df = bound = materialize(df)
    group_sizes = bound.groupBy(*by).agg(F.expr("count(*) AS _rows"))
    max_group_size, total_rows = (
        group_sizes.selectExpr("max(_rows)", "sum(_rows)").fillna(0).first()
    )
    limit = _rows_per_task(df.sparkSession, total_rows if by else 0)
    if max_group_size <= limit:
        return ordinary(df)
    if not by:
        return hot(df)

    if df is not bound:
        df = materialize(df)
    hot_groups = materialize(group_sizes.filter(f"_rows > {limit}"))
    ordinary_rows = lookup(df, hot_groups, by, "left_anti", match_nulls=True)
    hot_rows = lookup(df, hot_groups, by, "left_semi", match_nulls=True)
    return ordinary(ordinary_rows).unionByName(hot(hot_rows))


def _rows_per_task(spark: SparkSession, shuffled_rows: int) -> int:
    """Return the configured row limit, or twice the average partition size within the bounds.

    Splitting smaller groups would give no benefit.
    """
    avg_partition_rows = shuffled_rows // get_shuffle_partitions(spark)
    default_limit = min(max(2 * avg_partition_rows, _LOWEST_LIMIT), _HIGHEST_LIMIT)
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(default_limit)))
