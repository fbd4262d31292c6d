"""Consecutive row numbering in a given sort order, for DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup
from reeltally.operators.reuse import materialize
from reeltally.operators.skew import apply_by_group_size

Order = Sequence[Column | str]


def sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort in parallel, adding each row's partition id (``_slice``) and position (``_place``).

    Partition ids follow the sort order, and positions are consecutive within a partition. A
    materialized row id breaks ties, so equal rows can span partitions and task retries are stable.
    """
    with_row_id = materialize(df.withColumn("_tie", F.monotonically_increasing_id()))
    sorted_df = with_row_id.orderBy(*order, "_tie").drop("_tie")
    return materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def with_parallel_row_number(
    df: DataFrame, order: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add row numbers, offsetting each sorted partition by the sizes of the preceding ones."""
    sorted_df = sort_into_partitions(df, order)
    partition_stats = sorted_df.groupBy("_slice").agg(
        F.expr("count(*) AS size"), F.expr("max(_place) AS last_place")
    )
    # This unpartitioned window holds only one row per sort partition.
    last_row_number = F.sum("size").over(Window.orderBy("_slice")) + (start - 1)
    offsets = partition_stats.select(
        "_slice", (last_row_number - F.col("last_place")).alias("_shift")
    )
    with_offsets = lookup(sorted_df, materialize(offsets), "_slice")
    return with_offsets.selectExpr(*df.columns, f"_place + _shift AS {output_col}")


def with_row_number(
    df: DataFrame,
    order: Order,
    output_col: str,
    start: int = 1,
    bound: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start`` in the given order.

    For ``bound`` see :func:`apply_by_group_size`.
    """
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint") + (
        start - 1
    )
    return apply_by_group_size(
        df,
        by=(),
        ordinary=lambda small_df: small_df.withColumn(output_col, row_number),
        hot=lambda large_df: with_parallel_row_number(
            large_df, order, output_col, start
        ),
        bound=bound,
    )
