"""Exact ranks and medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup
from reeltally.operators.numbering import with_parallel_row_number
from reeltally.operators.reuse import materialize
from reeltally.operators.skew import apply_by_group_size

# Each logarithmic band covers values within about one percent of each other.
_BANDS_PER_DOUBLING = 64


def _rank(value_col: str, by: Sequence[str]) -> Column:
    return F.rank().over(Window.partitionBy(*by).orderBy(F.desc(value_col)))


def _with_positions(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add each row's ``_position`` within its group, using a parallel descending sort.

    If ``by`` is non-empty, also add the group's ``_size``.
    """
    numbered = with_parallel_row_number(df, [*by, F.desc(value_col)], "_position")
    if not by:
        return numbered
    group_stats = numbered.groupBy(*by).agg(
        F.expr("min(_position) - 1 AS _before"), F.expr("count(*) AS _size")
    )
    with_stats = lookup(numbered, materialize(group_stats), by, match_nulls=True)
    return with_stats.withColumn("_position", F.expr("_position - _before"))


def with_rank(
    df: DataFrame,
    value_col: str,
    output_col: str,
    by: Sequence[str] = (),
    bound: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with each row's rank within its group, by ``value_col`` descending.

    Equivalent to ``RANK() OVER (PARTITION BY by ORDER BY value_col DESC)``: ties share a rank and
    leave a gap, and nulls sort last. For ``bound`` see :func:`apply_by_group_size`.
    """

    def rank_with_window(small_df: DataFrame) -> DataFrame:
        return small_df.withColumn(output_col, _rank(value_col, by).cast("bigint"))

    def rank_in_parallel(large_df: DataFrame) -> DataFrame:
        numbered = _with_positions(large_df, value_col, by)
        value_stats = numbered.groupBy(*by, value_col).agg(
            F.expr("min(_position) AS _first"), F.expr("count(*) > 1 AS _tied")
        )
        ties = materialize(value_stats.filter("_tied"))
        ranked = lookup(numbered, ties, [*by, value_col], "left", match_nulls=True)
        return ranked.selectExpr(
            *large_df.columns, f"coalesce(_first, _position) AS {output_col}"
        )

    return apply_by_group_size(
        df, by, ordinary=rank_with_window, hot=rank_in_parallel, bound=bound
    )


def with_lazy_rank(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a global :func:`with_rank` on an integer column, in parallel, without triggering a job.

    Distinct values are bucketed into at most about 16,000 logarithmic bands. A value's rank is
    derived from the row counts of the higher bands and of the greater values in its own band.
    """
    # Every branch below needs this entire shuffle, so Spark computes the input only once.
    df = df.repartition(*df.columns)
    magnitude = F.floor(
        F.log2(F.abs(value_col).cast("double") + 1) * _BANDS_PER_DOUBLING
    )
    value_counts = df.groupBy(value_col).agg(F.expr("count(*) AS _rows"))
    value_counts = value_counts.withColumn(
        "_band", (F.signum(value_col) * magnitude).cast("int")
    )

    def count_preceding(window: WindowSpec) -> Column:
        return F.sum("_rows").over(window) - F.col("_rows")

    bands = value_counts.groupBy("_band").agg(F.expr("sum(_rows) AS _rows"))
    bands = bands.select(
        "_band", count_preceding(Window.orderBy(F.desc("_band"))).alias("_higher")
    )
    rank = (
        F.col("_higher")
        + count_preceding(Window.partitionBy("_band").orderBy(F.desc(value_col)))
        + 1
    )
    banded = lookup(value_counts, F.broadcast(bands), "_band", match_nulls=True)
    return lookup(
        df,
        banded.select(value_col, rank.alias(output_col)),
        value_col,
        match_nulls=True,
    )


def filter_top_ranked(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str], top: int
) -> DataFrame:
    """Return the rows ranked up to ``top`` in their group, including ties at the cutoff.

    Spark applies a small rank limit before the shuffle, so only each task's top rows are shuffled.
    """
    top_rows = df.withColumn(output_col, _rank(value_col, by)).filter(
        F.col(output_col) <= top
    )
    return top_rows.withColumn(output_col, F.col(output_col).cast("bigint"))


def exact_median(
    df: DataFrame, value_col: str, output_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the exact median of the non-null values in each group.

    For an even count, this is the mean of the two middle values. ``df`` is read twice.
    """
    value_as_double = F.col(value_col).cast("double")

    def compute_median(small_df: DataFrame) -> DataFrame:
        return small_df.groupBy(*by).agg(F.median(value_as_double).alias(output_col))

    def compute_median_in_parallel(large_df: DataFrame) -> DataFrame:
        middle_rows = _with_positions(large_df, value_col, by).filter(
            "2 * _position BETWEEN _size AND _size + 2"
        )
        return middle_rows.groupBy(*by).agg(F.avg(value_as_double).alias(output_col))

    non_null = df.select(*by, value_col).filter(F.col(value_col).isNotNull())
    return apply_by_group_size(
        non_null,
        by,
        ordinary=compute_median,
        hot=compute_median_in_parallel,
        bound=non_null,
    )
