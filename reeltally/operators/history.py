"""Type 2 slowly changing dimension (SCD2) validity periods from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.numbering import sort_into_partitions
from reeltally.operators.skew import apply_by_group_size


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a key's ``value_cols`` are unchanged (null-safe).

    ``df`` must have at most one row per key and timestamp. The result contains the key,
    ``version``, the value columns, ``valid_from``, ``valid_to`` (exclusive) and ``is_current``.
    """
    states = df.select(
        key, F.col(time_col).alias("valid_from"), F.struct(*value_cols).alias("state")
    )
    periods = apply_by_group_size(
        states,
        [key],
        ordinary=lambda regular_df: _detect_changes(regular_df, [key]),
        hot=lambda skewed_df: _detect_changes_partitioned(skewed_df, key),
    )
    return periods.selectExpr(
        key,
        "version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _detect_changes(states: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Drop consecutive duplicate states in each group and add ``version`` and ``valid_to``."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    with_previous = states.withColumn("before", F.lag("state").over(window))
    return with_previous.filter("NOT (state <=> before)").select(
        *states.columns,
        F.row_number().over(window).alias("version"),
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def _detect_changes_partitioned(states: DataFrame, key: str) -> DataFrame:
    """Apply :func:`_detect_changes` to hot keys that span many range partitions.

    Changes are detected within each partition, then reconciled across partition boundaries using
    one summary row per key and partition.
    """
    changes = _detect_changes(
        sort_into_partitions(states, [key, "valid_from"]), [key, "_slice"]
    )
    forward_window = Window.partitionBy(key).orderBy("_slice")
    reverse_window = Window.partitionBy(key).orderBy(F.desc("_slice"))
    following_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    first_change = F.expr("if(continued, head.valid_to, head.valid_from)")
    boundaries = (
        changes.groupBy(key, "_slice")
        .agg(
            F.expr("count(*) AS steps"),
            F.expr("min_by(struct(state, valid_from, valid_to), version) AS head"),
            F.expr("max_by(state, version) AS last_state"),
        )
        .withColumn(
            "continued",
            F.col("head.state").eqNullSafe(F.lag("last_state").over(forward_window)),
        )
        .select(
            key,
            "_slice",
            "continued",
            (
                F.sum(F.expr("steps - int(continued)")).over(forward_window)
                - F.col("steps")
            ).alias("shift"),
            F.min(first_change).over(following_window).alias("next_change"),
        )
    )
    versions = changes.join(boundaries, [key, "_slice"]).filter(
        "version > 1 OR NOT continued"
    )
    return versions.selectExpr(
        *states.columns,
        "int(shift + version) AS version",
        "coalesce(valid_to, next_change) AS valid_to",
    )


def join_as_of(
    daily_df: DataFrame,
    periods: DataFrame,
    key: str,
    date_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the key's validity period in effect at the start of each date.

    Values are null before the first period. Periods are deduplicated to the latest per effective
    date, then unioned and sorted with ``daily_df``, so the cost scales with the sum of the input
    sizes rather than their product. If key and date pairs are unique, each key's window size is
    bounded by the date range.
    """
    effective_date = F.expr("date(valid_from - INTERVAL 1 MICROSECOND) + 1").alias(
        date_col
    )
    latest_state = F.max_by(F.struct(*value_cols), "valid_from").alias("_state")
    changes = periods.groupBy(key, effective_date).agg(latest_state)
    events = daily_df.withColumn("_asked", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    state = F.last("_state", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col, "_asked")
    )
    return (
        events.withColumn("_state", state)
        .filter("_asked")
        .select(*daily_df.columns, "_state.*")
    )
