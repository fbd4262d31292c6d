"""Joins that stay parallel when join keys are heavily skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.session import get_shuffle_partitions, can_split_skewed_joins

# Maximum number of copies of a row generated in one batch.
_REPLICATION_BATCH_SIZE = 1000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join with a plan that lets adaptive query execution (AQE) split skewed partitions.

    No broadcast is forced: Spark broadcasts ``lookup_df`` only if it is small, and otherwise
    shuffles both sides and splits oversized partitions across tasks. Splitting requires both sides
    to come directly from a shuffle, which is not the case in a plain join to an aggregate on the
    same key. Null-safe equality gives each side its own shuffle.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Only an inner join can also split
    ``lookup_df``, so for other join types it should have few rows per key. Materialize it if it is
    likely to be small or empty, or Spark will shuffle ``df`` before discovering its size.
    Null keys never match unless ``match_nulls`` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        lookup_df = lookup_df.filter(
            " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        )
    key_aliases = {key: f"_their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    scatter_by: str | None = None,
) -> DataFrame:
    """Run :func:`lookup` on materialized data with hot keys, staying parallel in any session.

    If Spark cannot split skewed joins itself, the keys are counted and salted: each key is spread
    over as many partitions as its rows would fill, and its ``lookup_df`` rows are replicated to
    each. ``scatter_by`` names a column that varies within a key and is hashed to derive the salt.
    Without it, rows from the same input partition share a salt. Like any join, this is lazy.
    """
    if can_split_skewed_joins(df.sparkSession):
        return lookup(df, lookup_df, keys, how)
    keys = [keys] if isinstance(keys, str) else list(keys)
    hot_keys = find_hot_keys(df, keys, "_salts")

    def add_salt(side_df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = lookup(side_df, hot_keys, keys, "left", match_nulls=True)
        return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop("_salts")

    salt_source = f"xxhash64(`{scatter_by}`)" if scatter_by else "spark_partition_id()"
    salted_df = add_salt(df, f"pmod({salt_source}, coalesce(_salts, 1))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return lookup(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Return keys with more rows than an average partition, and how many partitions each fills.

    There are fewer hot keys than shuffle partitions, so the result has a broadcast hint.
    """
    key_counts = df.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    rows_per_partition = df.agg(F.count("*")).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    partition_counts = key_counts.select(
        *keys, F.ceil(F.col("_rows") / rows_per_partition).alias(output_col)
    )
    return F.broadcast(partition_counts.filter(F.col(output_col) > 1))


def lookup_and_replicate(
    df: DataFrame, lookup_df: DataFrame, key: str, times: str
) -> DataFrame:
    """Inner join to ``lookup_df`` and replicate each match by the count in its ``times`` column.

    Spark sizes tasks by their input and cannot predict that a few rows will explode into millions,
    so large counts are split into batches and repartitioned before replication.
    ``lookup_df`` is read twice.
    """
    matches = lookup_skewed(df, lookup_df, key)
    if not lookup_df.filter(f"{times} > {_REPLICATION_BATCH_SIZE}").isEmpty():
        remaining_copies = F.expr(
            f"explode(sequence({times}, 1, -{_REPLICATION_BATCH_SIZE}))"
        )
        matches = (
            matches.withColumn(times, remaining_copies)
            .withColumn(times, F.expr(f"least({times}, {_REPLICATION_BATCH_SIZE})"))
            .repartition(get_shuffle_partitions(df.sparkSession))
        )
    return matches.withColumn(times, F.expr(f"explode(sequence(1, {times}))")).drop(
        times
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
