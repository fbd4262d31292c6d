"""Row-level merge logic: which rows to insert and which to replace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup, lookup_skewed, union_by_name
from reeltally.operators.reuse import materialize
from reeltally.operators.sieve import (
    KEY_HASH_COLUMN,
    lookup_prefiltered,
    find_duplicate_hashes,
    find_common_hashes,
    split_by_hash_filter,
    should_prefilter,
)
from reeltally.session import can_broadcast


def _find_common_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys present in both source and target, or None if there are none.

    The overlap is usually small. Computing it first shuffles only key hashes instead of full rows,
    and avoids shuffling the target when the source is small. On a hash collision, the result may
    include a key that exists only in the target.
    """
    if target.isEmpty():
        return None
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    source_keys = source.select(*keys)
    target_keys = target.select(*keys).filter(keys_not_null)
    if should_prefilter(target_keys, source_keys, keys):
        hashes = materialize(find_common_hashes(source_keys, target_keys, keys))
        hashed = target_keys.withColumn(KEY_HASH_COLUMN, F.xxhash64(*keys))
        matched = lookup_prefiltered(
            hashed, hashes, [KEY_HASH_COLUMN], "left_semi"
        ).drop(KEY_HASH_COLUMN)
    else:
        matched = lookup_skewed(target_keys, source_keys.distinct(), keys, "left_semi")
    common_keys = materialize(matched.distinct())
    return None if common_keys.isEmpty() else common_keys


def get_rows_to_insert(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, for an insert-only merge.

    The first write wins. Source rows that share a new key are all inserted. A key containing a
    null never matches, so its row is inserted by every merge that receives it.
    """
    common_keys = _find_common_keys(source, target, keys)
    return (
        source
        if common_keys is None
        else lookup_prefiltered(source, common_keys, keys, "left_anti")
    )


def get_upsert_candidates(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the union of the source rows and the target rows with a matching key.

    A rare hash collision may add an unmatched target row, which the upsert leaves unchanged.
    """
    common_keys = _find_common_keys(source, target, keys)
    if common_keys is None:
        return source
    return source.unionByName(
        lookup_prefiltered(target, common_keys, keys, "left_semi")
    )


def greatest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    least: Sequence[str] = (),
    *,
    few_repeats: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by the ``order`` columns (nulls sort lowest).

    The ``least`` columns are set to their minimum per key. This uses an aggregate instead of a
    window, so duplicates of a hot key are reduced before the shuffle.

    Set ``few_repeats`` for materialized input with mostly unique keys. The input is then read
    three times, but only the key hashes and the potential duplicates are shuffled.
    """
    if few_repeats and not can_broadcast(df):
        possible_duplicates, unique_rows = split_by_hash_filter(
            df, keys, find_duplicate_hashes(df, keys)
        )
        return unique_rows.select(*keys, *order, *least).union(
            greatest_per_key(possible_duplicates, keys, order, least)
        )
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*order)).alias("_winner"),
        *(F.min(name).alias(name) for name in least),
    )
    return deduplicated.select(*keys, "_winner.*", *least)


def apply_changes(
    base: DataFrame, changes: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Apply changes in order, keeping each key's rows from the last DataFrame that contains it.

    Full ``base`` rows are shuffled only if they may have been replaced.
    """
    if not changes:
        return base
    latest = changes[0]
    if len(changes) > 1:
        numbered = union_by_name(
            df.withColumn("_change", F.lit(n)) for n, df in enumerate(changes)
        )
        recency_rank = F.rank().over(
            Window.partitionBy(*keys).orderBy(F.desc("_change"))
        )
        latest = (
            numbered.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_change", "_age")
        )
    changed_keys = union_by_name(df.select(*keys) for df in changes)
    if should_prefilter(base, changed_keys, keys):
        hashes = find_common_hashes(base, changed_keys, keys)
        changed_keys, _ = split_by_hash_filter(changed_keys, keys, hashes)
        base, unchanged = split_by_hash_filter(base, keys, hashes)
        latest = unchanged.unionByName(latest)
    return lookup(base, changed_keys, keys, "left_anti", match_nulls=True).unionByName(
        latest
    )
