"""Bloom filter prefiltering, which reduces shuffles when few rows can match a set of keys.

The key hashes go into a Bloom filter of bounded size. It has no false negatives but some false
positives, so an exact join or aggregate of the candidate rows must follow. Beyond some tens of
millions of keys the filter saturates, passes most rows and gives no benefit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup_skewed
from reeltally.session import can_broadcast

KEY_HASH_COLUMN = "_key_hash"

# Bloom filter size in 64-bit words (8 MB).
_WORDS = 2**20


def key_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each row's key."""
    return rows.select(F.xxhash64(*keys).alias(KEY_HASH_COLUMN))


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key hashes that occur more than once."""
    return (
        key_hashes(rows, keys)
        .groupBy(KEY_HASH_COLUMN)
        .count()
        .filter("count > 1")
        .select(KEY_HASH_COLUMN)
    )


def find_common_hashes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the key hashes present on both sides, using one shuffle and no sort."""
    left_hashes = key_hashes(left, keys).selectExpr(KEY_HASH_COLUMN, "1 AS side")
    right_hashes = key_hashes(right, keys).selectExpr(KEY_HASH_COLUMN, "2 AS side")
    side_flags = (
        left_hashes.union(right_hashes)
        .groupBy(KEY_HASH_COLUMN)
        .agg(F.expr("bit_or(side) AS sides"))
    )
    return side_flags.filter("sides = 3").select(KEY_HASH_COLUMN)


def should_prefilter(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a join would shuffle ``rows`` and the key types match, so hashes agree."""
    return (
        not can_broadcast(table)
        and rows.select(*keys).dtypes == table.select(*keys).dtypes
    )


def _build_hash_filter(
    keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, Column]:
    """Build the broadcast Bloom filter and the join condition that tests a row against it."""

    def get_word_and_mask(hash_expr: str):
        mask = " | ".join(
            f"(1L << int({hash_expr} >> {shift} & 63))" for shift in (0, 6, 12)
        )
        return F.expr(f"{hash_expr} >> 18 & {_WORDS - 1}"), F.expr(mask)

    word, mask = get_word_and_mask(KEY_HASH_COLUMN)
    bloom_filter = F.broadcast(
        hashes.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    columns = ", ".join(f"`{key}`" for key in keys)
    word, mask = get_word_and_mask(f"xxhash64({columns})")
    might_contain = (word == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return bloom_filter, might_contain


def split_by_hash_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``hashes`` and the rest, shuffling neither."""
    bloom_filter, might_contain = _build_hash_filter(keys, hashes)
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _filter_by_match_or_condition(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], also: Column
) -> DataFrame:
    candidates = rows
    if should_prefilter(rows, table, keys):
        bloom_filter, might_contain = _build_hash_filter(keys, key_hashes(table, keys))
        candidates = rows.join(bloom_filter, might_contain, "left").filter(
            F.isnotnull("_word") | also
        )
    match_flags = table.select(*keys, F.lit(True).alias("_matched"))
    flagged = lookup_skewed(candidates, match_flags, keys, "left")
    return flagged.filter(F.col("_matched") | also).select(rows.columns)


def lookup_prefiltered(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    also: Column | None = None,
) -> DataFrame:
    """Run a ``left_semi`` or ``left_anti`` join against a materialized table with few matches.

    Rows rejected by the Bloom filter aren't shuffled, even if the table is too large to broadcast.
    An anti join then reads ``rows`` twice. A semi join against a table of distinct keys can keep
    the rows that satisfy the ``also`` condition in the same pass.
    """
    if also is not None:
        if how != "left_semi":
            raise ValueError(f"only a left_semi join can keep further rows, not {how}")
        return _filter_by_match_or_condition(rows, table, keys, also)
    if not should_prefilter(rows, table, keys):
        return lookup_skewed(rows, table, keys, how)
    candidates, unmatched = split_by_hash_filter(rows, keys, key_hashes(table, keys))
    joined = lookup_skewed(candidates, table, keys, how)
    return unmatched.union(joined) if how == "left_anti" else joined
