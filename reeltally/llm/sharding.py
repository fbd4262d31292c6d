"""Range-partitions a corpus by key into shards of nearly equal byte size.

Keys are sampled in proportion to document size, and the sample quantiles split the key space into
many small ranges, whose exact sizes are then computed. An oversized range is resampled and split
again, by ``doc_id`` if it contains a single key. Consecutive ranges are then merged into shards.
Documents with the same key therefore stay together unless that key alone exceeds the range limit.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.llm import arrays, corpus
from reeltally.llm.corpus import columns_to_numpy, materialize_and_clean_shuffle
from reeltally.session import get_shuffle_partitions

# Bytes per record in addition to its text: an id and a length.
RECORD_OVERHEAD = 16

# Limit the size of the sample and the splitters, which are held in memory and sent to every task.
_MAX_RANGES = 1 << 17
_SAMPLES_PER_RANGE = 8

_SORT_KEY_DTYPE = np.dtype([("key", np.int64), ("doc_id", np.int64)])
_MIN_DOC_ID = np.iinfo(np.int64).min


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    carry: Sequence[Column | str] = (),
    ranges_per_shard: int = 128,
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``shard``, ``slot`` and ``carry`` columns.

    The size is the UTF-8 byte length of the text (0 if null) plus :data:`RECORD_OVERHEAD`. Shards,
    and slots within a shard, are numbered from 0 in ``key``, ``doc_id`` order. The key is an
    integer, with null treated as 0. It defaults to a hash of the text, which randomizes the corpus
    order and makes identical texts adjacent. A shard deviates from the mean size by at most two
    ranges and one document, and may be empty if there are few documents. Null and duplicate ids
    are handled by :func:`corpus.deduplicate_by_id`.
    """
    if not 0 < num_shards <= _MAX_RANGES:
        raise ValueError(f"shards must be from 1 to {_MAX_RANGES}")
    spark = documents.sparkSession
    key = F.xxhash64("text") if key is None else key
    text_bytes = F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0))
    records = materialize_and_clean_shuffle(
        corpus.deduplicate_by_id(documents).select(
            F.coalesce(key.cast("bigint"), F.lit(0)).alias("key"),
            F.col("doc_id").cast("bigint"),
            (text_bytes + RECORD_OVERHEAD).alias("size"),
            *([F.struct(*carry).alias("carried")] if carry else []),
        )
    )
    num_ranges = min(
        max(num_shards * ranges_per_shard, 4 * get_shuffle_partitions(spark)),
        _MAX_RANGES,
    )
    splitters, sizes, counts = _split_into_ranges(records, num_ranges)

    # Assign each range to the shard that contains its byte midpoint.
    midpoints = arrays.sizes_to_offsets(sizes)[:-1] + sizes / 2
    shard_ids = np.minimum(
        midpoints * num_shards // max(sizes.sum(), 1), num_shards - 1
    ).astype(np.int32)
    row_offsets = arrays.sizes_to_offsets(counts)[:-1]
    first_slot = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    layout = pa.table(
        {
            "range": np.arange(len(shard_ids)),
            "shard": shard_ids,
            "first_slot": first_slot,
        }
    )

    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    )
    ranked = _with_range(records, splitters).withColumn("place", index_in_range)
    return ranked.join(F.broadcast(spark.createDataFrame(layout)), "range").selectExpr(
        "doc_id",
        "size",
        "shard",
        "first_slot + place AS slot",
        *(["carried.*"] if carry else []),
    )


def write_shards(
    documents: DataFrame, folder: str, num_shards: int, key: Column | None = None
) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` as Parquet to a new ``folder``, partitioned by shard.

    A large shard is written by several tasks, each producing a file of consecutive slots.
    """
    sharded = assign_shards(documents, num_shards, key, carry=["text"]).drop("size")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _split_into_ranges(records: DataFrame, num_ranges: int) -> tuple[np.ndarray, ...]:
    """Return splitters, byte sizes and row counts for about ``num_ranges`` ranges, none oversized."""
    target_bytes = max(corpus.total(records, "size") / num_ranges, 1.0)
    splitters = np.zeros(0, _SORT_KEY_DTYPE)
    oversized_ranges = [0]
    attempt = 0
    while oversized_ranges:
        sampled_records = _with_range(_draw(records, target_bytes, attempt), splitters)
        sample = (
            sampled_records.filter(F.col("range").isin(oversized_ranges))
            .drop("carried")
            .toArrow()
        )
        splitters = np.union1d(
            splitters, _compute_splitters(sample, target_bytes, splitters)
        )

        range_stats = _with_range(records, splitters).groupBy("range")
        range_stats = range_stats.agg(
            F.sum("size"), F.count("*"), F.max("size")
        ).toArrow()
        sizes, counts, max_record_sizes = dense_stats = np.zeros(
            (3, len(splitters) + 1), np.int64
        )
        range_ids, *stat_columns = columns_to_numpy(
            range_stats, *range_stats.column_names
        )
        dense_stats[:, range_ids] = stat_columns
        oversized_ranges = np.flatnonzero(
            sizes - max_record_sizes > 2 * target_bytes
        ).tolist()
        attempt += 1
    return splitters, sizes, counts


def _draw(records: DataFrame, target_bytes: float, seed: int) -> DataFrame:
    """Sample records in proportion to size, with ``weight`` set to the bytes each represents."""
    stride = target_bytes / _SAMPLES_PER_RANGE
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(
        1 << 53
    )
    sample = records.filter(uniform_hash * stride < F.col("size"))
    return sample.withColumn("weight", F.greatest("size", F.lit(stride)))


def _compute_splitters(
    sample: pa.Table, target_bytes: float, old_splitters: np.ndarray
) -> np.ndarray:
    """Choose a splitter every ``target_bytes`` of sample weight, within the sampled ranges."""
    sample = sample.sort_by([("key", "ascending"), ("doc_id", "ascending")])
    key, doc_id, weight, old_range = columns_to_numpy(
        sample, "key", "doc_id", "weight", "range"
    )
    quantile = (np.cumsum(weight) - weight) // target_bytes
    split_idx = np.flatnonzero((np.diff(quantile) > 0) & (np.diff(old_range) == 0)) + 1
    splitters = _build_sort_keys(key[split_idx], doc_id[split_idx])
    # A key's first splitter sorts before all its documents; only additional ones split the key.
    run_starts = arrays.find_run_offsets(splitters["key"])[:-1]
    splitters["doc_id"][
        run_starts[~np.isin(splitters["key"][run_starts], old_splitters["key"])]
    ] = _MIN_DOC_ID
    return splitters


def _with_range(records: DataFrame, splitters: np.ndarray) -> DataFrame:
    @F.arrow_udf("bigint")
    def find_range(key: pa.Array, doc_id: pa.Array) -> pa.Array:
        sort_keys = _build_sort_keys(key.to_numpy(), doc_id.to_numpy())
        return pa.array(np.searchsorted(splitters, sort_keys, "right"))

    return records.withColumn("range", find_range("key", "doc_id"))


def _build_sort_keys(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    sort_keys = np.empty(len(keys), _SORT_KEY_DTYPE)
    sort_keys["key"], sort_keys["doc_id"] = keys, doc_ids
    return sort_keys
