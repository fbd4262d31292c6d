"""Shared Spark helpers for deduplication by ID, chunked Arrow processing and materialization."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.llm.arrays import iter_batch_slices
from reeltally.llm.memory import release_memory, limit_arrow_batch_size
from reeltally.operators.reuse import materialize
from reeltally.session import get_shuffle_partitions
from reeltally.sources.scratch import new_scratch_path, scratch_scope

# Bytes of text a task processes at a time. Working memory is roughly 20 times this size.
CHUNK_BYTES = 1 << 20

# Number of 64-bit words in the ID bitmap filter, which also caps the number of broadcast rows.
_BITMAP_FILTER_WORDS = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = dict[str, np.ndarray | pa.Array | list]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that reference documents by ID.

    Rows with a null ``doc_id`` are dropped. For duplicate IDs, the row whose text sorts last is
    kept. Texts are shuffled only if duplicates exist.
    """
    valid_df = docs.where("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_df
    struct_df = valid_df.select("doc_id", F.struct("*").alias("document"))
    max_document = F.max_by(
        "document", F.struct("document.text", F.to_json("document"))
    )
    return (
        struct_df.groupBy("doc_id")
        .agg(max_document.alias("document"))
        .select("document.*")
    )


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, then apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(select_id_and_text(docs))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` without deduplicating."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def replace_invalid_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in ``text`` with U+FFFD for character-level processing."""
    return df.withColumn("text", F.make_valid_utf8("text"))


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame to the shared directory and delete its upstream shuffle files.

    Spark would otherwise keep them until a later garbage collection, so a multi-step job would
    need disk space for all of its shuffles at once.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate files."""

    @wraps(step)
    def wrapper(df: DataFrame, *args) -> DataFrame:
        spark = df.sparkSession
        output_path = new_scratch_path(spark, "result")
        with scratch_scope(spark):
            result_df = step(df, *args)
            with _shuffle_cleanup_enabled(spark):
                result_df.write.parquet(output_path)
        return spark.read.schema(result_df.schema).parquet(output_path)

    return wrapper


def join_with_bitmap_filter(texts_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join on ``doc_id`` to a materialized DataFrame containing a small subset of all IDs.

    The lookup IDs are hashed into a bounded-size bitmap that filters out non-matching texts before
    the shuffle. More IDs mean more false positives, which the join then drops.
    """
    word_index = F.pmod(F.xxhash64(F.shiftright("doc_id", 6)), _BITMAP_FILTER_WORDS)
    bit_mask = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmap_df = lookup_df.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    in_bitmap = (word_index == F.col("word")) & (
        bit_mask.bitwiseAND(F.col("bits")) != 0
    )
    return texts_df.join(F.broadcast(bitmap_df), in_bitmap, "left_semi").join(
        lookup_df, "doc_id"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body or its lambdas reuse it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def bucket_count(spark: SparkSession, num_items: int, max_bucket_size: int) -> int:
    """Choose a hash bucket count that meets ``max_bucket_size`` with several buckets per task."""
    load_balancing_buckets = min(
        8 * get_shuffle_partitions(spark), 64 * num_items // max_bucket_size
    )
    return max(1, math.ceil(num_items / max_bucket_size), load_balancing_buckets)


def tokenizer_file(name: str) -> Path:
    """Return the path to a vocabulary file under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of Arrow chunks.

    Each chunk contains roughly ``chunk_bytes`` of ``text``. Rows are never split.
    """
    arrow_schema = _parse_arrow_schema(schema)

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            yield from (
                batch[chunk_slice]
                for chunk_slice in iter_batch_slices(sizes, chunk_bytes)
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema)
            for columns in func(iter_chunks(batches))
        )
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_partitions`, but apply ``func`` to one chunk at a time."""
    return map_partitions(df, partial(map, func), schema, chunk_bytes)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch without chunking. Intended for small rows."""
    arrow_schema = _parse_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (_to_record_batch(func(b), arrow_schema) for b in batches),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single batch. The caller must ensure groups are small."""
    arrow_schema = _parse_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        batch = pa.concat_batches(group.to_batches())
        return pa.Table.from_batches([_to_record_batch(func(batch), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def flat_map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but yield batches, for output that may far exceed the group size."""
    arrow_schema = _parse_arrow_schema(schema)

    def process_group(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(pa.concat_batches(list(group)))
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _parse_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
