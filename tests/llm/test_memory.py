"""Test the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa

from reeltally.llm.memory import limit_arrow_batch_size
from tests.support import create_session

MEGABYTE = 1 << 20


def measure_batch_sizes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 2000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS text")
    return [
        row.bytes
        for row in texts_df.mapInArrow(get_batch_sizes, "bytes bigint").collect()
    ]


def test_splits_large_partition_into_small_batches(spark):
    sizes = measure_batch_sizes(create_session(spark, {}))
    assert max(sizes) < 4 * MEGABYTE and sum(sizes) >= 20_000_000


def test_preserves_user_configured_batch_size(spark):
    user_config = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}
    assert max(measure_batch_sizes(create_session(spark, user_config))) > 15 * MEGABYTE
