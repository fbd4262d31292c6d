"""Hash-bucketed tables that support key lookups without a full scan."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.schemas import INT, build_schema
from reeltally.sources.tables import Table

NUM_BUCKETS = 1024


@dataclass(frozen=True, eq=False, kw_only=True)
class BucketedTable(Table):
    """A table whose files are sorted by a hash bucket of ``key`` for Parquet data skipping."""

    key: str

    def read_near(
        self, keys_df: DataFrame, labels: Iterable[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but prune to the buckets of ``keys_df`` if at most half are needed."""
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        if len(buckets) > NUM_BUCKETS / 2:
            return self.read(labels)
        table_with_bucket = replace(self, schema=build_schema(self.schema, _bucket=INT))
        return (
            table_with_bucket.read(labels)
            .filter(F.col("_bucket").isin(buckets))
            .drop("_bucket")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), NUM_BUCKETS).cast(INT)

    def _stored(self, df: DataFrame) -> DataFrame:
        conformed_df = super()._stored(df)
        return conformed_df.withColumn("_bucket", self._bucket()).sortWithinPartitions(
            "_bucket"
        )
