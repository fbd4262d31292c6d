"""Read a dataset: a folder with one Parquet table, ``<name>.parquet``, per input."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.functions.documents import allow_duplicate_json_keys, parse_json_object
from reeltally.sources import files
from reeltally.sources.scratch import new_scratch_path
from reeltally.sources.warehouse import Warehouse

# Files in this size range are worth parsing in parallel but may have only one Parquet row group.
_REPARTITION_BYTE_RANGE = range(1024**2, 256 * 1024**2)


def split_at_cutoff(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split bronze rows into those loaded before ``cutoff`` and those loaded at or after it."""
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff).cast(schemas.TIMESTAMP)
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with their declared schemas.

    A warehouse root can also be used as a dataset, exposing only the two bronze tables.
    """

    spark: SparkSession
    folder: str

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Return a warehouse seeded with this bronze data, at a new scratch path by default."""
        return Warehouse(
            self.spark,
            root or new_scratch_path(self.spark, "warehouse"),
            revenue=[self.bronze_revenue()],
            movies=[self.bronze_movies()],
            history=[self.load_history()] if self._has("load_history.parquet") else [],
        )

    def two_runs(
        self, cutoff: str, root: str | None = None
    ) -> Iterator[tuple[Warehouse, str]]:
        """Yield one warehouse with pre-``cutoff`` data, then all data, each with a run label."""
        revenue_batches = split_at_cutoff(self.bronze_revenue(), cutoff)
        movie_batches = split_at_cutoff(self.bronze_movies(), cutoff)
        root = root or new_scratch_path(self.spark, "warehouse")
        for run_no in (1, 2):
            yield Warehouse(
                self.spark,
                root,
                revenue=revenue_batches[:run_no],
                movies=movie_batches[:run_no],
            ), str(run_no)

    def bronze_revenue(self) -> DataFrame:
        """Read the raw revenue reports."""
        if self._has("bronze"):
            return Warehouse(self.spark, self.folder).bronze_revenue.read()
        return self._read("bronze_revenue", schemas.BRONZE_REVENUE)

    def bronze_movies(self) -> DataFrame:
        """Read stored API responses. ``response`` is a VARIANT, null unless it is a JSON object."""
        if self._has("bronze"):
            return Warehouse(self.spark, self.folder).bronze_movies.read()
        responses_df = self._read_documents("bronze_movies", schemas.EXPORTED_MOVIES)
        return allow_duplicate_json_keys(responses_df).withColumn(
            "response", parse_json_object("response")
        )

    def load_history(self) -> DataFrame:
        """Read the history of file versions loaded into ``bronze_revenue``."""
        return self._read("load_history", schemas.LOAD_HISTORY)

    def stage_files(self) -> DataFrame:
        """The listing of the upload folder."""
        return self._read("stage_files", schemas.STAGE_FILES)

    def stage_records(self) -> DataFrame:
        """The archived text of the upload folder's files, one CSV record per row."""
        return self._read("stage_records", schemas.STAGE_RECORDS)

    def service_replies(self) -> DataFrame:
        """Read the metadata service's responses per title, effective from a given fetch run."""
        return self._read("service_replies", schemas.SERVICE_REPLIES)

    def reply_log(self) -> DataFrame:
        """Read the log of API calls from past fetch runs."""
        return self._read_documents("reply_log", schemas.REPLY_LOG)

    def _has(self, relative_path: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{relative_path}")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _read_documents(self, name: str, schema: StructType) -> DataFrame:
        """Read JSON strings, repartitioning if needed, as parsing costs far more than a shuffle."""
        df = self._read(name, schema)
        if (
            files.get_size_bytes(self.spark, f"{self.folder}/{name}.parquet")
            in _REPARTITION_BYTE_RANGE
        ):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df
