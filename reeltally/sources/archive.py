"""Restores an upload folder from its archive: a listing and one row per CSV record."""

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators.joins import lookup
from reeltally.operators.reuse import materialize
from reeltally.session import get_shuffle_partitions
from reeltally.sources import files
from reeltally.sources.dataset import Dataset
from reeltally.sources.scratch import new_scratch_path
from reeltally.sources.uploads import PART_FOLDERS, UploadFolder

# About 100 MB of text.
RECORDS_PER_PART = 1_000_000


def restore_uploads(dataset: Dataset) -> UploadFolder:
    """The data set's upload folder as real CSV files in the shared scratch folder."""
    folder = new_scratch_path(dataset.spark, "uploads")
    manifest_df = dataset.stage_files()
    build_file_writer(manifest_df, dataset.stage_records()).text(folder)
    return UploadFolder(dataset.spark, folder, manifest=manifest_df, in_parts=True)


def build_file_writer(
    manifest_df: DataFrame,
    records_df: DataFrame,
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrameWriter:
    """A writer whose ``text(folder)`` adds the listed files to an upload folder of files in parts.

    A long file is written by many tasks, as parts that each begin with its header.
    """
    file_stats_df = records_df.groupBy("file_name").agg(
        F.expr("min(record_no) AS header_no"),
        F.expr(f"int(ceil(count(*) / {records_per_part})) AS parts"),
    )
    # Materialize so Spark knows this side is small before it shuffles the records for the join.
    listed_files_df = materialize(
        file_stats_df.join(manifest_df, "file_name", "left_semi")
    )
    # Readers skip blank lines, so a blank header would cause the first data row to be dropped.
    is_blank_header = r"record_no = header_no AND record_text RLIKE r'^\s*$'"
    header = ",".join(schemas.CSV_FIELDS.names)
    hash_part_sql = "array(pmod(hash(record_no), parts))"
    lines_df = lookup(records_df, listed_files_df, "file_name").selectExpr(
        "file_name",
        f"explode(if(record_no = header_no, sequence(0, parts - 1), {hash_part_sql})) AS part",
        "record_no",
        f"if({is_blank_header}, '{header}', record_text) AS text",
    )
    partition_cols = PART_FOLDERS.names
    partitioned_df = lines_df.repartition(
        get_shuffle_partitions(lines_df.sparkSession), *partition_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, "record_no")
    writer = files.writer(sorted_df.drop("record_no")).option("maxRecordsPerFile", 0)
    return writer.partitionBy(*partition_cols).mode("append")
