"""Load revenue CSV files into bronze, ingesting each file version exactly once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.parsing import numeric_date, plain_number
from reeltally.operators.reuse import materialize
from reeltally.sources.tables import RoutedWrite, new_label
from reeltally.sources.uploads import (
    UploadFolder,
    collect_file_names,
    chunk_names,
    file_name_in,
)
from reeltally.sources.warehouse import Warehouse

# Source values treated as null, whether quoted or not.
NULL_VALUES = ("", "NULL", "null")

# Large backlogs are committed in batches, so an interruption loses only the current batch.
FILES_PER_COMMIT = 5_000


def cast_records(records: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast CSV records to their target types and flag rejected records.

    A record is rejected if a non-null date or number fails to parse. Only rejects populate
    ``bad_column`` (the first invalid field), ``bad_value`` and ``record`` (the fields as strings).
    ``date_formats`` are Spark date patterns to accept in addition to year-month-day.
    """
    fields = schemas.CSV_FIELDS.names
    normalized = records.replace(list(NULL_VALUES), None, subset=fields)
    casts = {
        "report_date": numeric_date(F.col("report_date"), date_formats),
        "revenue": plain_number(F.col("revenue"), schemas.DOLLARS),
        "theaters": plain_number(F.col("theaters"), schemas.THEATERS),
    }
    error_cases = " ".join(
        f"WHEN {name} IS NULL AND record.{name} IS NOT NULL THEN array('{name}', record.{name})"
        for name in casts
    )
    typed = normalized.withColumns({"record": F.struct(*fields), **casts})
    return typed.selectExpr("*", f"CASE {error_cases} END AS fault").selectExpr(
        *records.columns,
        "fault[0] AS bad_column",
        "fault[1] AS bad_value",
        "if(fault IS NULL, NULL, record) AS record",
    )


def mark_known_versions(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``skipped`` (this version was loaded) and ``seen_before`` (any version was loaded)."""
    loaded = history.selectExpr("file_name", "etag AS loaded_etag")
    return (
        versions.join(loaded, "file_name", "left")
        .groupBy(*versions.columns)
        .agg(
            F.expr("bool_or(etag <=> loaded_etag) AS skipped"),
            F.expr("count(loaded_etag) > 0 AS seen_before"),
        )
    )


def write_records(
    warehouse: Warehouse, records: DataFrame, date_formats: Sequence[str] = ()
) -> RoutedWrite:
    """Cast CSV records and write valid rows and rejects together, so files are parsed only once."""
    return RoutedWrite(
        cast_records(records, date_formats).withColumn("loaded_at", F.localtimestamp()),
        route=F.expr("if(bad_column IS NULL, 'loaded', 'rejected')"),
        tables={"rejected": warehouse.quarantine, "loaded": warehouse.bronze_revenue},
    )


def commit_files(
    warehouse: Warehouse, write: RoutedWrite, versions: DataFrame, label: str
) -> None:
    """Atomically commit the written records and their file versions.

    Bronze commits last. Load history and quarantine are visible only once it has the same label.
    """
    warehouse.load_history.append(
        versions.withColumn("loaded_at", F.localtimestamp()), label
    )
    write.commit(label)


@dataclass(frozen=True, eq=False)
class LoadResult:
    """The files discovered and the records written by one load."""

    files: DataFrame
    files_read: int
    rows: DataFrame
    rejects: DataFrame

    def report(self) -> DataFrame:
        """Return the record counts and load status of each file.

        The status is ``skipped``, ``empty``, ``failed``, ``partly_loaded`` or ``loaded``.
        """
        outcomes = self.rows.selectExpr(
            "source_file AS file_name", "true AS good"
        ).unionByName(
            self.rejects.selectExpr("source_file AS file_name", "false AS good")
        )
        counts = outcomes.groupBy("file_name").agg(
            F.expr("count(*) AS records_read"), F.expr("count_if(good) AS rows_loaded")
        )
        status_expr = """
            CASE WHEN skipped THEN 'skipped'
                 WHEN records_read = 0 THEN 'empty'
                 WHEN rows_loaded = 0 THEN 'failed'
                 WHEN rows_loaded < records_read THEN 'partly_loaded'
                 ELSE 'loaded' END AS status"""
        files_with_counts = self.files.join(counts, "file_name", "left").fillna(0)
        return files_with_counts.selectExpr(
            "file_name",
            status_expr,
            "seen_before",
            "records_read",
            "rows_loaded",
            "records_read - rows_loaded AS rows_dropped",
        )


def load_revenue_files(
    warehouse: Warehouse,
    uploads: UploadFolder,
    files_per_commit: int = FILES_PER_COMMIT,
) -> LoadResult:
    """Append every file version that isn't in the load history to bronze revenue."""
    history = warehouse.load_history.read()
    files = materialize(mark_known_versions(uploads.versions(history), history))
    pending = collect_file_names(files.filter("NOT skipped"))
    labels = []
    for file_names in chunk_names(pending, files_per_commit):
        write = write_records(
            warehouse, uploads.records(file_names), uploads.date_formats
        )
        labels.append(new_label())
        commit_files(
            warehouse, write, files.filter(file_name_in(file_names)), labels[-1]
        )
    rows = warehouse.bronze_revenue.added(*labels)
    rejects = warehouse.quarantine.added(*labels)
    return LoadResult(files, len(pending), rows, rejects)
