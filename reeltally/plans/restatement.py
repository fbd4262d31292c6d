"""Replace the rows loaded from earlier versions of re-uploaded files.

A regular load appends a rewritten file alongside its earlier rows, so the insert-only merges
ignore its corrections. A restatement removes the earlier rows instead. Parquet files are
immutable, so this fully rewrites bronze revenue, silver revenue and the fact table. Batch many
files into one restatement rather than running it per file.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup, union_by_name
from reeltally.operators.reuse import materialize
from reeltally.plans.gold import restate_facts
from reeltally.plans.ingest import cast_records, mark_known_versions
from reeltally.plans.silver import merge_silver, restate_revenue
from reeltally.sources.tables import new_label
from reeltally.sources.uploads import (
    MAX_FILES_PER_SCAN,
    UploadFolder,
    collect_file_names,
    chunk_names,
)
from reeltally.sources.warehouse import Warehouse

_LABEL_PREFIX = "restatement-"


def filter_restatement_labels(labels: Iterable[str]) -> list[str]:
    """Return the labels that identify restatement commits."""
    return [label for label in labels if label.startswith(_LABEL_PREFIX)]


def restate_rewritten_files(warehouse: Warehouse, uploads: UploadFolder) -> list[str]:
    """Restate previously loaded files whose current version is new, and return their names.

    Afterwards, silver revenue and the facts match a full rebuild. The movie dimension keeps its
    rows and keys. Each table is updated atomically, and the next call resumes after an
    interruption. Otherwise, this is a no-op if no files were rewritten.
    """
    history = warehouse.load_history.read()
    versions = mark_known_versions(uploads.versions(history), history)
    rewritten = materialize(versions.filter("seen_before AND NOT skipped"))
    file_names = collect_file_names(rewritten)
    if file_names:
        records = union_by_name(
            map(uploads.records, chunk_names(file_names, MAX_FILES_PER_SCAN))
        )
        _restate_bronze(
            warehouse, rewritten, cast_records(records, uploads.date_formats)
        )
    for label in filter_restatement_labels(warehouse.bronze_revenue.labels())[-1:]:
        if not warehouse.fact_revenue.has(label):
            restate_revenue(warehouse, label)
            merge_silver(warehouse, label, ["silver_movies"])
            restate_facts(warehouse, label)
    return file_names


def _restate_bronze(
    warehouse: Warehouse, versions: DataFrame, records: DataFrame
) -> None:
    """Replace the bronze rows of the rewritten files with their new valid records.

    Bronze commits last. Load history and quarantine are visible only once it has the same label.
    """
    bronze = warehouse.bronze_revenue
    label = _LABEL_PREFIX + new_label()
    records = materialize(records.withColumn("loaded_at", F.localtimestamp()))
    warehouse.load_history.append(
        versions.withColumn("loaded_at", F.localtimestamp()), label
    )
    warehouse.quarantine.append(records.filter("bad_column IS NOT NULL"), label)

    superseded = versions.selectExpr("file_name AS source_file")
    unchanged_rows = lookup(bronze.read(), superseded, "source_file", "left_anti")
    valid_rows = records.filter("bad_column IS NULL").select(unchanged_rows.columns)
    bronze.replace(unchanged_rows.union(valid_rows), label, finished=bronze.labels())
