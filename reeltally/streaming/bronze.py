"""Streaming ingestion of CSV files and service replies into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.operators.reuse import materialize
from reeltally.plans.ingest import (
    FILES_PER_COMMIT,
    commit_files,
    mark_known_versions,
    write_records,
)
from reeltally.plans.replies import (
    classify_replies,
    mark_unreached_calls,
    find_terminal_calls,
    store_accepted,
)
from reeltally.schemas import LONG, TEXT, build_schema
from reeltally.session import run_concurrently
from reeltally.sources.tables import Table
from reeltally.sources.uploads import UploadFolder, collect_file_names
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.job import StreamJob

CLOSED_RUNS = build_schema(run_id=LONG, end_call_id=LONG)
ACCEPTED_CALLS = build_schema(call_id=LONG, run_id=LONG, title=TEXT, imdb_id=TEXT)


def csv_load_job(warehouse: Warehouse, uploads: UploadFolder) -> StreamJob:
    """Load each file that arrives in the upload folder, unless its version is in the history.

    The stream is one of files. A batch opens only its own, and reads a large one in many tasks. A
    path arrives once: rewritten files are for the batch load, which shares the load history.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if warehouse.bronze_revenue.has(label):
            return
        # Exclude this job's own loads, which the checkpoint already tracks. Deduplicating against
        # them would drop the later parts of a file.
        load_labels = warehouse.load_history.labels()
        history = warehouse.load_history.read(
            x for x in load_labels if not x.startswith(f"{job.run}-")
        )
        file_name_by_path = dict(batch_df.select("path", "file_name").collect())
        versions = uploads.versions(history, sorted(set(file_name_by_path.values())))
        new_versions = materialize(
            mark_known_versions(versions, history).filter("NOT skipped")
        )
        records = uploads.records(
            collect_file_names(new_versions), list(file_name_by_path)
        )
        write = write_records(warehouse, records, uploads.date_formats)
        commit_files(warehouse, write, new_versions, label)

    stream = uploads.arrivals(FILES_PER_COMMIT)
    job = StreamJob(
        warehouse, "csv-load", stream, write_batch, [warehouse.bronze_revenue]
    )
    return job


def reply_log(warehouse: Warehouse) -> Table:
    """Return the append-only log of service calls from all fetch runs."""
    return warehouse.table("bronze/reply_log", schemas.REPLY_LOG)


def accepted_calls(warehouse: Warehouse) -> Table:
    """Return the table of calls whose responses were written to bronze movies."""
    return warehouse.table("bronze/accepted_calls", ACCEPTED_CALLS)


def reply_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that stores accepted responses.

    Each fetch run is closed permanently at its first stop or failure.
    """
    closed_runs = warehouse.table("bronze/closed_runs", CLOSED_RUNS)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        calls = materialize(classify_replies(batch_df))
        closed_runs.append(find_terminal_calls(calls), label)
        terminal_calls = (
            closed_runs.read()
            .groupBy("run_id")
            .agg(F.expr("min(end_call_id) AS end_call_id"))
        )
        accepted = mark_unreached_calls(calls, terminal_calls).filter(
            "verdict = 'insert'"
        )
        run_concurrently(
            warehouse.spark,
            lambda: store_accepted(warehouse, accepted, label),
            lambda: accepted_calls(warehouse).append(accepted, label),
        )

    log_table = reply_log(warehouse)
    sources = [log_table, warehouse.bronze_movies]
    owned_tables = [closed_runs, accepted_calls(warehouse)]
    return StreamJob(
        warehouse,
        "replies",
        log_table.read_stream(),
        write_batch,
        sources,
        owned_tables,
    )
