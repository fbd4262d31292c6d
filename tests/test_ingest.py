"""Tests for ingesting CSV files from disk. All records, including malformed ones, are synthetic."""

import os
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from reeltally.definitions import load_definition
from reeltally.plans.ingest import load_revenue_files
from reeltally.plans.repair import repair_quarantine
from reeltally.sources.archive import build_file_writer
from reeltally.sources.dataset import Dataset
from reeltally.sources.uploads import UploadFolder
from tests.awkward import EDGE_CASE_RECORDS
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    create_session,
    stopping_before,
    write_csv,
)

VALID_RECORD = "r1,2024-01-05,Harbor Lights,100,2,Zed"
INVALID_RECORD = "r2,soon,Harbor Lights,100,2,Zed"


def get_file_statuses(load_result):
    return dict(load_result.report().select("file_name", "status").collect())


def test_rows_are_typed_and_include_source_file_name(warehouse, uploads):
    file_name = "2024/100% [a+b] é.csv"
    write_csv(uploads.path, file_name, '"r1",2024-1-5," Say ""When"",\nThen",12.5,NULL')
    load_revenue_files(warehouse, uploads)
    assert collect_row_counts(
        warehouse.bronze_revenue.read().drop("loaded_at")
    ) == Counter(
        [("r1", date(2024, 1, 5), ' Say "When",\nThen', 13, None, None, file_name)]
    )


def test_invalid_records_are_quarantined_verbatim_and_valid_records_load(
    warehouse, uploads
):
    write_csv(uploads.path, "some.csv", INVALID_RECORD, VALID_RECORD)
    write_csv(uploads.path, "bad.csv", INVALID_RECORD)
    write_csv(uploads.path, "bare.csv")
    load_result = load_revenue_files(warehouse, uploads, files_per_commit=2)
    assert get_file_statuses(load_result) == {
        "some.csv": "partly_loaded",
        "bad.csv": "failed",
        "bare.csv": "empty",
    }
    assert collect_row_counts(warehouse.quarantine.read(), "record.*") == {
        tuple(INVALID_RECORD.split(",")): 2
    }


def test_empty_folder_loads_no_files(warehouse, uploads):
    assert load_revenue_files(warehouse, uploads).files_read == 0


def test_incremental_load_requires_new_content_or_file_name(warehouse, uploads):
    for file_name in ("same.csv", "touched.csv", "rewritten.csv"):
        os.utime(write_csv(uploads.path, file_name, VALID_RECORD), (1e9, 1e9))
    load_revenue_files(warehouse, uploads)

    write_csv(uploads.path, "touched.csv", VALID_RECORD)
    write_csv(uploads.path, "rewritten.csv", VALID_RECORD.replace("100", "200"))
    write_csv(uploads.path, "copy.csv", VALID_RECORD)
    assert get_file_statuses(load_revenue_files(warehouse, uploads)) == {
        "same.csv": "skipped",
        "touched.csv": "skipped",
        "rewritten.csv": "loaded",
        "copy.csv": "loaded",
    }
    assert load_revenue_files(warehouse, uploads).files_read == 0
    assert collect_row_counts(warehouse.bronze_revenue.read(), "revenue") == {
        (100,): 4,
        (200,): 1,
    }


def test_checksum_depends_on_line_order_but_not_partitioning(spark, warehouse, uploads):
    for file_name, line_order in {
        "a": "GBBG",
        "copy": "GBBG",
        "b": "BGGB",
        "c": "GBGB",
    }.items():
        write_csv(
            uploads.path,
            file_name,
            *({"G": VALID_RECORD, "B": INVALID_RECORD}[code] for code in line_order),
        )
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "50"}
    )
    history_df = warehouse.load_history.read()
    etags, split_etags = (
        dict(folder.versions(history_df).select("file_name", "etag").collect())
        for folder in (uploads, replace(uploads, spark=small_split_session))
    )
    assert etags == split_etags
    assert etags["a"] == etags["copy"] and len(set(etags.values())) == 3


def test_file_loads_exactly_once_after_crash_at_any_step(warehouse, uploads):
    write_csv(uploads.path, "week.csv", VALID_RECORD, INVALID_RECORD)
    tables = (warehouse.load_history, warehouse.quarantine, warehouse.bronze_revenue)
    for table in tables:
        with stopping_before(table):
            load_revenue_files(warehouse, uploads)
        assert all(table.read().isEmpty() for table in tables)
    load_revenue_files(warehouse, uploads)
    assert [table.read().count() for table in tables] == [1, 1, 1]


def test_files_reload_after_bronze_reset(warehouse, uploads):
    write_csv(uploads.path, "week.csv", VALID_RECORD, INVALID_RECORD)
    load_revenue_files(warehouse, uploads)
    warehouse.reset("bronze")
    load_revenue_files(warehouse, uploads)
    assert (
        warehouse.bronze_revenue.read().count()
        == warehouse.quarantine.read().count()
        == 1
    )


def test_loads_custom_date_formats_with_multiline_disabled(warehouse, uploads):
    write_csv(uploads.path, "week.csv", "r1,01/05/2024,Harbor Lights,100")
    custom_uploads = replace(
        uploads, date_formats=["MM/dd/yyyy"], quoted_line_breaks=False
    )
    assert load_revenue_files(
        warehouse, custom_uploads
    ).rows.first().report_date == date(2024, 1, 5)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_of_large_file_matches_single_pass_read(spark, uploads, line_end):
    cross_split_record = 'r9,2024-01-05,"' + '""a"",b\n' * 100 + '",1,1,Zed'
    write_csv(
        uploads.path,
        "big.csv",
        *EDGE_CASE_RECORDS,
        cross_split_record,
        *EDGE_CASE_RECORDS,
        line_end=line_end,
    )
    write_csv(uploads.path, "small.csv", VALID_RECORD)
    file_names = ["big.csv", "small.csv"]
    small_split_session = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "173"}
    )
    split_uploads = UploadFolder(small_split_session, uploads.path, split_above=500)
    assert collect_row_counts(split_uploads.records(file_names)) == collect_row_counts(
        uploads.records(file_names)
    )


def test_restored_multipart_files_load_same_rows_as_single_files(
    spark, awkward, uploads
):
    dataset = Dataset(spark, awkward)
    build_file_writer(
        dataset.stage_files(), dataset.stage_records(), records_per_part=4
    ).text(uploads.path)
    multipart_uploads = replace(uploads, manifest=dataset.stage_files(), in_parts=True)
    load_result = load_revenue_files(dataset.warehouse(), multipart_uploads)
    assert len(os.listdir(f"{uploads.path}/file_name=2024%2Fodd records.csv")) == 7
    assert_matches_sql(
        load_result.rows.drop("loaded_at"), load_definition("revenue_csv_load"), awkward
    )


def test_repair_recovers_unambiguous_records_and_is_idempotent(warehouse, uploads):
    repairable = ['r1,5.1.2024,A,"$1,234","1,204"', "r2,2024-01-05,A,7,N/A"]
    unrepairable = [
        "r3,2024-01-05,A,N/A,1",
        'r4,2024-01-05,A,"12,34",1',
        "r5,30.2.2024,A,1,1",
    ]
    unrepairable += ["r6,2024-01-05,A,$1,234,56,Zed", "r7,2024-01-05,A,$1,234,56,"]
    unrepairable += ["r8,5.1.2024,A,1,234", "r9,5.1.2024,A,7,1,204,Zed"]
    write_csv(uploads.path, "week.csv", *repairable, *unrepairable)
    load_revenue_files(warehouse, uploads)
    assert [repair_quarantine(warehouse).count() for _ in range(2)] == [2, 0]
    stored_rows = collect_row_counts(
        warehouse.bronze_revenue.read(), "report_date", "revenue", "theaters"
    )
    assert stored_rows == Counter(
        [(date(2024, 1, 5), 1234, 1204), (date(2024, 1, 5), 7, None)]
    )
