"""Tests that merges limit shuffle and write volume without changing their results."""

from collections import Counter
from pathlib import Path

import pytest

from reeltally.operators import sieve
from reeltally.operators.merge import apply_changes, get_rows_to_insert
from reeltally.plans.current import get_latest_reports
from reeltally.schemas import TEXT, build_schema
from reeltally.sources.archive import build_file_writer
from tests.support import (
    LARGE_DATA_CONF,
    create_dataframe,
    collect_row_counts,
    create_session,
)
from tests.test_plans import count_shuffled_rows

NUM_ROWS = 10_000


@pytest.fixture(scope="module")
def unbroadcast(spark):
    return create_session(
        spark, LARGE_DATA_CONF | {"spark.sql.adaptive.skewJoin.enabled": "true"}
    )


def numbered(session, start, end, value=0):
    return session.range(start, end).selectExpr("string(id) AS id", f"{value} AS value")


def count_output_and_shuffled_rows(df):
    row_counts = collect_row_counts(df)
    return row_counts, count_shuffled_rows(df._jdf.queryExecution().executedPlan())


def count_rows_shuffled_with_id(df):
    """Count the rows shuffled with the id column itself, rather than just its hash."""

    def count_in_plan(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_in_plan(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return count_in_plan(plan.plan())
        child_total = sum(
            count_in_plan(plan.children().apply(i))
            for i in range(plan.children().size())
        )
        if plan.nodeName() != "Exchange" or "id" not in list(
            plan.schema().fieldNames()
        ):
            return child_total
        return child_total + plan.metrics().apply("shuffleRecordsWritten").value()

    df.collect()
    return count_in_plan(df._jdf.queryExecution().executedPlan())


def test_merge_does_not_shuffle_rows_with_new_keys(unbroadcast):
    source_df = numbered(unbroadcast, 0, NUM_ROWS)
    target_df = numbered(unbroadcast, -NUM_ROWS, 100)
    row_counts, num_shuffled = count_output_and_shuffled_rows(
        get_rows_to_insert(source_df, target_df, ["id"])
    )
    assert row_counts == Counter((str(id), 0) for id in range(100, NUM_ROWS))
    assert num_shuffled < NUM_ROWS / 10


def test_saturated_bloom_filter_does_not_change_merge_result(unbroadcast, monkeypatch):
    monkeypatch.setattr(sieve, "_WORDS", 1)
    null_key_df = create_dataframe(unbroadcast, [(None, 0)] * 2, "id string, value int")
    source_df = numbered(unbroadcast, 0, 1000).union(null_key_df)
    target_df = numbered(unbroadcast, -500, 500).union(null_key_df)
    expected = Counter((str(id), 0) for id in range(500, 1000)) + Counter(
        {(None, 0): 2}
    )
    assert (
        collect_row_counts(get_rows_to_insert(source_df, target_df, ["id"])) == expected
    )


def test_merge_matches_int_and_bigint_keys(unbroadcast):
    source_df = unbroadcast.range(3).selectExpr("int(id) AS id")
    target_df = unbroadcast.range(2)
    assert collect_row_counts(get_rows_to_insert(source_df, target_df, ["id"])) == {
        (2,): 1
    }


def test_random_ids_compress_below_raw_size(spark, warehouse):
    table = warehouse.table("ids", build_schema(id=TEXT))
    table.append(spark.range(NUM_ROWS).selectExpr("left(md5(string(id)), 16) AS id"))
    assert (
        sum(path.stat().st_size for path in Path(table.path).rglob("*.parquet"))
        < 12 * NUM_ROWS
    )
    assert table.read().distinct().count() == NUM_ROWS


def test_session_can_override_compression_codec(spark, warehouse):
    session = create_session(spark, {"spark.sql.parquet.compression.codec": "snappy"})
    table = warehouse.table("ids", build_schema(id=TEXT))
    table.append(session.range(5))
    assert {path.suffixes[-2] for path in Path(table.path).rglob("*.parquet")} == {
        ".snappy"
    }


def test_archived_records_are_shuffled_once(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"})
    records_df = session.range(NUM_ROWS).selectExpr(
        "string(id % 5) AS file_name", "id AS record_no", "string(id) AS record_text"
    )
    listing_df = session.range(5).selectExpr("string(id) AS file_name")
    line_counts, num_shuffled = count_output_and_shuffled_rows(
        build_file_writer(listing_df, records_df)._df
    )
    assert line_counts.total() == num_shuffled == NUM_ROWS


def test_get_latest_reports_shuffles_full_rows_only_for_duplicate_ids(unbroadcast):
    bronze_df = unbroadcast.range(NUM_ROWS + 100).selectExpr(
        f"string(id % {NUM_ROWS}) AS id",
        "DATE '2024-01-05' AS report_date",
        "'Mill' AS title",
        "id AS revenue",
        "1 AS theaters",
        "'Ash' AS distributor",
        "TIMESTAMP_NTZ '2024-02-01' AS loaded_at",
    )
    row_counts, num_shuffled = count_output_and_shuffled_rows(
        get_latest_reports(bronze_df).select("id", "revenue")
    )
    assert row_counts == Counter(
        (str(i % NUM_ROWS), i) for i in range(100, NUM_ROWS + 100)
    )
    num_hashes = bronze_df.selectExpr("id", "spark_partition_id()").distinct().count()
    assert num_shuffled < num_hashes + NUM_ROWS / 10
    assert count_rows_shuffled_with_id(get_latest_reports(bronze_df)) < NUM_ROWS / 10


def test_apply_changes_shuffles_full_rows_only_for_updated_keys(unbroadcast):
    old_df, new_df = (
        create_dataframe(unbroadcast, [(None, value)], "id string, value int")
        for value in (0, 1)
    )
    base_df = numbered(unbroadcast, 0, NUM_ROWS).union(old_df)
    changes_df = numbered(unbroadcast, -NUM_ROWS, 100, value=1).union(new_df)
    merged_df = apply_changes(base_df, [changes_df], ["id"])
    expected = [
        (None, 1),
        *((str(id), int(id < 100)) for id in range(-NUM_ROWS, NUM_ROWS)),
    ]
    row_counts, num_shuffled = count_output_and_shuffled_rows(merged_df)
    assert row_counts == Counter(expected)
    assert num_shuffled < 2.1 * NUM_ROWS
    assert count_rows_shuffled_with_id(merged_df) < NUM_ROWS / 10
