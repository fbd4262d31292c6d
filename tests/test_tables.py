"""Tests for table storage and scratch directories."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reeltally.operators.reuse import materialize, materialize_all
from reeltally.schemas import INT, TEXT, build_schema
from reeltally.session import run_concurrently
from reeltally.sources.scratch import (
    SHARED_FOLDER_SETTING,
    scratch_scope,
    shared_folder,
)
from reeltally.sources.tables import KeyedTable, RoutedWrite
from tests.support import (
    get_executed_plan,
    create_dataframe,
    collect_row_counts,
    stopping_before,
)

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=INT)


@pytest.fixture
def table(warehouse):
    return warehouse.table("pairs", KEY_VALUE_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, list(rows), KEY_VALUE_SCHEMA)


def test_missing_table_reads_as_empty(table):
    assert table.read().schema == KEY_VALUE_SCHEMA
    assert table.read().isEmpty()


def test_append_writes_plain_parquet_with_declared_schema(spark, table):
    table.append(
        spark.sql("SELECT 7L AS value, 'extra' AS other, 'a' AS key"), "monday"
    )
    stored_df = spark.read.parquet(f"{table.path}/version=1")
    assert stored_df.dtypes == [
        ("key", "string"),
        ("value", "int"),
        ("batch", "string"),
    ]
    assert collect_row_counts(stored_df) == Counter([("a", 7, "000001-monday")])


def test_append_is_idempotent_per_label(table, pairs):
    for label in ("z", "z", "a", None, None):
        table.append(pairs((label, 1)), label)
    assert collect_row_counts(table.read(), "key") == {("z",): 1, ("a",): 1, (None,): 2}
    assert table.labels()[:2] == ["z", "a"]


def test_append_rejects_path_traversal_in_label(table, pairs):
    with pytest.raises(ValueError, match="label"):
        table.append(pairs(("a", 1)), "../outside")


def test_failed_write_commits_no_rows_and_can_be_retried(spark, table):
    df = spark.range(0, 4, 1, 4).selectExpr("'a' AS key", "id AS value")
    with pytest.raises(PySparkException):
        table.append(df.withColumn("value", F.expr("1 DIV (3 - value)")), "job")
    assert table.read().isEmpty()
    table.append(df, "job")
    assert table.read().count() == 4


def test_schema_mismatch_is_rejected_until_table_is_cleared(warehouse, table, pairs):
    table.create()
    redeclared = warehouse.table("pairs", build_schema(key=TEXT))
    with pytest.raises(ValueError, match="holds"):
        redeclared.append(pairs(("a", 1)))
    redeclared.clear()
    redeclared.append(pairs(("b", 1)))
    assert collect_row_counts(redeclared.read()) == Counter([("b",)])


def test_replace_and_clear_keep_earlier_snapshots_readable(warehouse, pairs):
    table = warehouse.table(
        "pairs", KEY_VALUE_SCHEMA, inherited=[pairs(("inherited", 0))]
    )
    table.append(pairs(("old", 1)))
    original_df = table.read()
    table.replace(pairs(("new", 2)))
    replaced_df = table.read()
    table.clear()
    assert collect_row_counts(original_df) == Counter([("inherited", 0), ("old", 1)])
    assert collect_row_counts(replaced_df) == Counter([("new", 2)])
    assert table.read().isEmpty()


def test_bookmark_separates_new_rows_from_old_until_source_is_replaced(
    warehouse, table, pairs
):
    source = warehouse.table(
        "source", KEY_VALUE_SCHEMA, inherited=[pairs(("inherited", 0))]
    )
    source.append(pairs(("seen", 1)))
    table.append(pairs(), bookmarks={"source": source.since(None).end})
    source.append(pairs(("unseen", 2)))
    old_df, new_df, _ = source.since(table.bookmarks()["source"])
    assert collect_row_counts(old_df) == Counter([("inherited", 0), ("seen", 1)])
    assert collect_row_counts(new_df) == Counter([("unseen", 2)])

    source.replace(pairs(("other", 3)))
    old_df, new_df, _ = source.since(table.bookmarks()["source"])
    assert (old_df, collect_row_counts(new_df)) == (None, Counter([("other", 3)]))


def test_routed_write_commits_atomically_with_leader_table(warehouse, table, pairs):
    follower = warehouse.table("follower", build_schema(key=TEXT), follows=table)
    unused = warehouse.table("unused", KEY_VALUE_SCHEMA)
    tables_by_route = {"b": follower, "c": unused, "a": table}
    df = pairs(("a", 1), ("b", 2))
    with stopping_before(table):
        RoutedWrite(df, F.col("key"), tables_by_route).commit("job")
    assert follower.read().isEmpty()

    RoutedWrite(df, F.col("key"), tables_by_route).commit("job")
    assert collect_row_counts(table.read()) == Counter([("a", 1)])
    assert collect_row_counts(follower.read()) == Counter([("b",)])
    assert unused.read().isEmpty()


def test_upsert_replaces_by_key_before_and_after_compaction(table, pairs):
    keyed_table = KeyedTable(table, ("key",), rewrite_after=3)
    expected = {}
    for value, keys in enumerate(
        [["a", "b", None], ["b", "c"], [None, "b"], ["a"], ["d", "c"]]
    ):
        keyed_table.upsert(pairs(*((key, value) for key in keys)))
        expected |= dict.fromkeys(keys, value)
        assert collect_row_counts(keyed_table.read()) == Counter(expected.items())
    assert len(table.labels()) == 2


def test_cleanup_removes_only_own_superseded_versions(warehouse, table, pairs):
    table.replace(pairs(("by another", 0)))
    auto_cleanup_table = warehouse.table("pairs", KEY_VALUE_SCHEMA, tidy=True)
    for value in range(4):
        auto_cleanup_table.replace(pairs(("own", value)))
    versions = sorted(path.name[-1] for path in Path(table.path).glob("version=*"))
    assert versions == ["1", "2", "5", "6"]


def test_key_lookup_prunes_other_buckets(spark, warehouse, pairs):
    table = warehouse.bucketed_table("pairs", KEY_VALUE_SCHEMA, "key")
    table.append(spark.range(10_000).selectExpr("id AS key", "id AS value"))
    bucket_df = table.read_near(pairs(("77", 0)))
    assert ("77", 77) in collect_row_counts(bucket_df) and bucket_df.count() < 50
    assert "EqualTo(_bucket" in get_executed_plan(bucket_df)
    assert table.read().columns == KEY_VALUE_SCHEMA.names


def test_scratch_scope_removes_only_own_directories(spark, pairs):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    outer_df = materialize(pairs(("kept", 1)))
    existing_dirs = set(shared_dir.iterdir())
    with scratch_scope(spark):
        materialize_all(outer_df, outer_df)
        assert len(set(shared_dir.iterdir()) - existing_dirs) == 2
    assert set(shared_dir.iterdir()) == existing_dirs


def test_cluster_requires_shared_folder_setting():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)


def test_concurrent_steps_finish_even_if_one_fails(spark, table, pairs):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: table.append(pairs(("a", 1))))
    assert table.read().count() == 1
