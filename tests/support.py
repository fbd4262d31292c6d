"""Helpers for writing small test datasets and comparing results."""

import json
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.functions.documents import parse_json_object
from reeltally.operators.skew import ROWS_PER_TASK_CONF
from reeltally.sources import files, scratch
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse

INPUT_TABLES = {
    "bronze_revenue": schemas.BRONZE_REVENUE,
    "bronze_movies": schemas.EXPORTED_MOVIES,
    "stage_files": schemas.STAGE_FILES,
    "stage_records": schemas.STAGE_RECORDS,
    "load_history": schemas.LOAD_HISTORY[:3],
    "service_replies": schemas.SERVICE_REPLIES,
    "reply_log": schemas.REPLY_LOG,
}

# Forces large-data code paths on small inputs: no broadcasts, salted joins, and mostly hot keys.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    ROWS_PER_TASK_CONF: "4",
}


def create_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """Create a session on the same executors with its own configuration and temporary views."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def bronze_revenue(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a bronze revenue DataFrame from rows built by :func:`report`."""
    return create_dataframe(spark, list(rows), schemas.BRONZE_REVENUE)


def bronze_movies(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a bronze movies DataFrame from rows built by :func:`make_bronze_movie_row`."""
    raw_df = create_dataframe(spark, list(rows), schemas.EXPORTED_MOVIES)
    return raw_df.withColumn("response", parse_json_object("response"))


def report(
    id, day, title, revenue, theaters=None, distributor=None, loaded="2021-06-01"
) -> tuple:
    """Build a bronze revenue row."""
    return (
        id,
        date.fromisoformat(day) if isinstance(day, str) else day,
        title,
        None if revenue is None else Decimal(revenue),
        None if theaters is None else Decimal(theaters),
        distributor,
        f"takings_{loaded[:7]}.csv",
        datetime.fromisoformat(loaded),
    )


def make_found_response(imdb_id, **fields) -> str:
    """Build the JSON response body for a successful movie lookup."""
    return json.dumps({"Response": "True", "imdbID": imdb_id, **fields})


def make_bronze_movie_row(title, body, loaded="2021-06-01") -> tuple:
    """Build a bronze movies row."""
    return (title, None, body, datetime.fromisoformat(loaded))


def write_dataset(folder: Path, **tables: list[tuple]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(folder: str, name: str, *records: str, line_end: str = "\n") -> Path:
    """Write a CSV file with a header and the given records."""
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = ["id,date,title,revenue,theaters,distributor", *records]
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return path


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, within a tolerance for floats."""

    def mask_floats(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, like {extra[:3]}; {len(missing)} lacking, like {missing[:3]}"

    index_by_key = {key: index for index, key in enumerate(actual_counts)}

    def get_sorted_floats(rows):
        return sorted(
            (
                index_by_key[mask_floats(row)],
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        )

    for (index, actual_floats), (_, expected_floats) in zip(
        get_sorted_floats(actual), get_sorted_floats(expected)
    ):
        all_close = all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert (
            all_close
        ), f"{actual_floats} instead of {expected_floats} in {list(actual_counts)[index]}"


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ignored_columns=()
) -> None:
    """Assert that ``df`` matches DuckDB's result on the same dataset, except for values in ``ignored_columns``."""
    expected = connect_duckdb(folder).sql(sql)
    assert df.columns == expected.columns

    def normalize_row(row):
        return tuple(
            (
                json.dumps(json.loads(value), sort_keys=True)
                if name == "response"
                else value
            )
            for name, value in zip(expected.columns, row)
            if name not in ignored_columns
        )

    actual = zip(*(column.to_pylist() for column in df.toArrow().columns))
    assert_same_rows(
        list(map(normalize_row, actual)), list(map(normalize_row, expected.fetchall()))
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def corrupt_files(*paths: Path) -> None:
    """Overwrite files with invalid content so that any job reading them fails."""
    for path in paths:
        path.write_text("made unreadable for this test")


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def run_and_open_warehouse(
    query, spark: SparkSession, folder: str, shared_folder: Path
) -> Warehouse:
    """Run an entry point with its own shared scratch folder and open the warehouse it creates."""
    with mock.patch.object(scratch, "shared_folder", return_value=str(shared_folder)):
        query(spark, folder)
    (root,) = shared_folder.glob("*-warehouse-*")
    return Warehouse(spark, str(root))


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_before(
    table: Table, expected_exception: type[Exception] = SimulatedCrash
) -> Iterator[None]:
    """Inject a crash just before a write to ``table`` commits and assert that the block raises."""
    original_publish = files.publish

    def publish_or_crash(spark, staging_path, target_path):
        if target_path.startswith(f"{table.path}/version="):
            raise SimulatedCrash(target_path)
        original_publish(spark, staging_path, target_path)

    with mock.patch.object(files, "publish", publish_or_crash):
        with pytest.raises(expected_exception, match="version="):
            yield
