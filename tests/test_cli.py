"""CLI tests, from file ingestion to the dashboard. Service responses are synthetic."""

from pathlib import Path

import pytest

from reeltally.catalog import entry_points
from reeltally.cli import main
from reeltally.plans.chain import build_layers
from reeltally.streaming.aggregates import weekly_revenue
from tests.support import (
    make_bronze_movie_row,
    bronze_movies,
    bronze_revenue,
    make_found_response,
    report,
    collect_row_counts,
    write_csv,
    write_dataset,
)


@pytest.fixture
def command(spark, capsys):
    def run(*arguments, exit_code=0):
        assert main([str(argument) for argument in arguments], spark) == exit_code
        return capsys.readouterr().out

    return run


def test_pipeline_runs_end_to_end(command, warehouse, uploads, tmp_path):
    write_csv(
        uploads.path,
        "week.csv",
        "r1,2024-01-05,Mill,1200,2,Zed",
        "r2,2024-01-06,Mill,34,2,Zed",
    )
    responses = [
        ("Mill", 1, 503, "<html>"),
        ("Mill", 2, 200, make_found_response("tt5", imdbRating="7.5")),
    ]
    dataset_path = write_dataset(tmp_path / "recorded", service_replies=responses)
    warehouse_args = ["--warehouse", warehouse.root]
    service_args = ["--replies", f"{dataset_path}/service_replies.parquet"]
    run_args = ["run", *warehouse_args, "--uploads", uploads.path, *service_args]

    failure_output = command(*run_args, exit_code=1).splitlines()
    assert failure_output == [
        "load: succeeded",
        "fetch: failed",
        "silver: not_run",
        "gold: not_run",
    ]
    assert command(*run_args, "--run-no", 2).count("succeeded") == 4
    assert "$1,234" in command("dashboard", *warehouse_args, "--distributor", "Zed")
    day_name_sql = "SELECT day_name FROM fact_revenue JOIN dim_date USING (date_key) WHERE revenue = 34"
    assert "Sat" in command("sql", *warehouse_args, day_name_sql)
    assert "1234" in command("query", "yearly_ranking", warehouse.root)
    assert "skipped" in command("load", *warehouse_args, "--uploads", uploads.path)

    command("stream", *warehouse_args, "weekly-revenue")
    assert collect_row_counts(weekly_revenue(warehouse).read(), "total_revenue") == {
        (1234,): 1
    }
    assert "2024-01-01" in command(
        "sql", *warehouse_args, "SELECT week_start FROM weekly_revenue"
    )
    assert "0 files" in command("restate", *warehouse_args, "--uploads", uploads.path)
    assert "0 facts" in command("release", *warehouse_args)
    command("reset", *warehouse_args, "silver")
    assert (
        warehouse.fact_revenue.read().isEmpty()
        and warehouse.bronze_revenue.read().count() == 2
    )


def test_dashboard_lists_every_distributor(spark, command, warehouse, tmp_path):
    names = [f"Studio {number:03}" for number in range(150)]
    revenue_rows = (
        report(name, "2024-01-05", name, 1, distributor=name) for name in names
    )
    warehouse.bronze_revenue.append(bronze_revenue(spark, *revenue_rows))
    warehouse.bronze_movies.append(
        bronze_movies(
            spark, *(make_bronze_movie_row(n, make_found_response(n)) for n in names)
        )
    )
    build_layers(warehouse)
    output = command("dashboard", "--warehouse", warehouse.root)
    assert all(name in output for name in names)
    command("dashboard", "--warehouse", warehouse.root, "--output", tmp_path / "page")
    assert spark.read.parquet(str(tmp_path / "page" / "choices")).count() == 151


def test_query_writes_result_to_output_path(spark, command, sample, tmp_path):
    command(
        "query",
        "distributor_name_unification",
        sample,
        "--output",
        tmp_path / "companies",
    )
    name_variants_df = spark.read.parquet(str(tmp_path / "companies"))
    assert (
        0
        < name_variants_df.select("company").distinct().count()
        < name_variants_df.count()
    )


def test_readme_lists_every_entry_point():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in entry_points() if f"| `{name}` |" not in readme] == []


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["query", "unknown", "."],
        ["dashboard", "--warehouse", ".", "--rows", "51"],
        ["dashboard", "--warehouse", "mistyped"],
        ["load", "--warehouse", "new", "--uploads", "mistyped"],
    ],
)
def test_rejects_invalid_arguments(command, arguments):
    with pytest.raises(SystemExit):
        command(*arguments)
