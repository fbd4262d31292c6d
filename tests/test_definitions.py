"""Check that every entry point with a SQL definition matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltally.catalog import entry_points
from reeltally.definitions import list_definitions, load_definition
from tests.support import assert_matches_sql

DEFINED_ENTRY_POINTS = sorted(list_definitions() & set(entry_points()))

# These queries guarantee unique surrogate keys, but not which key is assigned to each row.
QUERIES_WITH_UNCHECKED_KEYS = ("dim_movie_build", "dim_movie_upsert", "gold_build")


def compare(name, session, folder):
    result_df = entry_points()[name](session, folder)
    assert_matches_sql(
        result_df,
        load_definition(name),
        folder,
        ["movie_key"] if name in QUERIES_WITH_UNCHECKED_KEYS else [],
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, large, sample, awkward, nothing):
    """Run the selected comparisons concurrently, as each is mostly single-core query planning."""
    inputs = {
        "sample": (spark, sample),
        "awkward": (large, awkward),
        "nothing": (spark, nothing),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(compare, name, *inputs[data])
            for name, data in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "nothing"])
@pytest.mark.parametrize("name", DEFINED_ENTRY_POINTS)
def test_result_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
