"""Tests for dashboard settings, estimates and fuzzy matching, which the SQL definitions don't cover."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from reeltally import schemas
from reeltally.definitions import load_definition
from reeltally.quality import queries as audits
from reeltally.quality.distributors import normalize_distributors
from reeltally.reports import dashboard, estimates, queries
from tests.brute_force import find_near_pairs
from tests.support import (
    bronze_revenue,
    connect_duckdb,
    create_dataframe,
    report,
    collect_row_counts,
)


def fetch_clean_reports(folder, columns):
    return (
        connect_duckdb(folder)
        .sql(load_definition("reports"))
        .select(columns)
        .fetchall()
    )


@pytest.fixture
def ranking(spark):
    ratings = ["6.1", "6.1", "6.1", "6.2", None, None]
    movies = [("Zed", rating and Decimal(rating)) for rating in ratings] + [
        (None, Decimal(1))
    ]
    rows = [
        (
            7 - n,
            f"Film {n}",
            None,
            distributor,
            None,
            None,
            rating,
            Decimal(1000 * n),
            0,
            0,
            1,
            0,
        )
        for n, (distributor, rating) in enumerate(movies)
    ]
    return create_dataframe(spark, rows, schemas.RANKING)


def test_page_filters_without_reranking_and_rounds_half_to_even(ranking):
    page = dashboard.build_page(ranking, "Zed", 5)
    assert [(r.position, r.revenue_rank) for r in page.table.collect()] == [
        (position, position + 1) for position in range(1, 6)
    ]
    assert tuple(page.figures.first()) == (6, 15_000, "$15,000", Decimal("6.12"))
    assert [tuple(row) for row in page.choices().collect()] == [(0, "All"), (1, "Zed")]


@pytest.mark.parametrize("rows", [4, 51])
def test_rejects_out_of_range_row_limits(ranking, rows):
    with pytest.raises(ValueError, match="5 to 50"):
        dashboard.get_top_movies(ranking, rows=rows)


def test_materialized_top_lists_match_direct_queries(warehouse, ranking):
    dashboard.write_top_lists(warehouse, ranking)
    for setting in [("All", 5), ("Zed", 50), ("zed", 10)]:
        stored_df = dashboard.read_top_list(warehouse, *setting)
        assert (
            stored_df.collect() == dashboard.get_top_movies(ranking, *setting).collect()
        )


def test_distinct_title_estimates_are_within_five_percent(spark, folder):
    groups = defaultdict(list)
    for year, distributor, title in fetch_clean_reports(
        folder, "year(revenue_date), distributor, title_jk"
    ):
        for group_key in [
            ("distributor", year, distributor),
            ("year", year, None),
            ("all", None, None),
        ]:
            groups[group_key].append(title)
    rows = queries.approx_distinct_titles(spark, folder).collect()
    assert Counter(row[:3] for row in rows) == Counter(groups.keys())
    for row in rows:
        titles = groups[row[:3]]
        assert row.reports == len(titles)
        assert (
            1 <= row.titles_estimate == pytest.approx(len(set(titles)), rel=0.05, abs=2)
        )


def assert_quantiles(row, values):
    values = sorted(values)
    assert row.reports == len(values)
    for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        lower_rank = bisect_left(values, estimate)
        upper_rank = bisect_right(values, estimate)
        assert lower_rank < upper_rank
        assert lower_rank <= (quantile + 0.002) * len(values) + 1
        assert upper_rank >= (quantile - 0.002) * len(values) - 1


def test_quantiles_are_observed_values_within_rank_error_bounds(spark, folder):
    groups = defaultdict(list)
    for year, theaters, revenue in fetch_clean_reports(
        folder, "year(revenue_date), theaters, revenue"
    ):
        release_size = (
            "unknown" if theaters is None else "wide" if theaters >= 600 else "limited"
        )
        groups[year, release_size].append(revenue)
    rows = queries.approx_revenue_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for row in rows:
        assert_quantiles(row, groups[row[:2]])


def assert_heavy_hitter_titles(rows, reports):
    title_counts = Counter(reports)
    year_counts = Counter(year for year, _ in reports)
    heavy_hitters = {
        (year, title)
        for (year, title), n in title_counts.items()
        if n >= year_counts[year] / 100
    }
    assert {row[:2] for row in rows} >= heavy_hitters
    for year, title, estimate, year_reports in rows:
        assert year_reports == year_counts[year]
        assert (
            abs(estimate - title_counts[year, title])
            <= year_reports / 200
            <= title_counts[year, title]
        )


def test_heavy_hitters_include_all_frequent_titles_and_exclude_rare_ones(spark, folder):
    rows = queries.approx_heavy_titles(spark, folder).collect()
    assert_heavy_hitter_titles(
        rows, fetch_clean_reports(folder, "year(revenue_date), title_jk")
    )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    revenue_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "DATE '2024-01-01' AS revenue_date",
        "string(CASE WHEN id % 100 = 0 THEN -1 WHEN id < 900 THEN -2 ELSE id END) AS title_jk",
        "CAST(id * id AS DECIMAL(18, 0)) AS revenue",
        "1 AS theaters",
        "'Zed' AS distributor",
    )
    titles = revenue_df.select("title_jk").toArrow().column(0).to_pylist()
    heavy_hitters = estimates.estimate_frequent_titles(revenue_df).collect()
    assert_heavy_hitter_titles(heavy_hitters, [(2024, title) for title in titles])
    quantiles = estimates.estimate_revenue_quantiles(revenue_df).first()
    assert_quantiles(quantiles, [n * n for n in range(len(titles))])
    cardinality = estimates.estimate_distinct_titles(
        estimates.build_title_sketches(revenue_df)
    ).first()
    assert cardinality.titles_estimate == pytest.approx(len(set(titles)), rel=0.05)


def test_suggested_titles_have_minimum_edit_distance(spark, folder):
    responses = (
        connect_duckdb(folder)
        .sql(load_definition("responses"))
        .filter("length(title_jk) >= 6")
    )
    imdb_ids_by_title = dict(responses.aggregate("title_jk, min(imdb_id)").fetchall())
    unmatched = {
        key for (key,) in fetch_clean_reports(folder, "title_jk") if len(key) >= 6
    } - set(imdb_ids_by_title)
    candidates = defaultdict(list)
    for key, match, distance in find_near_pairs(unmatched, imdb_ids_by_title, 2):
        candidates[key].append((distance, match))
    expected = []
    for key, matches in candidates.items():
        distance, match = min(matches)
        expected.append((key, match, imdb_ids_by_title[match], distance, len(matches)))
    assert collect_row_counts(audits.near_title_matches(spark, folder)) == Counter(
        expected
    )


def test_distributor_spellings_normalize_to_most_frequent_name(spark):
    spellings = [" Zed Films ", "Zed Films", "ZED FILMS", "Zéd Films, Inc."]
    companies = dict.fromkeys(spellings, "Zed Films")
    companies |= {"Zod Films": "Zod Films", "-": None, " ": None}
    reports = (
        report("r", "2024-01-01", "A", 1, distributor=name)
        for name in [*companies, None]
    )
    normalized_df = normalize_distributors(bronze_revenue(spark, *reports))
    assert collect_row_counts(normalized_df, "distributor", "company") == Counter(
        companies.items()
    )
