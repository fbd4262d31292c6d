"""Test every exact report and audit on seven synthetic revenue rows that can be checked by hand.

Old Mill earns 100 + 50 + 60. Ash has two rows of 20, and its two metadata responses fan each
one out to four fact rows.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltally.catalog import entry_points
from reeltally.models import curves
from reeltally.models.queries import run_shape_clusters
from reeltally.reports import dashboard, queries
from tests.support import (
    make_bronze_movie_row,
    make_found_response,
    report,
    run_and_open_warehouse,
    write_dataset,
)

MILL = "Old Mill|2023|ZED|Drama, War|Dee|7.0|210|70|100|2|6.667"
ASH_ROW = "Ash|1990|Yew|Drama|Dee||160|20|20|1|"
SEEN_TIMESTAMPS = "2021-06-01 00:00:00|2021-06-01 00:00:00"
TEXT_FIELDS = (
    "Actors",
    "Director",
    "Genre",
    "Response",
    "Title",
    "Year",
    "imdbID",
    "imdbRating",
)

QUERY_ARGUMENTS = {"distributor_top_movies": ["Yew"]}
EXPECTED_ROWS = {
    "ranking_dashboard": [f"1|1|{MILL}|2|370|7.00", f"2|2|{ASH_ROW}|2|370|7.00"],
    "open_dashboard_session": [
        "0|0|All|0|0||0",
        "1|0|All|0|0||0",
        "2|0|All|2|370|1|7",
    ],
    "distributor_choices": ["0|All", "1|Yew", "2|ZED"],
    "distributor_top_movies": [f"1|2|{ASH_ROW}"],
    "dashboard_kpis": ["All|2|370|$370|7.00", "Yew|1|160|$160|", "ZED|1|210|$210|7.00"],
    "dashboard_top_by_choice": [
        f"All|1|1|{MILL}",
        f"All|2|2|{ASH_ROW}",
        f"Yew|1|2|{ASH_ROW}",
        f"ZED|1|1|{MILL}",
    ],
    "yearly_ranking": [
        "2023|tt1|Old Mill|1|100|1|1",
        "2024|tt2|Ash|1|160|1|0.5926",
        "2024|tt1|Old Mill|2|110|1|0.4074",
    ],
    "revenue_calendar_rollup": [
        "month|2023|4|12|100|1|1|1|10",
        "month|2024|1|1|270|10|2|2|5",
        "quarter|2023|4||100|1|1|1|10",
        "quarter|2024|1||270|10|2|2|5",
        "year|2023|||100|1|1|1|10",
        "year|2024|||270|10|2|2|5",
        "all||||370|11|2|3|6.667",
    ],
    "weekday_revenue_profile": [
        "2023|5|Fri|100|1|100|1|10",
        "2024|1|Mon|110|1|110|0.4074|11",
        "2024|2|Tue|160|1|160|0.5926|",
    ],
    "distributor_market_share": [
        "2023|ZED|100|1|1|1|",
        "2024|Yew|160|1|0.5926|1|",
        "2024|ZED|110|1|0.4074|2|100",
    ],
    "genre_revenue_by_year": [
        "2023|Drama|100|50|1",
        "2023|War|100|50|1",
        "2024|Drama|270|215|2",
        "2024|War|110|55|1",
    ],
    "people_revenue_ranking": [
        "actor|Bo|370|2|tt1|1",
        "actor|Al|210|1|tt1|2",
        "actor|Cy|160|1|tt2|3",
        "director|Dee|370|2|tt1|1",
    ],
    "rating_revenue_correlation": ["Paper|2|45|185|", "Site|2|60|185|"],
    "rating_source_comparison": ["Paper|Site|2|45|60|25|1|1"],
    "cast_network_rank": ["Al|1|0.2597", "Bo|2|0.4806", "Cy|1|0.2597"],
    "weekly_chart": [
        "2023-12-25|OLD MILL|1|100|||1",
        "2024-01-01|OLD MILL|1|110|1|100|2",
        "2024-01-01|ASH|2|40|||1",
        "2024-01-01|OLD MIL|3|-4|||1",
    ],
    "opening_week_multiples": [
        "OLD MILL|2023-12-29|210|0|210|10|0|1|2024-01-01",
        "ASH|2024-01-02|40|0|40||0|1|2024-01-02",
        "OLD MIL|2024-01-02|-4|0|-4|1|||2024-01-02",
    ],
    "running_revenue": [
        "OLD MILL|2023-12-29|100|100|100|1|1",
        "OLD MILL|2024-01-01|110|210|210|4|1",
        "ASH|2024-01-02|40|40|40|1|1",
        "OLD MIL|2024-01-02|-4|-4|-4|1|2",
    ],
    "bronze_file_quality": [
        "takings_2024-01.csv|6|1|1|1|0|0|0|12|2023-12-29|2024-01-02",
        "takings_2024-03.csv|1|0|0|0|1|0|1|60|2024-01-01|2024-01-01",
    ],
    "ignored_corrections": ["r2|takings_2024-03.csv|60|50|10|51"],
    "duplicate_reports": ["ASH|2024-01-02|20||Yew|2|r3|20"],
    "reporting_gaps": ["OLD MILL|2023-12-30|2023-12-31|2"],
    "response_member_profile": [
        *(f"{field}|string|3|0|{SEEN_TIMESTAMPS}" for field in TEXT_FIELDS),
        f"BoxOffice|string|3|2|{SEEN_TIMESTAMPS}",
        f"Ratings|array|3|0|{SEEN_TIMESTAMPS}",
    ],
    "metadata_parse_failures": ["imdbRating|high|2|1|tt2"],
    "layer_reconciliation": [
        "2023|1|100|0|0|0|0|1|100|1|100",
        "2024|5|146|0|0|1|-4|4|150|10|270",
        "|1|7|1|7|0|0|0|0|0|0",
    ],
    "layer_key_check": [
        "silver_revenue|6|1|4|1|2|False",
        "silver_movies|3|0|2|1|2|False",
        "silver_ratings|6|0|4|2|2|False",
        "dim_movie|3|0|2|1|2|False",
        "dim_date|3|0|3|0|1|True",
        "fact_revenue|11|0|4|3|4|False",
    ],
    "fanout_titles": ["ASH|2|1|4|2|40|120"],
    "box_office_reconciliation": ["tt1|420|210|0.5|under", "tt2||40||unknown"],
    "unmatched_revenue": ["OLD MIL|not_stored|1|-4|1|2024-01-02|2024-01-02|1"],
    "wrong_match_suspects": ["ASH|tt2|2024-01-02|||False|True"],
    "near_title_matches": ["OLD MIL|OLD MILL|tt1|1|1"],
    "title_identity_groups": ["tt1|tt1|2|2", "tt2|tt1|2|2"],
    "distributor_lookup": ["OLD MILL|ZED|2|3|1", "ASH|Yew|1|2|2", "OLD MIL||0|1|0"],
}


def format_rows(df):
    """Return sorted, pipe-delimited rows with blank nulls and floats to four significant digits."""

    def format_value(value):
        return (
            ""
            if value is None
            else f"{value:.4g}" if isinstance(value, float) else str(value)
        )

    return sorted("|".join(map(format_value, row)) for row in df.collect())


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    def make_ratings(site_rating, paper_rating):
        return [
            {"Source": "Site", "Value": site_rating},
            {"Source": "Paper", "Value": paper_rating},
        ]

    reports = [
        report("r1", "2023-12-29", "Old Mill", 100, 10, "Zed", loaded="2024-01-10"),
        report("r2", "2024-01-01", "OLD MILL ", 50, 5, "ZED", loaded="2024-01-10"),
        report("r2", "2024-01-01", "Old Mill", 60, 5, "Zed", loaded="2024-03-01"),
        report("r3", "2024-01-02", "Ash", 20, None, "Yew", loaded="2024-01-10"),
        report("r4", "2024-01-02", "Ash", 20, None, "Yew", loaded="2024-01-10"),
        report(None, "2024-01-02", "Old Mil", -4, 1, None, loaded="2024-01-10"),
        report("r5", None, "Ash", 7, loaded="2024-01-10"),
    ]
    mill_response = make_found_response(
        "tt1",
        **dict(
            Title="Old Mill",
            Year="2023",
            Genre="Drama, War",
            Director="Dee",
            Actors="Al, Bo",
        ),
        **dict(imdbRating="7.0", BoxOffice="$420", Ratings=make_ratings("7/10", "30%")),
    )
    ash_response = make_found_response(
        "tt2",
        **dict(
            Title="Old Mill",
            Year="1990",
            Genre="Drama",
            Director="Dee",
            Actors="Bo, Cy",
        ),
        **dict(imdbRating="high", BoxOffice="N/A", Ratings=make_ratings("5/10", "60%")),
    )
    movie_rows = [
        make_bronze_movie_row("Old Mill", mill_response),
        make_bronze_movie_row("Ash", ash_response),
        make_bronze_movie_row("Ash", ash_response),
    ]
    folder = tmp_path_factory.mktemp("example")
    return write_dataset(folder, bronze_revenue=reports, bronze_movies=movie_rows)


@pytest.fixture(scope="module")
def results(spark, example):
    def run_query(name):
        return format_rows(
            entry_points()[name](spark, example, *QUERY_ARGUMENTS.get(name, []))
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in EXPECTED_ROWS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == sorted(EXPECTED_ROWS[name])


def test_100x_daily_revenue_spike_is_flagged_as_outlier(spark, tmp_path):
    reports = [
        report("r", f"2024-01-0{day}", "A", 1000 if day == 4 else 10)
        for day in range(1, 8)
    ]
    outliers_df = queries.daily_revenue_outliers(
        spark, write_dataset(tmp_path, bronze_revenue=reports)
    )
    assert format_rows(outliers_df) == ["A|2024-01-04|1000|10|6|high"]


def test_dashboard_persists_filter_choices(spark, example, tmp_path):
    warehouse = run_and_open_warehouse(
        queries.ranking_dashboard, spark, example, tmp_path
    )
    assert (
        format_rows(dashboard.filter_choices_table(warehouse).read())
        == EXPECTED_ROWS["distributor_choices"]
    )


def test_clustering_persists_mean_shapes(spark, tmp_path):
    daily_revenue = [
        ("A", 1, 3),
        ("A", 8, 1),
        ("B", 1, 30),
        ("B", 9, 10),
        ("C", 1, 1),
        ("C", 8, 3),
    ]
    reports = [
        report("r", f"2024-01-0{day}", title, revenue)
        for title, day, revenue in daily_revenue
    ]
    folder = write_dataset(tmp_path / "data", bronze_revenue=reports)
    warehouse = run_and_open_warehouse(run_shape_clusters, spark, folder, tmp_path)
    assert sorted(curves.mean_shapes(warehouse).read().collect()) == [
        (0, 2, [0.75, 0.25, 0, 0, 0, 0]),
        (1, 1, [0.25, 0.75, 0, 0, 0, 0]),
    ]
