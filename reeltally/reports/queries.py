"""Entry points that run the reports on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.joins import union_by_name
from reeltally.operators.reuse import materialize
from reeltally.plans.gold import GOLD_INPUTS, merge_gold
from reeltally.plans.queries import (
    DEFAULT_CUTOFF,
    movie_ranking,
    silver_movies_clean,
    silver_ratings_flatten,
    silver_revenue_clean,
)
from reeltally.plans.ranking import RANKING_GROUP_COLUMNS, compute_movie_metrics
from reeltally.plans.silver import merge_silver
from reeltally.plans.totals import YEARLY_REVENUE_GRAIN, DerivedFacts
from reeltally.reports import (
    dashboard,
    estimates,
    market,
    people,
    periods,
    ratings,
    titles,
)
from reeltally.sources.dataset import Dataset
from reeltally.sources.scratch import new_scratch_path
from reeltally.sources.warehouse import Warehouse


def _derive_facts(spark: SparkSession, folder: str) -> DerivedFacts:
    return DerivedFacts(
        silver_revenue_clean(spark, folder), silver_movies_clean(spark, folder)
    )


# Dashboard


def ranking_dashboard(
    spark: SparkSession,
    folder: str,
    choice: str = dashboard.ALL,
    rows: int = dashboard.DEFAULT_ROWS,
) -> DataFrame:
    """Build silver and gold, write the filter choices and return the page for ``choice``."""
    dashboard.validate_table_size(rows)
    warehouse = Dataset(spark, folder).warehouse()
    merge_silver(warehouse, names=GOLD_INPUTS)
    merge_gold(warehouse)
    page = dashboard.DashboardSession(warehouse).page(choice, rows)
    dashboard.filter_choices_table(warehouse).replace(page.choices())
    return page.table_with_figures()


def open_dashboard_session(
    spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one session's overview of all choices before any run and after each of two runs."""
    root = new_scratch_path(spark, "warehouse")
    session = dashboard.DashboardSession(Warehouse(spark, root))
    snapshots = [session.overview()]
    for warehouse, label in Dataset(spark, folder).two_runs(cutoff, root):
        merge_silver(warehouse, label, GOLD_INPUTS)
        merge_gold(warehouse, label)
        snapshots.append(session.overview())
    return union_by_name(
        df.selectExpr(f"{run_no} AS run_no", "*") for run_no, df in enumerate(snapshots)
    )


def distributor_choices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's distributor filter choices in display order."""
    totals_df = _derive_facts(spark, folder).totals(
        "distributor", grain=YEARLY_REVENUE_GRAIN
    )
    return dashboard.get_filter_choices(totals_df)


def distributor_top_movies(
    spark: SparkSession,
    folder: str,
    distributor: str = "Quillmere Films",
    rows: int = 25,
) -> DataFrame:
    """Return a distributor's top movies with their overall ranks."""
    return dashboard.get_top_movies(movie_ranking(spark, folder), distributor, rows)


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dashboard KPIs for every filter choice."""
    totals_df = _derive_facts(spark, folder).totals(*RANKING_GROUP_COLUMNS)
    return dashboard.compute_kpis_by_choice(compute_movie_metrics(totals_df))


def dashboard_top_by_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Write the top 50 movies for every filter choice and return the stored rows."""
    warehouse = Warehouse.in_scratch(spark)
    dashboard.write_top_lists(warehouse, materialize(movie_ranking(spark, folder)))
    return dashboard.top_lists_table(warehouse).read()


# Fact-based reports


def yearly_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten movies of each calendar year."""
    return periods.get_top_movies_by_year(_derive_facts(spark, folder))


def revenue_calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the revenue facts by month, quarter and year, with a grand total."""
    return periods.build_calendar_rollup(_derive_facts(spark, folder))


def weekday_revenue_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each year's revenue by day of the week."""
    return periods.build_weekday_profile(_derive_facts(spark, folder))


def distributor_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each year's distributors by revenue and compute their market share."""
    return market.compute_market_shares(_derive_facts(spark, folder))


def genre_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly revenue for each individual genre."""
    return market.compute_genre_revenue(_derive_facts(spark, folder))


def people_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank directors and actors by the revenue of their movies."""
    return people.rank_people(_derive_facts(spark, folder))


def rating_revenue_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each rating source's scores with log revenue."""
    return ratings.correlate_with_revenue(
        silver_ratings_flatten(spark, folder), _derive_facts(spark, folder)
    )


# Metadata-only reports


def rating_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the rating sources pairwise."""
    return ratings.compare_sources(silver_ratings_flatten(spark, folder))


def cast_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score actors by their centrality in the co-star network."""
    return people.rank_cast_network(silver_movies_clean(spark, folder))


# Revenue-only reports


def weekly_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weekly top ten with each title's rank in the previous week."""
    return titles.get_weekly_top_titles(silver_revenue_clean(spark, folder))


def opening_week_multiples(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each title's opening-week revenue with its second-week and total revenue."""
    return titles.summarize_opening_weeks(silver_revenue_clean(spark, folder))


def running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's daily revenue, running total, rolling 7-day total and daily rank."""
    return titles.compute_running_totals(silver_revenue_clean(spark, folder))


def daily_revenue_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find days when a title earned over ten times, or under a tenth of, its rolling median."""
    return titles.find_daily_outliers(silver_revenue_clean(spark, folder))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Write title sketches per year and distributor and return approximate distinct counts."""
    table = estimates.title_sketches_table(Warehouse.in_scratch(spark))
    table.append(estimates.build_title_sketches(silver_revenue_clean(spark, folder)))
    return estimates.estimate_distinct_titles(table.read())


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of reported revenue per year and release size."""
    return estimates.estimate_revenue_quantiles(silver_revenue_clean(spark, folder))


def approx_heavy_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find titles that account for about 1% or more of a year's reports."""
    return estimates.estimate_frequent_titles(silver_revenue_clean(spark, folder))
