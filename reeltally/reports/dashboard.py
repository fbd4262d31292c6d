"""Queries for the ranking dashboard: the distributor filter, top movies table and three KPIs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.measures import total_or_zero
from reeltally.functions.text import dollar_label
from reeltally.operators.numbering import with_row_number
from reeltally.operators.reuse import materialize
from reeltally.plans.gold import ranking_view
from reeltally.plans.ranking import RANKING_GROUP_COLUMNS
from reeltally.plans.silver import enriched_view
from reeltally.schemas import INT, LONG, TEXT, build_schema
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import Warehouse

# The choice that disables the distributor filter, and the minimum, default and maximum table sizes.
ALL = "All"
FEWEST_ROWS, DEFAULT_ROWS, MOST_ROWS = 5, 10, 50

CHOICES = build_schema(position=LONG, choice=TEXT)
TOP_LISTS = build_schema(build_schema(choice=TEXT, position=INT), schemas.RANKING)


def _display_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in ("revenue_rank", *RANKING_GROUP_COLUMNS)]


def _kpi_columns() -> list[Column]:
    # Use decimal arithmetic so half-even rounding treats a mean of exactly 6.125 as a tie.
    mean_rating = (
        "sum(CAST(imdb_rating AS DECIMAL(10, 1))) / nullif(count(imdb_rating), 0)"
    )
    return [
        F.expr("count(*) AS movies"),
        total_or_zero("total_revenue").alias("total_revenue"),
        dollar_label(total_or_zero("total_revenue")).alias("total_revenue_label"),
        F.expr(f"CAST(bround({mean_rating}, 2) AS DECIMAL(4, 2)) AS avg_imdb_rating"),
    ]


def validate_table_size(rows: int) -> None:
    """Raise ``ValueError`` if ``rows`` is not a supported table size."""
    if rows not in range(FEWEST_ROWS, MOST_ROWS + 1):
        raise ValueError(
            f"the table shows {FEWEST_ROWS} to {MOST_ROWS} movies, not {rows}"
        )


def filter_ranking(ranking: DataFrame, choice: str = ALL) -> DataFrame:
    """Filter the ranking by the selected distributor, preserving each movie's overall rank."""
    return ranking if choice == ALL else ranking.filter(F.col("distributor") == choice)


def get_filter_choices(ranking: DataFrame) -> DataFrame:
    """Return ``position`` and ``choice``: "All" at 0, then the ranking's distributors, sorted."""
    distributors = ranking.selectExpr("distributor AS choice").dropna().distinct()
    all_choice = ranking.sparkSession.range(1).select(
        F.col("id").alias("position"), F.lit(ALL)
    )
    distributor_choices = with_row_number(distributors, ["choice"], "position")
    return (
        all_choice.toDF("position", "choice")
        .unionByName(distributor_choices)
        .orderBy("position")
    )


def get_top_movies(
    ranking: DataFrame, choice: str = ALL, rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Return the top movies for a filter choice, with their ``position`` in the dashboard table."""
    validate_table_size(rows)
    top_movies = filter_ranking(ranking, choice).orderBy(*_display_order()).limit(rows)
    position = F.row_number().over(Window.orderBy(*_display_order()))
    return top_movies.select(position.alias("position"), "*")


def compute_kpis(ranking: DataFrame, choice: str = ALL) -> DataFrame:
    """Return one row with a filter choice's movie count, revenue and unweighted mean rating."""
    return filter_ranking(ranking, choice).agg(*_kpi_columns())


def compute_kpis_by_choice(ranking: DataFrame) -> DataFrame:
    """Compute the KPIs for every filter choice."""
    movies = materialize(ranking)
    overall_kpis = compute_kpis(movies).select(F.lit(ALL).alias("choice"), "*")
    distributor_movies = movies.filter(F.col("distributor") != ALL).withColumnRenamed(
        "distributor", "choice"
    )
    return overall_kpis.unionByName(
        distributor_movies.groupBy("choice").agg(*_kpi_columns())
    )


@dataclass(frozen=True, eq=False)
class DashboardPage:
    """Dashboard data for one filter choice and table size."""

    ranking: DataFrame
    table: DataFrame
    figures: DataFrame

    def choices(self) -> DataFrame:
        """Return the distributor filter choices."""
        return get_filter_choices(self.ranking)

    def table_with_figures(self) -> DataFrame:
        """Return the table with KPI columns computed over all movies matching the filter."""
        kpis = self.figures.selectExpr(
            "struct(movies AS kpi_movies, total_revenue AS kpi_total_revenue,"
            " avg_imdb_rating AS kpi_avg_rating)"
        )
        with_kpis = self.table.withColumn("figures", kpis.scalar())
        return with_kpis.selectExpr(*self.table.columns, "figures.*")


def build_page(
    ranking: DataFrame, choice: str = ALL, rows: int = DEFAULT_ROWS
) -> DashboardPage:
    """Materialize the ranking once and build the page for a filter choice and table size."""
    validate_table_size(rows)
    ranking = materialize(ranking)
    return DashboardPage(
        ranking, get_top_movies(ranking, choice, rows), compute_kpis(ranking, choice)
    )


class DashboardSession:
    """A session that opens the enriched and ranking views once; each read sees the latest build."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._enriched = enriched_view(warehouse)
        self._ranking = ranking_view(warehouse)

    def page(self, choice: str = ALL, rows: int = DEFAULT_ROWS) -> DashboardPage:
        """Build the page for a filter choice and table size."""
        return build_page(self._ranking.read(), choice, rows)

    def overview(self) -> DataFrame:
        """Summarize the ranking and enriched views for every filter choice."""
        ranked = self._ranking.read().selectExpr(
            "distributor", "total_revenue", "revenue_rank"
        )
        enriched = self._enriched.read().select("distributor")
        per_distributor = materialize(
            ranked.unionByName(enriched, allowMissingColumns=True)
            .groupBy("distributor")
            .agg(
                F.expr("count(revenue_rank) AS movies"),
                F.expr("sum(total_revenue) AS total_revenue"),
                F.expr("min(revenue_rank) AS best_rank"),
                F.expr("count_if(revenue_rank IS NULL) AS enriched_rows"),
            )
        )
        matching_choices = F.explode(
            F.array_distinct(F.array(F.lit(ALL), "distributor"))
        )
        return (
            get_filter_choices(per_distributor.filter("movies > 0"))
            .join(
                per_distributor.withColumn("choice", matching_choices), "choice", "left"
            )
            .fillna(0, ["movies", "enriched_rows"])
            .groupBy("position", "choice")
            .agg(
                F.expr("sum(movies) AS movies"),
                total_or_zero("total_revenue").alias("total_revenue"),
                F.expr("min(best_rank) AS best_rank"),
                F.expr("sum(enriched_rows) AS enriched_rows"),
            )
        )


def filter_choices_table(warehouse: Warehouse) -> Table:
    """Return the table of distributor filter choices last served with a page."""
    return warehouse.table("gold/offered_choices", CHOICES)


def top_lists_table(warehouse: Warehouse) -> Table:
    """Return the table of precomputed top lists, which can serve any filter choice and size."""
    return warehouse.table("gold/top_lists", TOP_LISTS)


def write_top_lists(warehouse: Warehouse, ranking: DataFrame) -> None:
    """Overwrite the stored top lists, sorted by filter choice to enable data skipping on read."""
    # Spark applies the per-distributor row limit within each task before shuffling for this window.
    position = F.row_number().over(
        Window.partitionBy("distributor").orderBy(*_display_order())
    )
    per_distributor = (
        ranking.filter(F.col("distributor") != ALL)
        .withColumns({"choice": F.col("distributor"), "position": position})
        .filter(F.col("position") <= MOST_ROWS)
    )
    top_lists = (
        get_top_movies(ranking, ALL, MOST_ROWS)
        .withColumn("choice", F.lit(ALL))
        .unionByName(per_distributor)
    )
    top_lists_table(warehouse).replace(
        top_lists.sortWithinPartitions("choice", "position")
    )


def read_top_list(
    warehouse: Warehouse, choice: str = ALL, rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Return the same rows as :func:`get_top_movies`, from the stored lists instead of the facts."""
    validate_table_size(rows)
    predicate = (F.col("choice") == choice) & (F.col("position") <= rows)
    return (
        top_lists_table(warehouse)
        .read()
        .filter(predicate)
        .drop("choice")
        .orderBy("position")
    )
