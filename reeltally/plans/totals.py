"""Fact aggregates per movie and period, used by the ranking and most reports.

The aggregates are mergeable. Alongside sums they store the maximum single-row revenue and a bitmap
of the period's days that have a fact, so distinct days can be counted after any rollup without
rescanning the detail rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup
from reeltally.operators.reuse import materialize, materialize_all
from reeltally.plans.dimensions import build_title_links, with_distributor


@dataclass(frozen=True, eq=False)
class Grain:
    """An aggregation grain, defined in SQL over ``revenue_date``, ``revenue`` and ``theaters``.

    ``period`` is the date identifying a row's period, and ``sums`` maps column names to additive
    aggregates. If distinct day counts are needed, ``day_no`` is the zero-based index of a day
    among the period's ``day_count`` days.
    """

    period: str
    sums: dict[str, str]
    day_no: str = "0"
    day_count: int = 0

    @property
    def day_columns(self) -> list[str]:
        """The names of the day bitmap columns, each covering 64 days."""
        return [f"day_bits_{offset}" for offset in range(0, self.day_count, 64)]

    @property
    def days(self) -> Column:
        """The number of distinct days in an aggregated row."""
        return F.expr(
            " + ".join(f"bit_count({name})" for name in self.day_columns)
        ).cast("bigint")

    def total(self, df: DataFrame, *keys: str) -> DataFrame:
        """Aggregate detail rows by ``keys`` and period."""
        with_period = df.selectExpr(
            "*", f"{self.period} AS period", f"int({self.day_no}) AS day_no"
        )
        bitmaps = (
            f"bit_or(if(day_no >> 6 = {index}, 1L << (day_no & 63), 0)) AS {name}"
            for index, name in enumerate(self.day_columns)
        )
        sums = (f"{aggregate} AS {name}" for name, aggregate in self.sums.items())
        measures = ["max(revenue) AS best_revenue", *bitmaps, *sums]
        return with_period.groupBy(*keys, "period").agg(*map(F.expr, measures))

    def merge(
        self, totals: DataFrame, *keys: str, least: Sequence[str] = ()
    ) -> DataFrame:
        """Roll up totals by ``keys`` and period, taking the minimum of each ``least`` column."""
        cols_by_agg = {
            "max": ["best_revenue"],
            "bit_or": self.day_columns,
            "sum": self.sums,
        }
        measures = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for agg_func, names in {**cols_by_agg, "min": least}.items()
            for name in names
        )
        return totals.groupBy(*keys, "period").agg(*measures)

    def multiply(self, totals: DataFrame, weight_col: str) -> DataFrame:
        """Multiply the additive measures by ``weight_col``, then drop that column."""
        sums = {name: F.expr(f"{name} * {weight_col}") for name in self.sums}
        return totals.withColumns(sums).drop(weight_col)


# Minimal grain for yearly or all-time revenue totals.
YEARLY_REVENUE_GRAIN = Grain(
    period="trunc(revenue_date, 'year')", sums={"revenue": "sum(revenue)"}
)

# Yearly grain with every measure the ranking needs.
YEAR_GRAIN = Grain(
    period=YEARLY_REVENUE_GRAIN.period,
    sums={
        "row_count": "count(*)",
        "revenue": "sum(revenue)",
        "theaters": "sum(theaters)",
        "rows_with_theaters": "count(theaters)",
    },
    day_no="dayofyear(revenue_date) - 1",
    day_count=366,
)


class Facts(Protocol):
    """The interface that reports use to query the star schema."""

    def totals(self, *attributes: str, grain: Grain = YEAR_GRAIN) -> DataFrame:
        """Return fact totals with the given movie dimension attributes, for the caller to group."""


@dataclass(frozen=True, eq=False)
class StoredFacts:
    """Facts persisted in the gold layer by previous builds."""

    facts: DataFrame
    dim_movie: DataFrame

    def totals(self, *attributes: str, grain: Grain = YEAR_GRAIN) -> DataFrame:
        date_expr = "make_date(int(date_key DIV 10000), int(date_key DIV 100 % 100), date_key % 100)"
        per_movie = grain.total(
            self.facts.withColumn("revenue_date", F.expr(date_expr)), "movie_key"
        )
        movie_attributes = self.dim_movie.selectExpr("movie_key", *attributes)
        return per_movie.join(movie_attributes, "movie_key").drop("movie_key")


@dataclass(frozen=True, eq=False)
class DerivedFacts:
    """Facts that a single gold build would derive from cleaned revenue and movies, never stored."""

    revenue: DataFrame
    movies: DataFrame

    def totals(self, *attributes: str, grain: Grain = YEAR_GRAIN) -> DataFrame:
        keys = (
            ["title_jk", "distributor"] if "distributor" in attributes else ["title_jk"]
        )
        per_title, links = materialize_all(
            grain.total(self.revenue, *keys),
            build_title_links(self.movies, *attributes),
        )
        return compute_movie_totals(per_title, links, grain)


def compute_movie_totals(
    per_title: DataFrame, links: DataFrame, grain: Grain = YEAR_GRAIN
) -> DataFrame:
    """Convert revenue totals per title key to fact totals per movie, with the links' attributes.

    Duplicate metadata causes quadratic join fan-out in the facts. Instead of duplicating rows, sums
    are scaled by the number of responses linking a title to an id, then by the id's dimension row
    count. If the totals are also grouped by distributor, each movie gets its ``distributor`` too.
    """
    dimension = links
    if "distributor" in per_title.columns:
        dimension = with_distributor(links, per_title)
        per_title = grain.merge(per_title, "title_jk")
    joined = lookup(
        per_title, links.selectExpr("title_jk", "imdb_id", "responses"), "title_jk"
    )
    per_movie = grain.merge(grain.multiply(joined, "responses"), "imdb_id")
    # Pre-aggregate: duplicates compress too well for Spark to detect skew on ids with many titles.
    grouped = dimension.groupBy(dimension.drop("title_jk", "responses").columns)
    movie_attributes = grouped.agg(F.expr("sum(responses) AS responses"))
    return grain.multiply(lookup(per_movie, movie_attributes, "imdb_id"), "responses")


def count_facts_per_report(movies: DataFrame) -> DataFrame:
    """For each title key and id, count the ``responses`` and the ``facts`` per revenue row."""
    links = materialize(build_title_links(movies))
    dimension_counts = links.groupBy("imdb_id").agg(
        F.expr("sum(responses) AS dimension_rows")
    )
    return lookup(links, dimension_counts, "imdb_id").selectExpr(
        "title_jk", "imdb_id", "responses", "responses * dimension_rows AS facts"
    )
