"""Bronze, silver and gold tables stored under a single root folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reeltally import schemas
from reeltally.operators.joins import union_by_name
from reeltally.sources.bucketed import BucketedTable
from reeltally.sources.scratch import new_scratch_path
from reeltally.sources.tables import Bookmarks, Table

BRONZE_TABLES = ("bronze_revenue", "bronze_movies")
SILVER_TABLES = ("silver_revenue", "silver_movies", "silver_ratings")
GOLD_TABLES = ("dim_movie", "dim_date", "fact_revenue")
LAYERS = {"bronze": BRONZE_TABLES, "silver": SILVER_TABLES, "gold": GOLD_TABLES}
LAYER_TABLES = BRONZE_TABLES + SILVER_TABLES + GOLD_TABLES

# Join keys for each insert-only merge. The tables themselves don't enforce uniqueness.
MERGE_KEYS = {
    "silver_revenue": ("id",),
    "silver_movies": ("imdb_id",),
    "silver_ratings": ("imdb_id", "rating_source"),
    "dim_movie": ("imdb_id",),
    "dim_date": ("date_key",),
    "fact_revenue": ("revenue_id",),
}


class Warehouse:
    """Catalog of the tables under ``root``. All state lives in storage, not in this object.

    ``revenue``, ``movies`` and ``history`` are existing, externally stored bronze batches. They
    are read in place, and new rows are appended under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        revenue: Sequence[DataFrame] = (),
        movies: Sequence[DataFrame] = (),
        history: Sequence[DataFrame] = (),
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        bronze_revenue = self.table(
            "bronze/revenue", schemas.BRONZE_REVENUE, inherited=revenue
        )
        self.bronze_revenue = bronze_revenue
        self.bronze_movies = self.table(
            "bronze/movies", schemas.BRONZE_MOVIES, inherited=movies
        )
        self.quarantine = self.table(
            "bronze/quarantine", schemas.QUARANTINE, follows=bronze_revenue
        )
        self.load_history = self.table(
            "bronze/load_history",
            schemas.LOAD_HISTORY,
            inherited=history,
            follows=bronze_revenue,
        )
        self.silver_revenue = self.table("silver/revenue", schemas.SILVER_REVENUE)
        self.silver_movies = self.table("silver/movies", schemas.SILVER_MOVIES)
        self.silver_ratings = self.table("silver/ratings", schemas.SILVER_RATINGS)
        self.dim_movie = self.table("gold/dim_movie", schemas.DIM_MOVIE)
        self.dim_date = self.table("gold/dim_date", schemas.DIM_DATE)
        self.fact_revenue = self.table("gold/fact_revenue", schemas.FACT_REVENUE)

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, **existing: Sequence[DataFrame]
    ) -> Warehouse:
        """Create a warehouse in the shared scratch folder for one-off builds."""
        return cls(spark, new_scratch_path(spark, "warehouse"), **existing)

    def table(self, folder: str, schema: StructType, **options) -> Table:
        """Return the table at ``folder`` under the root. Jobs use this to declare their tables."""
        return Table(self.spark, f"{self.root}/{folder}", schema, **options)

    def bucketed_table(
        self, folder: str, schema: StructType, key: str
    ) -> BucketedTable:
        """Return a :meth:`table` bucketed by ``key``, for looking up the keys of each new batch."""
        return BucketedTable(self.spark, f"{self.root}/{folder}", schema, key=key)

    def tables(self, names: Iterable[str]) -> dict[str, Table]:
        """Return the requested layer tables, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def row_counts(
        self,
        names: Iterable[str],
        count_col: str = "row_count",
        since: Bookmarks | None = None,
    ) -> DataFrame:
        """Return ``table_name`` and the current row count for each table.

        For tables with a bookmark in ``since``, only rows after the bookmark are read and counted.
        """
        tables = self.tables(names)
        bookmarks = since or {}
        rows = union_by_name(
            table.since(bookmarks.get(name)).new.selectExpr(f"{i} AS table_no")
            for i, (name, table) in enumerate(tables.items())
        )
        count_exprs = (
            f"count_if(table_no = {i}) AS {name}" for i, name in enumerate(tables)
        )
        return rows.selectExpr(*count_exprs).unpivot(
            [], list(tables), "table_name", count_col
        )

    def reset(self, layer: str = "silver") -> None:
        """Clear the tables in ``layer`` and all downstream layers. No job does this automatically.

        Tables are cleared in reverse order, so an interruption leaves none derived from deleted
        rows. Resetting bronze also clears the load history, so files are ingested again, and
        prevents streaming jobs from running until they are restarted from scratch.
        """
        start_index = LAYER_TABLES.index(LAYERS[layer][0])
        for table in self.tables(reversed(LAYER_TABLES[start_index:])).values():
            table.clear()
        if layer == "bronze":
            self.load_history.clear()
            self.quarantine.clear()
