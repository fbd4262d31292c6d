"""Helpers that avoid recomputing reused DataFrames and expressions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.session import run_concurrently
from reeltally.sources import files
from reeltally.sources.scratch import new_scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to shared scratch storage and return a DataFrame that reads them.

    This truncates the lineage, survives executor loss and gives the planner the actual size.
    Use it for DataFrames that are read more than once, and in loops.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    files.writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_documents(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but without shredding, for VARIANT values that are read whole.

    Spark would shred them into one column per field, which costs as much as parsing them again.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    files.writer(rows).option("spark.sql.variant.inferShreddingSchema", False).parquet(
        path
    )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def evaluate_once(column: Column | str) -> Column:
    """Wrap an expensive expression so that downstream filters don't re-evaluate it.

    Predicate pushdown inlines an expression once for every reference to it in a filter. Spark
    cannot inline the output of a generator.
    """
    return F.explode(F.array(column))
