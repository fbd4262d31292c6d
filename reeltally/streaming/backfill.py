"""Backfill a streaming job by replaying historical data in chunks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.session import run_concurrently
from reeltally.sources.tables import Table, new_label
from reeltally.streaming.job import StreamJob


def split_into_chunks(df: DataFrame, order: str, count: int) -> list[DataFrame]:
    """Split a DataFrame into ``count`` similarly sized chunks by ranges of the ``order`` column.

    The column must not contain nulls. Rows with the same value go into the same chunk.
    """
    percentiles = ", ".join(f"{i / count}D" for i in range(count))
    (boundaries,) = df.selectExpr(
        f"CAST(percentile_approx({order}, array({percentiles}), 100) AS ARRAY<STRING>)"
    ).first()
    chunks = []
    for upper_bound in (boundaries or [None] * count)[1:]:
        in_chunk = F.col(order) <= F.lit(upper_bound).cast(df.schema[order].dataType)
        chunks.append(df.filter(in_chunk))
        df = df.filter(~in_chunk)
    return [*chunks, df]


def backfill(
    job: StreamJob,
    history: dict[Table, DataFrame],
    order: str = "loaded_at",
    count: int = 2,
) -> None:
    """Append history to a job's source tables in chunks, running the job after each chunk."""

    def stage_chunks(table: Table, df: DataFrame) -> list[str]:
        write_tasks = (
            partial(table.write_draft, chunk)
            for chunk in split_into_chunks(df, order, count)
        )
        return run_concurrently(table.spark, *write_tasks)

    for staged_chunks in zip(
        *(stage_chunks(table, df) for table, df in history.items())
    ):
        for table, staged_chunk in zip(history, staged_chunks):
            table.append_draft(staged_chunk, new_label())
        job.catch_up()
