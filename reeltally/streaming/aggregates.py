"""Streaming aggregations. None uses a watermark, so late reports are never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reeltally import schemas
from reeltally.functions.calendar import (
    LATE_AFTER_DAYS,
    RUN_GAP_DAYS,
    days_until,
    week_start,
)
from reeltally.operators.reuse import materialize
from reeltally.plans.dimensions import build_title_links
from reeltally.plans.ranking import RANKING_GROUP_COLUMNS, rank_totals
from reeltally.plans.silver import clean_movies, clean_revenue
from reeltally.plans.totals import YEAR_GRAIN, compute_movie_totals
from reeltally.schemas import (
    DATE,
    DOLLARS,
    LONG,
    TEXT,
    THEATERS,
    WHOLE_DECIMAL,
    build_schema,
)
from reeltally.sources.tables import COMPACTION_THRESHOLD, KeyedTable, Table
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.job import StreamJob

TITLE_YEARS = build_schema(
    title_jk=TEXT,
    distributor=TEXT,
    period=DATE,
    best_revenue=DOLLARS,
    row_count=LONG,
    revenue=WHOLE_DECIMAL,
    theaters=WHOLE_DECIMAL,
    rows_with_theaters=LONG,
    **dict.fromkeys(YEAR_GRAIN.day_columns, LONG),
)
WEEKLY_REVENUE = build_schema(
    week_start=DATE,
    distributor=TEXT,
    total_revenue=WHOLE_DECIMAL,
    reports=LONG,
    best_report=DOLLARS,
    late_reports=LONG,
    late_revenue=WHOLE_DECIMAL,
)
THEATRICAL_RUNS = build_schema(
    title_jk=TEXT,
    first_date=DATE,
    last_date=DATE,
    total_revenue=WHOLE_DECIMAL,
    reports=LONG,
    max_theaters=THEATERS,
)


def _read_report_stream(warehouse: Warehouse) -> DataFrame:
    return clean_revenue(warehouse.bronze_revenue.read_stream(), "loaded_at")


def live_ranking(warehouse: Warehouse) -> Table:
    """Return the table holding the movie ranking as of the latest micro-batch."""
    return warehouse.table("gold/live_ranking", schemas.RANKING, tidy=True)


def ranking_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that publishes the ranking after each micro-batch.

    The ranking is computed from yearly totals per title to avoid rescanning old rows. Movie
    metadata is a snapshot taken when the job is built.
    """
    title_links = materialize(
        build_title_links(
            clean_movies(warehouse.bronze_movies.read()), *RANKING_GROUP_COLUMNS
        )
    )
    totals_table = warehouse.table("gold/title_years", TITLE_YEARS, tidy=True)
    ranking_table = live_ranking(warehouse)
    keys = ("title_jk", "distributor")

    def write_batch(reports: DataFrame, label: str) -> None:
        new_totals = YEAR_GRAIN.total(reports, *keys)
        if len(totals_table.labels()) < COMPACTION_THRESHOLD:
            totals_table.append(new_totals, label)
        else:
            totals_table.replace(
                YEAR_GRAIN.merge(totals_table.read().unionByName(new_totals), *keys),
                label,
            )
        ranking_table.replace(
            rank_totals(compute_movie_totals(totals_table.read(), title_links)), label
        )

    stream = _read_report_stream(warehouse).select(
        *keys, "revenue_date", "revenue", "theaters"
    )
    return StreamJob(
        warehouse,
        "ranking",
        stream,
        write_batch,
        [warehouse.bronze_revenue],
        [totals_table, ranking_table],
    )


def weekly_revenue(warehouse: Warehouse) -> KeyedTable:
    """Return the table of total and late-reported revenue per week and distributor."""
    storage = warehouse.table("gold/weekly_revenue", WEEKLY_REVENUE, tidy=True)
    return KeyedTable(storage, ("week_start", "distributor"))


def weekly_revenue_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that aggregates in Spark's state store and upserts each batch's changed weeks."""
    table = weekly_revenue(warehouse)

    def write_batch(changed_weeks: DataFrame, label: str) -> None:
        if table.storage.has(label):
            # A replayed batch must still be evaluated, or the state store will not advance.
            changed_weeks.write.format("noop").mode("append").save()
        else:
            table.upsert(changed_weeks, label)

    weekly_totals = (
        _read_report_stream(warehouse)
        .withColumn("late", days_until("revenue_date", "loaded_at") > LATE_AFTER_DAYS)
        .groupBy(week_start("revenue_date").alias("week_start"), "distributor")
        .agg(
            F.expr("sum(revenue) AS total_revenue"),
            F.expr("count(*) AS reports"),
            F.expr("max(revenue) AS best_report"),
            F.expr("count_if(late) AS late_reports"),
            F.expr("sum(if(late, revenue, 0)) AS late_revenue"),
        )
    )
    sources = [warehouse.bronze_revenue]
    return StreamJob(
        warehouse,
        "weekly-revenue",
        weekly_totals,
        write_batch,
        sources,
        [table.storage],
        "update",
    )


def theatrical_runs(warehouse: Warehouse) -> KeyedTable:
    """Return the table of runs per title, separating re-releases and remakes from the first run."""
    storage = warehouse.table("gold/theatrical_runs", THEATRICAL_RUNS, tidy=True)
    return KeyedTable(storage, ("title_jk",))


def _merge_intervals(intervals: DataFrame, group_expr: str) -> DataFrame:
    merged = intervals.groupBy("title_jk", F.expr(f"{group_expr} AS stretch")).agg(
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("sum(total_revenue) AS total_revenue"),
        F.expr("sum(reports) AS reports"),
        F.expr("max(max_theaters) AS max_theaters"),
    )
    return merged.drop("stretch")


def theatrical_runs_job(warehouse: Warehouse) -> StreamJob:
    """Build a job that recomputes runs for each batch's titles. Late reports can merge runs."""
    table = theatrical_runs(warehouse)
    title_window = Window.partitionBy("title_jk").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def write_batch(daily_intervals: DataFrame, label: str) -> None:
        # Pre-aggregate to cut a skewed title to 13 rows a year. This is safe because a bucket is
        # too short to contain a gap between runs.
        buckets = _merge_intervals(
            daily_intervals, f"floor(unix_date(first_date) / {RUN_GAP_DAYS})"
        )
        existing_runs = table.read().join(
            buckets.select("title_jk").distinct(), "title_jk", "left_semi"
        )
        numbered_intervals = (
            buckets.unionByName(existing_runs)
            .withColumn(
                "after_gap", F.datediff("first_date", max_previous_end) > RUN_GAP_DAYS
            )
            .withColumn("run_no", F.count_if("after_gap").over(title_window))
        )
        table.upsert(_merge_intervals(numbered_intervals, "run_no"), label)

    stream = _read_report_stream(warehouse).selectExpr(
        "title_jk",
        "revenue_date AS first_date",
        "revenue_date AS last_date",
        "revenue AS total_revenue",
        "1L AS reports",
        "theaters AS max_theaters",
    )
    sources = [warehouse.bronze_revenue]
    return StreamJob(
        warehouse, "theatrical-runs", stream, write_batch, sources, [table.storage]
    )
