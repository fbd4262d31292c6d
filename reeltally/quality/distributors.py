"""Distributor audits: per-title distributor resolution and company name normalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.measures import total_or_zero
from reeltally.functions.text import company_key
from reeltally.operators.joins import lookup
from reeltally.operators.reuse import materialize


def resolve_title_distributors(revenue: DataFrame) -> DataFrame:
    """Return the movie dimension's distributor for each title and how many reports match it."""
    report_counts = revenue.groupBy("title_jk", "distributor").agg(
        F.expr("count(*) AS reports")
    )
    return report_counts.groupBy("title_jk").agg(
        F.expr("min(distributor) AS distributor"),
        F.expr("count(distributor) AS distributor_count"),
        F.expr("sum(reports) AS revenue_rows"),
        F.expr("coalesce(min_by(reports, distributor), 0) AS agreeing_rows"),
    )


def normalize_distributors(reports: DataFrame) -> DataFrame:
    """Map each distinct raw distributor name to its canonical ``company``.

    Spellings are grouped if they differ only in case, accents, spacing, punctuation or legal form.
    Names that differ by a letter stay separate, as they are often distinct companies. The most
    reported spelling is the canonical name. Placeholders such as ``-`` have a null company.
    """
    spellings = materialize(
        reports.filter("distributor IS NOT NULL")
        .groupBy("distributor")
        .agg(F.expr("count(*) AS reports"), total_or_zero("revenue").alias("revenue"))
        .withColumn("company_key", company_key("distributor"))
    )
    companies = (
        spellings.groupBy("company_key", F.expr("trim(distributor) AS name"))
        .agg(F.expr("count(*) AS spellings"), F.expr("sum(reports) AS reports"))
        .groupBy("company_key")
        .agg(
            F.expr("min(struct(-reports, name)).name AS company"),
            F.expr("sum(spellings) AS company_spellings"),
            F.expr("sum(reports) AS company_reports"),
        )
    )
    return lookup(spellings, companies, "company_key", "left").selectExpr(
        "distributor",
        "company",
        "reports",
        "revenue",
        "company_spellings",
        "company_reports",
    )
