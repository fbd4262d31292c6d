"""Recover quarantined records whose errors can be corrected unambiguously."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.operators.joins import lookup
from reeltally.plans.ingest import cast_records
from reeltally.plans.restatement import filter_restatement_labels
from reeltally.sources.warehouse import Warehouse

DOTTED_DATE_FORMATS = ("d.M.yyyy",)

# Placeholders used in source files for an unknown theater count.
UNKNOWN_COUNT_MARKERS = ("-", "N/A", "n/a")

_FORMATTED_NUMBER_PATTERN = r"^\$?([0-9]+|[1-9][0-9]{0,2}(,[0-9]{3})+)(\.[0-9]+)?\z"

# An unquoted comma, as in $1,234, shifts all later fields one column to the right. Detect this by
# a seventh field, or by numeric fields that form one number with no distributor name after them.
_MAY_HAVE_SHIFTED_COLUMNS = r"""
    surplus IS NOT NULL
    OR concat_ws(',', revenue, theaters, distributor) RLIKE r'^\$?\d{1,3},\d{3}(\.\d+)?(,[\d.]+)?$'
        AND NOT contains(revenue, ',')"""


def _strip_number_formatting(column_name: str) -> Column:
    text = F.col(column_name)
    return F.when(
        text.rlike(_FORMATTED_NUMBER_PATTERN), F.translate(text, "$,", "")
    ).otherwise(text)


def repair_rejects(rejects: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    """Reparse rejects with more lenient rules and return the valid ones as bronze revenue rows.

    Numbers may have a dollar sign and thousands separators, dates may be in ``date_formats``,
    and an unknown theater count becomes null. Unknown revenue is never imputed or set to null,
    and records whose columns may have shifted are skipped.
    """
    is_unknown_count = F.col("theaters").isin(*UNKNOWN_COUNT_MARKERS)
    raw_records = rejects.select("record.*", "source_file", "surplus")
    aligned = raw_records.filter(f"({_MAY_HAVE_SHIFTED_COLUMNS}) IS NOT TRUE").drop(
        "surplus"
    )
    records = aligned.withColumns(
        {
            "revenue": _strip_number_formatting("revenue"),
            "theaters": F.when(~is_unknown_count, _strip_number_formatting("theaters")),
        }
    )
    typed = cast_records(records, date_formats)
    return typed.filter("bad_column IS NULL").select(records.columns)


def repair_quarantine(
    warehouse: Warehouse, date_formats: Sequence[str] = DOTTED_DATE_FORMATS
) -> DataFrame:
    """Append the repaired rejects to bronze revenue, once per load, and return the added rows.

    Rejects from file versions superseded by a later restatement are skipped.
    """
    load_labels = warehouse.quarantine.labels()
    repair_labels = {load_label: f"repair-{load_label}" for load_label in load_labels}
    committed = set(warehouse.bronze_revenue.labels())
    pending = {
        load: repair
        for load, repair in repair_labels.items()
        if repair not in committed
    }
    for load_label, repair_label in pending.items():
        superseded = warehouse.load_history.added(
            *filter_restatement_labels(load_labels[load_labels.index(load_label) + 1 :])
        )
        superseded = superseded.selectExpr("file_name AS source_file")
        rejects = lookup(
            warehouse.quarantine.added(load_label),
            superseded,
            "source_file",
            "left_anti",
        )
        repaired = repair_rejects(rejects, date_formats)
        warehouse.bronze_revenue.append(
            repaired.withColumn("loaded_at", F.localtimestamp()), repair_label
        )
    return warehouse.bronze_revenue.added(*pending.values())
