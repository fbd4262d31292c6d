"""Classify metadata service responses and store the accepted ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.documents import (
    allow_duplicate_json_keys,
    parse_json_object,
    json_type,
    get_json_field,
)
from reeltally.operators.joins import lookup
from reeltally.operators.reuse import evaluate_once, materialize
from reeltally.sources.service import LIMIT_PHRASES, REFUSAL_STATUSES, UNANSWERED
from reeltally.sources.warehouse import Warehouse

IS_TERMINAL_VERDICT = "verdict IN ('stop', 'fail')"


def classify_replies(replies: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``response``, a ``verdict`` and the ``imdb_id`` to store.

    The verdict is one of:

    - ``stop``: the service refused the request or its request limit was reached.
    - ``fail``: the body is not a JSON object.
    - ``insert``: a movie was found, with any status other than a refusal.
    - ``unanswered``: no response was received.
    - ``skip``: anything else, including titles that the service could not find.
    """
    response = evaluate_once(parse_json_object("body"))
    parsed = (
        allow_duplicate_json_keys(replies).withColumn("response", response).drop("body")
    )
    error_is_string = (
        json_type(get_json_field("response", "Error", "variant")) == "string"
    )
    is_rate_limited = F.lower(get_json_field("response", "Error")).rlike(
        "|".join(LIMIT_PHRASES)
    )
    verdict = (
        F.when(F.isnull("status"), "skip")
        .when(F.col("status") == UNANSWERED, "unanswered")
        .when(F.col("status").isin(*REFUSAL_STATUSES), "stop")
        .when(F.isnull("response"), "fail")
        .when(get_json_field("response", "Response") == "True", "insert")
        .when(is_rate_limited & error_is_string, "stop")
        .otherwise("skip")
    )
    imdb_id = F.when(F.col("verdict") == "insert", get_json_field("response", "imdbID"))
    return parsed.withColumn("verdict", verdict).withColumn("imdb_id", imdb_id)


def store_accepted(
    warehouse: Warehouse, classified: DataFrame, label: str | None = None
) -> None:
    """Append the responses with the verdict ``insert`` to bronze movies."""
    accepted = classified.filter("verdict = 'insert'").withColumn(
        "loaded_at", F.localtimestamp()
    )
    warehouse.bronze_movies.append(accepted, label)


def find_terminal_calls(calls: DataFrame) -> DataFrame:
    """Return the first terminal call and its outcome for each logged run that ended early."""
    is_refused = F.col("status").isin(*REFUSAL_STATUSES)
    outcome = F.when(is_refused, "refused").when(F.col("verdict") == "fail", "failed")
    return (
        calls.filter(IS_TERMINAL_VERDICT)
        .groupBy("run_id")
        .agg(
            F.min("call_id").alias("end_call_id"),
            F.min_by("status", "call_id").alias("end_status"),
            F.min_by(outcome.otherwise("limit_reached"), "call_id").alias("outcome"),
        )
    )


def mark_unreached_calls(calls: DataFrame, terminal_calls: DataFrame) -> DataFrame:
    """Join each call to its run's terminal call and mark all later calls as ``unreached``."""
    return lookup(calls, materialize(terminal_calls), "run_id", "left").withColumns(
        {
            "verdict": F.expr("if(call_id > end_call_id, 'unreached', verdict)"),
            "imdb_id": F.expr("if(call_id > end_call_id, NULL, imdb_id)"),
        }
    )


def accept_reply_log(warehouse: Warehouse, reply_log: DataFrame) -> DataFrame:
    """Store the responses accepted before each run ended and return every call with its verdict."""
    calls = materialize(classify_replies(reply_log))
    verdicts = mark_unreached_calls(calls, find_terminal_calls(calls))
    store_accepted(warehouse, verdicts)
    return verdicts.select("call_id", "run_id", "title", "verdict", "imdb_id")


def summarize_runs(reply_log: DataFrame) -> DataFrame:
    """Return each logged run's outcome and its counts of inserted, skipped and unreached calls."""
    calls = materialize(
        classify_replies(reply_log).drop("response", "title", "called_at")
    )
    return (
        mark_unreached_calls(calls, find_terminal_calls(calls))
        .groupBy("run_id", "outcome", "end_call_id", "end_status")
        .agg(
            F.expr("count_if(verdict = 'insert') AS inserted"),
            F.expr("count_if(verdict = 'skip') AS skipped"),
            F.expr("count_if(verdict = 'unreached') AS unreached"),
        )
        .selectExpr(
            "run_id",
            "inserted",
            "skipped",
            "unreached",
            "coalesce(outcome, 'completed') AS outcome",
            "end_call_id",
            "end_status",
        )
    )
