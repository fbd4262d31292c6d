"""Data quality audits of stored API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.functions.documents import elements, json_type, get_json_field
from reeltally.functions.parsing import score_out_of_100
from reeltally.functions.text import NOT_AVAILABLE
from reeltally.plans.silver import TYPED_FIELDS, get_valid_responses


def profile_response_fields(bronze_movies: DataFrame) -> DataFrame:
    """Profile JSON fields and types, with first and last seen times, to reveal API schema drift."""
    fields = bronze_movies.selectExpr(
        "loaded_at",
        "explode(try_cast(response AS map<string, variant>)) AS (member, value)",
    )
    return fields.groupBy("member", json_type("value").alias("json_type")).agg(
        F.expr("count(*) AS responses"),
        F.count_if(F.col("value").try_cast("string") == NOT_AVAILABLE).alias(
            "na_responses"
        ),
        F.expr("min(loaded_at) AS first_seen_at"),
        F.expr("max(loaded_at) AS last_seen_at"),
    )


def find_parse_failures(bronze_movies: DataFrame) -> DataFrame:
    """Find raw values, other than "N/A", that fail to parse and become null in silver."""

    def check_parse(field, raw_value, parser):
        failed = (raw_value != NOT_AVAILABLE) & parser(raw_value).isNull()
        return F.struct(
            F.lit(field).alias("member"), F.when(failed, raw_value).alias("raw_value")
        )

    field_checks = [
        check_parse(field, get_json_field("response", field), parser)
        for field, parser in TYPED_FIELDS.values()
    ]
    rating_checks = F.transform(
        F.coalesce(elements("response", "Ratings"), F.array()),
        lambda rating: check_parse(
            "Ratings", get_json_field(rating, "Value"), score_out_of_100
        ),
    )
    return (
        get_valid_responses(bronze_movies)
        .select("imdb_id", F.inline(F.concat(F.array(*field_checks), rating_checks)))
        .filter("raw_value IS NOT NULL")
        .groupBy("member", "raw_value")
        .agg(
            F.expr("count(*) AS failures"),
            F.expr("count(DISTINCT imdb_id) AS movies"),
            F.expr("min(imdb_id) AS example_imdb_id"),
        )
    )
