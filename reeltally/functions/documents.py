"""Parse JSON documents into VARIANT values once, then extract fields by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_json_object(text: Column | str) -> Column:
    """Parse the text as a VARIANT, returning null unless it is exactly one JSON object.

    Spark's parser stops after the first value, so it would accept ``{}<html>``. To detect trailing
    content, the text is wrapped in an array with its own digest as a sentinel, since a text cannot
    contain its own digest. If the second element is the sentinel, the first consumed all the text.
    """
    digest = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    )

    def unwrap_if_fully_parsed(parsed: Column) -> Column:
        is_fully_parsed = F.try_variant_get(parsed, "$[1]", "string") == digest
        return F.when(is_fully_parsed, F.try_variant_get(parsed, "$[0]", "variant"))

    is_object = F.rlike(text, F.lit(r"^[ \t\r\n]*\{"))
    return F.when(is_object, F.transform(F.array(wrapped), unwrap_if_fully_parsed)[0])


def allow_duplicate_json_keys(df: DataFrame) -> DataFrame:
    """Configure the session to keep the last value of a duplicate JSON key, and return ``df``.

    Spark only exposes this as a session setting, and by default treats such documents as malformed.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df


def get_json_field(
    document: Column | str, field_name: str, kind: str = "string"
) -> Column:
    """Extract a top-level field as type ``kind``, or null if missing. Names are case-sensitive."""
    return F.try_variant_get(document, f"$.{field_name}", kind)


def elements(document: Column | str, field_name: str) -> Column:
    """Return an array field's elements or an object field's values, or null for a scalar."""
    values = F.map_values(get_json_field(document, field_name, "map<string,variant>"))
    return F.coalesce(get_json_field(document, field_name, "array<variant>"), values)


def json_type(value: Column | str) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .when(type_name != "void", "number")
        .otherwise("null")
    )
