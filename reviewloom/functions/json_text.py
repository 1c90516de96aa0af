"""Strict parsing of JSON strings. Malformed JSON yields null or false and never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
"""Reader options that disable Spark's non-standard JSON extensions."""

_STRING_ARRAY_PATTERN = r'\A\s*\[(?:"(?:[^"\\]++|\\.)*+"|null|[\s,])*+\]\s*\z'


def is_json_object(text: Column) -> Column:
    """Check whether the text is a single valid JSON object with no trailing content.

    Spark stops parsing after the first value. To detect trailing content, wrap the text in an
    array whose second element must be a sentinel containing the text's own hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed_sentinels = F.from_json(wrapped, "array<struct<seal:string>>", STRICT_JSON)[
        "seal"
    ]
    return F.coalesce(
        text.rlike(r"\A\s*\{") & (F.get(parsed_sentinels, 1) == sentinel), F.lit(False)
    )


def starts_with_complete_json(text: Column) -> Column:
    """Check for a complete leading JSON object or array of objects, ignoring trailing content."""
    return F.from_json(text, "array<struct<>>", STRICT_JSON).isNotNull()


def matches_schema(text: Column, schema: StructType) -> Column:
    """Check whether each schema field in a JSON object is absent, null or of the declared type."""
    parse_schema = StructType([*schema.fields, StructField("__misfit", StringType())])
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "__misfit"}
    return F.from_json(text, parse_schema, options)["__misfit"].isNull()


def string_array(text: Column) -> Column:
    """Return the non-empty strings in a JSON array; null unless it holds only strings and nulls."""
    values = F.from_json(text, "array<string>", STRICT_JSON)
    return F.when(
        text.rlike(_STRING_ARRAY_PATTERN), F.filter(values, lambda value: value != "")
    )


def get_string_field(text: Column, name: str) -> Column:
    """Extract a field from a JSON object; null if it is missing or not a string."""
    field = F.from_json(text, f"`{name}` variant", STRICT_JSON)[name]
    is_string = F.schema_of_variant(field) == "STRING"
    return F.when(is_string & is_json_object(text), field.cast("string"))
