"""Strict parsers for external text. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"
_WHITE_SPACE = " \t\n\r\f\v"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only whitespace."""
    return strip(text) == ""


def _parse_zoned_timestamp(text: Column) -> Column:
    """Parse a zoned timestamp, retrying with zero seconds because Spark accepts a zone only after seconds."""
    with_seconds = F.concat(
        F.substring(text, 1, 16), F.lit(":00"), F.substr(text, F.lit(17))
    )
    return F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))


def to_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an explicit time zone (Z or an offset)."""
    return F.when(
        _matches(text, f"{_DATE}T{_TIME}{_ZONE}"), _parse_zoned_timestamp(text)
    )


def _to_timestamp(text: Column) -> Column:
    with_zone = (
        F.when(_matches(text, f"{_DATE}[T ]{_TIME}{_ZONE}"), text)
        .when(_matches(text, f"{_DATE}[T ]{_TIME}"), F.concat(text, F.lit("Z")))
        .when(_matches(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return _parse_zoned_timestamp(with_zone)


def parse_text(text: Column, data_type: str) -> Column:
    """Parse `text` as a value of `data_type`.

    Integers are digits with an optional sign, dates are YYYY-MM-DD, and timestamps are ISO-8601,
    defaulting to UTC when no time zone is given.
    """
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return _to_timestamp(text)
    if data_type == "date":
        return F.when(_matches(text, _DATE), text.try_cast("date"))
    if data_type in ("int", "bigint"):
        return F.when(_matches(text, r"[+-]?\d+"), text.try_cast(data_type))
    return text.try_cast(data_type)


def string_struct_type(*names: str) -> str:
    """Build a DDL struct type with all-string fields, so one malformed value does not affect the others."""
    return "struct<" + ", ".join(f"`{name}`: string" for name in names) + ">"


def with_parsed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the value in a generator blocks that predicate pushdown.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json(df: DataFrame, name: str, text: Column, data_type: str) -> DataFrame:
    """Add a column parsing `text` as exactly one well-formed JSON value of `data_type`, or null if invalid.

    `from_json` ignores anything after the first value. Wrapping the text in an outer document
    turns trailing content into a syntax error.
    """
    wrapped_json = F.concat(F.lit('{"items":['), text, F.lit(',null],"closed":true}'))
    schema = f"items array<{data_type}>, closed boolean, corrupt string"
    document = F.col(name)
    is_valid = (
        document["corrupt"].isNull()
        & document["closed"]
        & (F.size(document["items"]) == 2)
    )
    parsed = with_parsed(df, name, F.from_json(wrapped_json, schema, _STRICT_JSON))
    return parsed.withColumn(name, F.when(is_valid, F.get(document["items"], 0)))
