"""Parse clickstream messages in JSON Lines format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    parse_text,
    is_blank,
    string_struct_type,
    to_instant,
    with_json,
)
from tillhouse.sources.schemas import EVENT, EVENT_PROPERTIES, WEB_EVENT

FILE_PATTERN = "*.json"
BLANK = "blank"
MALFORMED = "malformed"
BAD_TIME = "bad_time"
GOOD = "good"

_REPORTED_PROPERTIES = [
    "device_type",
    "traffic_source",
    "time_on_page_seconds",
    "quantity",
    "cart_value",
    "order_id",
    "order_value",
]


def parse_events(lines_df: DataFrame) -> DataFrame:
    """Parse the `line` column, adding the `WEB_EVENT` columns and a validation status in `verdict`.

    The status is the first match among blank, malformed (not a single JSON object), bad_time (no
    ISO-8601 timestamp with a time zone) and good. Missing fields and unparseable numbers become null.
    """
    parsed_df = with_json(
        lines_df,
        "message",
        F.col("line"),
        string_struct_type(*EVENT, "timestamp", "properties"),
    )
    parsed_df = parsed_df.withColumns(
        {
            "event_time": to_instant(F.col("message.timestamp")),
            "properties": F.from_json(
                "message.properties", string_struct_type(*EVENT_PROPERTIES)
            ),
        }
    )
    properties = (
        parse_text(F.col("properties")[name], data_type).alias(name)
        for name, data_type in EVENT_PROPERTIES.items()
    )
    status = (
        F.when(is_blank(F.col("line")), BLANK)
        .when(F.col("message").isNull(), MALFORMED)
        .when(F.col("event_time").isNull(), BAD_TIME)
        .otherwise(GOOD)
    )
    return parsed_df.select(
        *lines_df.columns,
        *(f"message.{name}" for name in EVENT),
        "event_time",
        F.struct(*properties).alias("props"),
        status.alias("verdict"),
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid, non-blank lines unchanged, with their validation status as `reason`."""
    rejected_df = parsed_df.filter(~F.col("verdict").isin(GOOD, BLANK))
    return rejected_df.drop(*WEB_EVENT).withColumnRenamed("verdict", "reason")


def flattened_event_columns() -> list[Column]:
    """Return the event columns, with the properties used in reports flattened to top-level columns."""
    return [
        *map(F.col, [*EVENT, "event_time"]),
        *(F.col(f"props.{name}") for name in _REPORTED_PROPERTIES),
    ]
