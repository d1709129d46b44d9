"""Read Kafka records and convert them to the schemas that the streaming jobs consume.

Messages with the same key go to the same partition, so their offsets define their order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import event_json
from tillhouse.sources.schemas import WEB_EVENT


def subscribe(
    spark: SparkSession, servers: str, *topics: str, **options: str
) -> DataFrame:
    """Stream `topics`, starting from the earliest offsets by default. Requires the Spark Kafka connector."""
    defaults = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    return spark.readStream.load(format="kafka", **(defaults | options))


def as_event_lines(records: DataFrame) -> DataFrame:
    """Convert clickstream messages to the `event_lines` schema without parsing them."""
    return records.filter(F.col("value").isNotNull()).select(
        F.col("offset").alias("line_id"),
        F.concat_ws("-", "topic", "partition").alias("file_name"),
        F.col("timestamp").alias("landed_at"),
        F.col("value").cast("string").alias("line"),
    )


def _parse_and_validate_events(records: DataFrame) -> DataFrame:
    parsed_df = event_json.parse_events(as_event_lines(records))
    missing_fields = F.expr(
        "event_id IS NULL OR session_id IS NULL OR event_type IS NULL"
    )
    status = F.when(
        (F.col("verdict") == event_json.GOOD) & missing_fields, "unidentified"
    ).otherwise(F.col("verdict"))
    return parsed_df.withColumn("verdict", status)


def parse_web_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clickstream messages into valid events in the `web_events` schema and rejected lines with a `reason`.

    A valid event must be parseable and have a non-null event_id, session_id and event_type.
    """
    parsed_df = _parse_and_validate_events(records)
    valid_df = parsed_df.filter(F.col("verdict") == event_json.GOOD)
    return valid_df.select(
        *WEB_EVENT, F.col("landed_at").alias("received_at")
    ), event_json.get_rejected_lines(parsed_df)


def as_change_feed(records: DataFrame) -> DataFrame:
    """Convert CDC messages from topics named `<prefix>.<table>` to the `change_feed` schema."""
    return records.select(
        F.col("offset").alias("message_id"),
        F.concat(F.lit("cdc."), F.substring_index("topic", ".", -1)).alias("topic"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )
