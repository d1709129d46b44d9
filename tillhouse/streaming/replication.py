"""Monitor CDC replication lag between the shop database and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.decimals import ratio
from tillhouse.sources.change_feed import SNAPSHOT, TOPICS, parse_messages
from tillhouse.sources.lake import Lake
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay

LAG_THRESHOLD_MS = 60_000


class ReplicationLag(StreamJob):
    """Track message counts, malformed messages and commit-to-arrival lag per topic and arrival hour.

    Every delivery is counted, including duplicates. Snapshot rows have no commit and therefore no
    lag. Aggregates are kept in Spark's windowed state. There is deliberately no watermark: a partition
    consumed days late must still be reported, and state grows by only one row per topic and hour.
    """

    output_mode = "update"
    reads = ("topic", "payload", "received_at")

    def __init__(self, lake: Lake):
        super().__init__(lake, "replication_lag")
        metrics_ddl = "messages bigint, unreadable bigint, slow bigint, avg_lag_ms bigint, max_lag_ms bigint"
        self.hours = self.table(
            "hours",
            ["topic", "hour_start"],
            f"topic string, hour_start timestamp, {metrics_ddl}",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_change = F.col("is_change")
        lag_ms = F.when(
            is_change & (F.col("op") != SNAPSHOT),
            F.unix_millis("received_at") - F.col("ts_ms"),
        )
        return (
            parse_messages(stream, *TOPICS)
            .groupBy("topic", F.window("received_at", "1 hour"))
            .agg(
                F.count("*").alias("messages"),
                F.count_if(~is_change & F.col("payload").isNotNull()).alias(
                    "unreadable"
                ),
                F.count_if(lag_ms > LAG_THRESHOLD_MS).alias("slow"),
                ratio(
                    F.sum(lag_ms.cast("decimal(19,0)")), F.count(lag_ms), scale=0
                ).alias("avg_lag_ms"),
                F.max(lag_ms).alias("max_lag_ms"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a batch is fully consumed, so call count() even on a retried batch.
        if batch_df.count():
            self.hours.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.hours.read()


def cdc_replication_lag(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report commit-to-arrival replication lag per topic and hour."""
    return replay(ReplicationLag(Lake(spark, lake_dir)), data_dir, "change_feed")
