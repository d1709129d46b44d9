"""Streaming ingestion of clickstream messages into bronze and inventory files into silver."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import wall_clock
from tillhouse.functions.times import utc_date
from tillhouse.models import silver
from tillhouse.models.merged import IncrementalSilverTable
from tillhouse.operators.frames import to_struct_type, stack
from tillhouse.operators.picks import first_per_key
from tillhouse.session import cached, run_concurrently
from tillhouse.sources import event_json, inventory_csv
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import STOCK_COUNT, WEB_EVENT, to_ddl
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay


class EventIngest(StreamJob):
    """Appends each event's earliest valid line (by landed_at, line_id) to bronze, partitioned by event date.

    Spark's state store tracks each ID's earliest arrival with no TTL, so a batch looks up only
    its own IDs and never reads bronze. If an earlier line for an event arrives in a later batch,
    it is also appended and supersedes the previous one in the result.
    """

    SOURCE = "clickstream"
    output_mode = "update"
    _ARRIVAL = ["landed_at", "line_id"]
    _STORED = WEB_EVENT | {"landed_at": "timestamp", "line_id": "bigint"}

    def __init__(self, lake: Lake):
        super().__init__(lake, "event_ingest")
        self.bronze = Bronze(lake)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Parse the lines and add a marker row with `first` set for each event whose earliest line is in this batch."""
        is_missing_id = (F.col("verdict") == event_json.GOOD) & F.col(
            "event_id"
        ).isNull()
        parsed_df = event_json.parse_events(stream_df)
        parsed_df = parsed_df.withColumn(
            "verdict", F.when(is_missing_id, "no_event_id").otherwise(F.col("verdict"))
        )
        is_valid = F.col("verdict") == event_json.GOOD

        # In a streaming query, current_timestamp() is the batch timestamp and is stable across retries.
        valid_df = parsed_df.filter(is_valid).withColumn("batch", F.current_timestamp())
        earliest_df = valid_df.groupBy("event_id").agg(
            F.min(F.struct(F.struct(*self._ARRIVAL).alias("first"), "batch")).alias(
                "earliest"
            ),
            F.max("batch").alias("this_batch"),
        )
        markers_df = earliest_df.filter("earliest.batch = this_batch").select(
            "event_id", "earliest.first"
        )
        return stack(
            parsed_df.withColumn("line", F.when(~is_valid, F.col("line"))), markers_df
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits its state only when the batch is fully consumed.
        batch_df.count()
        lines_df = batch_df.filter("first IS NULL").drop("first")
        markers_df = batch_df.filter("first IS NOT NULL")
        valid_df = lines_df.filter(F.col("verdict") == event_json.GOOD).withColumn(
            "first", F.struct(*self._ARRIVAL)
        )
        new_df = first_per_key(valid_df, ["event_id"], self._ARRIVAL).join(
            markers_df, ["event_id", "first"], "left_semi"
        )
        run_concurrently(
            self.spark,
            lambda: self.bronze.spread(
                self.SOURCE,
                new_df.select(*self._STORED),
                utc_date("event_time"),
                f"b{batch_id}",
            ),
            lambda: self.lake.set_aside(
                self.SOURCE, event_json.get_rejected_lines(lines_df), str(batch_id)
            ),
        )

    def result(self) -> DataFrame:
        bronze_df = self.bronze.read(self.SOURCE, to_struct_type(to_ddl(self._STORED)))
        events_df = first_per_key(bronze_df, ["event_id"], self._ARRIVAL)
        return events_df.select(
            *event_json.flattened_event_columns(),
            utc_date("event_time").alias("event_date"),
            "line_id",
        )


class InventoryUpsert(StreamJob):
    """Upserts landed inventory files into silver inventory. A stale stock count in a newer file is ignored.

    For counts with the same date, later files take precedence over earlier files, any file over the
    initial load, and later lines over earlier lines within a file.
    """

    def __init__(self, lake: Lake):
        super().__init__(lake, "inventory_upsert")
        self.stock = IncrementalSilverTable(lake, "stg_inventory")

    def load(self, raw_inventory: DataFrame) -> None:
        """Run the initial load of existing stock counts, unless the table already has commits."""
        if not self.stock.newest.commits():
            self.stock.merge(raw_inventory)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn(
            "file_date", inventory_csv.parse_file_date(F.col("file_path"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            inventory_csv.parse_lines(
                batch_df.withColumn("position", inventory_csv.line_position())
            )
        ) as parsed_df:
            records_df, rejected_df = inventory_csv.split_records(parsed_df)
            stock_counts_df = inventory_csv.cast_stock_counts(records_df).withColumn(
                "_ingested_at", F.lit(wall_clock())
            )
            run_concurrently(
                self.spark,
                lambda: self.stock.merge(stock_counts_df),
                lambda: self.lake.set_aside(
                    self.name, rejected_df.drop("position"), str(batch_id)
                ),
            )

    def result(self) -> DataFrame:
        return silver.clean_stock_counts(self.stock.newest.read()).select(
            *STOCK_COUNT, "had_negative_quantity", "file_date"
        )

    def compact(self) -> None:
        self.stock.newest.compact()


def stream_event_ingest(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Ingest raw clickstream messages into bronze, each event exactly once, and quarantine invalid messages."""
    return replay(EventIngest(Lake(spark, lake_dir)), data_dir, "event_lines")


def stream_inventory_upsert(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Deliver inventory files to the landing zone in batches and upsert their stock counts into silver inventory."""
    lake = Lake(spark, lake_dir)
    job = InventoryUpsert(lake)
    landing_zone = LandingZone(lake, "inventory_stream")
    lines_df = read_raw(spark, data_dir, "inventory_lines")
    files, _ = run_concurrently(
        spark,
        lambda: landing_zone.stage(
            lines_df, inventory_csv.format_file_name(F.col("file_date"))
        ),
        lambda: job.load(read_raw(spark, data_dir, "raw_inventory")),
    )
    for file_batch in batched(files, max(len(files) // DEFAULT_NUM_BATCHES, 1)):
        landing_zone.deliver(file_batch)
        job.catch_up(landing_zone.stream(inventory_csv.FILE_PATTERN))
    return job.result()
