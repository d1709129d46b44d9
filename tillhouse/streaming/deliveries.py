"""Deduplication of clickstream events, so each is counted once despite at-least-once delivery."""

from abc import abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date, utc_midnight
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.picks import first_per_key
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.streaming.job import StreamJob

_SEEN_EVENTS_SCHEMA = "event_id string, batch bigint"
# IDs are partitioned by event week, so a batch reads only the weeks in which it has events.
_WEEK_PARTITION_COLUMN = "week"


@dataclass(frozen=True)
class EventBatch:
    """A micro-batch: all of its `messages`, and the deduplicated `events` not seen in earlier batches."""

    number: int
    messages: DataFrame
    events: DataFrame
    first_day: date
    last_day: date

    def near(self, start_col: str, end_col: str) -> Column:
        """Return a predicate for intervals within a day of the batch's event dates, for Parquet data skipping."""
        lower_bound = utc_midnight(F.lit(self.first_day) - 1)
        upper_bound = utc_midnight(F.lit(self.last_day) + 2)
        return (F.col(end_col) >= lower_bound) & (F.col(start_col) <= upper_bound)


class SeenEvents:
    """Stores event IDs from earlier batches. Assumes a redelivered event is a copy with the same event time."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def before(self, batch_id: int, weeks: list[date]) -> DataFrame:
        """Return the event IDs recorded for `weeks` by batches before `batch_id`."""
        partitions = set(self.folder.find(f"{_WEEK_PARTITION_COLUMN}=*")) & {
            f"{_WEEK_PARTITION_COLUMN}={week}" for week in weeks
        }
        if not partitions:
            return create_empty_df(self.folder.spark, _SEEN_EVENTS_SCHEMA)
        ids_df = self.folder.spark.read.schema(_SEEN_EVENTS_SCHEMA).parquet(
            *((self.folder / week).path for week in partitions)
        )
        return ids_df.filter(F.col("batch") < batch_id)

    def add(self, batch_id: int, events_df: DataFrame) -> None:
        """Record a batch's event IDs. A retried batch appends duplicate IDs, which is harmless."""
        ids_df = events_df.select(
            "event_id",
            F.lit(batch_id).cast("bigint").alias("batch"),
            _event_week().alias(_WEEK_PARTITION_COLUMN),
        )
        ids_df.write.mode("append").partitionBy(_WEEK_PARTITION_COLUMN).parquet(
            self.folder.path
        )


def _event_week() -> Column:
    return F.trunc(utc_date("event_time"), "week")


class DeduplicatingEventJob(StreamJob):
    """Base class for jobs that deduplicate parsed clickstream events within and across micro-batches."""

    @abstractmethod
    def count(self, event_batch: EventBatch) -> None:
        """Apply one event batch to the job's tables."""

    def counted_once(self, batch_df: DataFrame) -> DataFrame:
        """Select the messages that need deduplication (default: all). Only their IDs are tracked."""
        return batch_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        event_date = utc_date("event_time")
        first_day, last_day, weeks = batch_df.agg(
            F.min(event_date), F.max(event_date), F.collect_set(_event_week())
        ).first()
        if not weeks:
            return
        seen_events = SeenEvents(self.folder / "seen")
        candidates_df = self.counted_once(batch_df)
        seen_df = seen_events.before(batch_id, weeks)
        new_events_df = checkpoint(
            first_per_key(candidates_df, ["event_id"], ["received_at"]).join(
                seen_df, "event_id", "left_anti"
            )
        )
        event_batch = EventBatch(batch_id, batch_df, new_events_df, first_day, last_day)
        run_concurrently(
            self.spark,
            lambda: seen_events.add(batch_id, new_events_df),
            lambda: self.count(event_batch),
        )
