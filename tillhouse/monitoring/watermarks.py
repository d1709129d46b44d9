"""Watermarks that track incremental extraction progress for each source."""

import time
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import NOW, from_micros, wall_clock
from tillhouse.operators.frames import create_literal_df, stack
from tillhouse.operators.picks import first_per_key
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.tables import VersionedTable

# Lookback window for sources that have no watermark yet.
DEFAULT_LOOKBACK = timedelta(days=90)

_SCHEMA = "source_name string, last_run_at timestamp, last_watermark timestamp, log_id bigint, landed_by timestamp"


def _extract_watermark_updates(run_log: DataFrame) -> DataFrame:
    return run_log.filter(
        (F.col("entry_type") == "watermark") & F.col("new_watermark").isNotNull()
    ).select(
        "source_name",
        F.col("logged_at").alias("last_run_at"),
        F.col("new_watermark").alias("last_watermark"),
        "log_id",
    )


def _get_latest_per_source(updates: DataFrame) -> DataFrame:
    return first_per_key(
        updates, ["source_name"], [F.desc("last_run_at"), F.desc("log_id")]
    )


def get_logged_watermarks(run_log: DataFrame) -> DataFrame:
    """Return each source's most recently logged watermark, which is not necessarily its highest."""
    return _get_latest_per_source(_extract_watermark_updates(run_log)).drop("log_id")


class Watermark(NamedTuple):
    """A source's watermark, its last run time, and the ingestion-time cutoff of the extracted rows."""

    last_watermark: datetime
    last_run_at: datetime
    landed_by: datetime


class Watermarks:
    """A table that stores the current watermark for each source."""

    def __init__(self, lake: Lake):
        self.spark = lake.spark
        self._table = VersionedTable(lake.folder("pipeline_meta.watermarks"), _SCHEMA)

    def read(self) -> DataFrame:
        """Return last_run_at and last_watermark for each source_name."""
        return self._table.read().drop("log_id", "landed_by")

    def find(self, source_name: str) -> Watermark | None:
        """Return the source's stored watermark, or None if there is none."""
        df = self._table.read().filter(F.col("source_name") == source_name)
        df = df.withColumn("landed_by", F.coalesce("landed_by", "last_run_at"))
        rows = df.select(*map(F.unix_micros, Watermark._fields)).collect()
        return Watermark(*map(from_micros, rows[0])) if rows else None

    def get(self, source_name: str, now: datetime) -> datetime:
        """Return the start time of the source's next extract. The default lookback fallback is not persisted."""
        watermark = self.find(source_name)
        return watermark.last_watermark if watermark else now - DEFAULT_LOOKBACK

    def update(
        self,
        source_name: str,
        watermark: datetime,
        run_at: datetime | None = None,
        landed_by: datetime | None = None,
    ) -> None:
        """Store the watermark of a run at `run_at` (default: now), even if this moves the watermark backwards."""
        row = {
            "source_name": source_name,
            "last_watermark": watermark,
            "last_run_at": run_at or wall_clock(),
        }
        row |= {"landed_by": landed_by, "log_id": time.time_ns()}
        other_sources = self._table.read().filter(F.col("source_name") != source_name)
        self._table.write(
            stack(create_literal_df(self.spark, _SCHEMA, [row]), other_sources)
        )

    def apply(self, run_log: DataFrame) -> None:
        """Upsert the watermark updates from a run log. This operation is idempotent."""
        self._table.write(
            _get_latest_per_source(
                stack(self._table.read(), _extract_watermark_updates(run_log))
            )
        )


def watermark_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    lake_dir: str | None = None
) -> DataFrame:
    """Upsert each source's latest logged watermark and report the start time of its next extract."""
    run_log = read_raw(spark, data_dir, "run_log")
    watermarks = Watermarks(Lake(spark, lake_dir))
    watermarks.apply(run_log)
    sources = (
        run_log.select("source_name")
        .distinct()
        .join(watermarks.read(), "source_name", "full")
    )
    return sources.withColumn(
        "next_from", F.coalesce("last_watermark", F.lit(now - DEFAULT_LOOKBACK))
    )
