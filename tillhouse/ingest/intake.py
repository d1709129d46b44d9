"""Idempotent ingestion of full raw tables into bronze, partitioned by arrival date."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import Bronze, partition_date
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import RAW_TABLES


class RawSource(NamedTuple):
    """A raw table, its arrival time column, and the `key` that distinguishes rows with the same arrival time."""

    table: str
    arrived: str
    key: str

    def day(self) -> Column:
        """Return each row's UTC arrival date."""
        return (
            F.col(self.arrived)
            if RAW_TABLES[self.table][self.arrived] == "date"
            else utc_date(self.arrived)
        )


RAW_SOURCES = {
    "orders": RawSource("raw_orders", "ingested_at", "order_id"),
    "order_items": RawSource("raw_order_items", "ingested_at", "item_id"),
    "products": RawSource("raw_products", "ingested_at", "product_id"),
    "inventory": RawSource("raw_inventory", "file_date", "line_id"),
    "events": RawSource("web_events", "received_at", "event_id"),
}


def landed(
    spark: SparkSession, data_dir: str, *sources: str, by: datetime | None = None
) -> dict[str, DataFrame]:
    """Read the raw table of each bronze source, optionally keeping only rows that arrived at or before `by`."""
    tables = {
        source: read_raw(spark, data_dir, RAW_SOURCES[source].table)
        for source in sources
    }
    return {
        name: rows.filter(F.col(RAW_SOURCES[name].arrived) <= by) if by else rows
        for name, rows in tables.items()
    }


@contextmanager
def changed_days(
    lake: Lake, origin: RawSource, rows: DataFrame
) -> Iterator[list[date]]:
    """Yield the arrival dates that changed since the last run, marking them processed only if the block succeeds.

    Dates are compared by row count and key checksum, so backdated rows are detected however late they arrive.
    """
    checksum = F.sum(F.xxhash64(origin.arrived, origin.key).cast("decimal(38,0)"))
    fingerprints = rows.groupBy(origin.day()).agg(
        F.concat_ws(":", F.count("*"), checksum)
    )
    current = {str(day): value for day, value in fingerprints.collect()}
    state = lake.register(f"intake.{origin.table}")
    previous = state.get()
    changed = sorted(
        date.fromisoformat(day) for day in current if current[day] != previous.get(day)
    )
    yield changed
    if changed:
        state.put(previous | current)


def ingest_raw_tables(
    lake: Lake, tables: Mapping[str, DataFrame], run_date: date
) -> dict[str, int]:
    """Append missing rows to each bronze source, preserving duplicates, and return the count added per source."""
    row_counts = run_concurrently(
        lake.spark,
        *(partial(_ingest_source, lake, *item, run_date) for item in tables.items()),
    )
    return dict(zip(tables, row_counts))


def _ingest_source(lake: Lake, source: str, rows: DataFrame, run_date: date) -> int:
    bronze, origin = Bronze(lake), RAW_SOURCES[source]
    bronze.create(source)
    with RunLedger(lake).run(f"{source}_intake", run_date) as run, changed_days(
        lake, origin, rows
    ) as days:
        if days:
            new_rows = rows.filter(origin.day().isin(days))
            if existing_days := set(days) & set(bronze.days(source)):
                existing = bronze.read(source, rows.schema).filter(
                    partition_date().isin(existing_days) & F.col("_run_date").isNull()
                )
                new_rows = new_rows.exceptAll(existing.select(*rows.columns))
            run.rows_extracted = run.rows_written = bronze.append(
                source, new_rows, origin.day()
            )
    return run.rows_written
