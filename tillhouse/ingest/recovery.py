"""Recovery jobs for the orders extract: backfill, late-arriving data and restart after a failure."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, DAILY_RUN_TIME, scheduled_time
from tillhouse.functions.decimals import zero_if_null
from tillhouse.functions.times import utc_date
from tillhouse.ingest.orders import SOURCE, OrdersExtract, Shop
from tillhouse.operators.frames import create_literal_df, stack
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.picks import top
from tillhouse.session import checkpoint
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

_RUN_SCHEMA = "run_date date, watermark_from timestamp, watermark_to timestamp, orders_extracted bigint, items_extracted bigint"


def extract_orders_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    last_date: date = AS_OF,
    days: int = 7,
    lake_dir: str | None = None
) -> DataFrame:
    """Backfill the orders extract for `days` consecutive days, using only the rows ingested by each run's time.

    `orders_missed` counts rows ingested since the previous run whose `updated_at` is null or at or before
    that run's watermark. Only `extract_late_orders` picks up these late-arriving rows.
    """
    shop = Shop.from_folder(spark, data_dir)
    extract = OrdersExtract(Lake(spark, lake_dir))
    first_date = last_date - timedelta(days - 1)
    run_records, remaining = [], shop
    for run_date in (first_date + timedelta(offset) for offset in range(days)):
        result = extract.run(remaining.as_seen_at(scheduled_time(run_date)), run_date)
        if run_date == first_date:
            remaining = shop.past(result.watermark_to)
        if not result.orders:
            # Persist the watermark on empty runs too; otherwise a default watermark would advance a day per run.
            extract.watermarks.update(
                SOURCE, result.watermark_to, scheduled_time(run_date)
            )
        run_records.append(
            {
                "run_date": run_date,
                "watermark_from": result.watermark_from,
                "watermark_to": result.watermark_to,
                "orders_extracted": result.orders,
                "items_extracted": result.items,
            }
        )
    runs_df = create_literal_df(spark, _RUN_SCHEMA, run_records)

    run_time_offset = timedelta(
        hours=DAILY_RUN_TIME.hour, minutes=DAILY_RUN_TIME.minute, microseconds=1
    )
    first_seen = utc_date(F.col("ingested_at") - F.lit(run_time_offset)) + 1
    ingested_df = shop.orders.filter(
        F.col("ingested_at") > scheduled_time(first_date)
    ).withColumn("run_date", first_seen)
    # `runs_df` has one row per day, so `days` bounds the broadcast size.
    missed_df = (
        lookup_join(
            ingested_df,
            shop.customers.select("customer_id"),
            "customer_id",
            "left_semi",
        )
        .join(F.broadcast(runs_df), "run_date")
        .filter(
            F.col("updated_at").isNull()
            | (F.col("updated_at") <= F.col("watermark_from"))
        )
        .groupBy("run_date")
        .count()
    )
    return runs_df.join(missed_df, "run_date", "left").select(
        *runs_df.columns, zero_if_null("count").alias("orders_missed")
    )


def extract_late_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Load late-arriving orders and their items into bronze, and return the bronze orders for `run_date`.

    A row is late if it was ingested after the last extract but its `updated_at` is null or at or before
    that extract's watermark. Run this before the daily extract, which would skip these rows.
    """
    extract = OrdersExtract(Lake(spark, lake_dir))
    extract.resume_from(read_raw(spark, data_dir, "run_log"))
    extract.sweep(Shop.from_folder(spark, data_dir), run_date)
    return extract.stored("orders", run_date)


class SimulatedOutage(OSError):
    """The failure injected by `extract_orders_restart`."""


class _FailingItemsBronze(Bronze):
    """A bronze layer that fails on writes to `order_items`."""

    def write(
        self, source: str, df: DataFrame, run_date: date, load: str | None = None
    ) -> DataFrame:
        if source == "order_items":
            raise SimulatedOutage("restart drill: bronze/order_items is unavailable")
        return super().write(source, df, run_date, load)


def _read_stored_state(extract: OrdersExtract) -> DataFrame:
    """Return a snapshot of the latest run, the bronze row counts and the stored watermark."""
    state_dfs = [
        top(extract.ledger.runs(), [F.desc("started_at")], 1).select(
            "status", "rows_extracted", "rows_written"
        ),
        extract.stored("orders").agg(F.count("*").alias("bronze_orders")),
        extract.stored("order_items").agg(F.count("*").alias("bronze_items")),
        extract.watermarks.read().select(
            F.col("last_watermark").alias("stored_watermark")
        ),
    ]
    combined_df = stack(*state_dfs)
    return checkpoint(
        combined_df.agg(*(F.max(name).alias(name) for name in combined_df.columns))
    )


def extract_orders_restart(
    spark: SparkSession, data_dir: str, *, run_date: date = AS_OF
) -> DataFrame:
    """Simulate a failure between the extract's two writes, then rerun it twice, in a temporary lake.

    Returns one row per attempt with the resulting stored state. The retry must not lose or duplicate
    rows, and the third attempt must find no new rows.
    """
    lake = Lake(spark)
    shop = Shop.from_folder(spark, data_dir)
    state_dfs = []
    for attempt, bronze in enumerate(
        [_FailingItemsBronze(lake), Bronze(lake), Bronze(lake)], start=1
    ):
        extract = OrdersExtract(lake, bronze)
        with suppress(SimulatedOutage):
            extract.run(shop, run_date)
        state_dfs.append(
            _read_stored_state(extract).select(F.lit(attempt).alias("attempt"), "*")
        )
    return stack(*state_dfs)
