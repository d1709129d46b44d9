"""Incremental updates of silver orders and daily revenue, merging new rows instead of rebuilding."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import NOW
from tillhouse.models import gold, silver
from tillhouse.models.merged import IncrementalSilverTable
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import join_old_and_new
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.tables import ChangelogTable

LAST_LOAD = NOW - timedelta(days=7)


def apply_order_changes(totals: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Apply order inserts (`_sign` +1) and retractions (`_sign` -1) to daily totals, dropping days with no orders."""
    metrics = gold.order_metric_columns()
    orders = silver.with_order_flags(order_changes.filter(silver.ORDERS.is_valid()))
    signed_metrics = (
        (value * F.col("_sign")).alias(name) for name, value in metrics.items()
    )
    return (
        orders.select(F.col("order_date").alias("date"), *signed_metrics)
        .unionByName(totals.select("date", *metrics))
        .groupBy("date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .filter("order_count > 0")
    )


class IncrementalDailyRevenue:
    """The daily revenue mart, updated incrementally from each commit to silver orders."""

    def __init__(self, lake: Lake, orders: IncrementalSilverTable):
        self.lake, self.orders = lake, orders
        schema = gold.with_trend_metrics(
            create_empty_df(lake.spark, gold.DAILY_TOTALS_SCHEMA)
        ).schema
        self.mart = ChangelogTable(
            lake.folder("gold.daily_revenue_merged"), ["date"], schema
        )

    def refresh(self) -> DataFrame:
        """Apply unprocessed order commits to the affected days and publish the mart for reporting."""
        for commit in range(self.mart.next_commit(), self.orders.newest.next_commit()):
            current_df = self.mart.read()
            totals = apply_order_changes(current_df, self.orders.newest.changes(commit))
            self.mart.replace(commit, current_df, gold.with_trend_metrics(totals))
        return self.lake.replace("gold.mart_daily_revenue", self.mart.read())


def _split_by_load_time(
    orders: DataFrame, last_load: datetime
) -> tuple[DataFrame, DataFrame]:
    is_loaded = F.col("ingested_at") <= last_load
    return orders.filter(is_loaded), orders.filter(~is_loaded)


def _columns_changed(*columns: str) -> Column:
    return ~F.struct(*(f"old.{name}" for name in columns)).eqNullSafe(
        F.struct(*(f"new.{name}" for name in columns))
    )


def stg_orders_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    last_load: datetime = LAST_LOAD,
    lake_dir: str | None = None,
) -> DataFrame:
    """Load silver orders as of `last_load`, merge the rows ingested since, and report each order's change type."""
    initial_batch, incremental_batch = _split_by_load_time(
        read_raw(spark, data_dir, "raw_orders"), last_load
    )
    orders = IncrementalSilverTable(Lake(spark, lake_dir), "stg_orders")
    initial_commit = orders.merge(initial_batch)
    orders.merge(incremental_batch)
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return join_old_and_new(
        orders.read(initial_commit), orders.read(), "order_id"
    ).select(
        "order_id",
        change_type.alias("change_type"),
        "new.status",
        "new.total_amount",
        "new.order_date",
        "new.updated_at",
    )


def daily_revenue_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    last_load: datetime = LAST_LOAD,
    lake_dir: str | None = None,
) -> DataFrame:
    """Refresh the daily revenue published at `last_load` with later orders, and report which days are restated.

    A day is `window_only` if its own totals are unchanged but its window metrics depend on a restated day.
    """
    initial_batch, incremental_batch = _split_by_load_time(
        read_raw(spark, data_dir, "raw_orders"), last_load
    )
    lake = Lake(spark, lake_dir)
    orders = IncrementalSilverTable(lake, "stg_orders")
    revenue = IncrementalDailyRevenue(lake, orders)
    initial_commit = orders.merge(initial_batch)
    revenue.refresh()
    orders.merge(incremental_batch)
    revenue.refresh()
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(_columns_changed(*gold.order_metric_columns()), "restated")
        .when(_columns_changed("revenue_7day_avg", "prev_day_revenue"), "window_only")
        .otherwise("unchanged")
    )
    return join_old_and_new(
        revenue.mart.read(initial_commit), revenue.mart.read(), "date"
    ).select(
        "date",
        change_type.alias("change_type"),
        F.col("old.total_revenue").alias("old_revenue"),
        "new.order_count",
        "new.total_revenue",
        "new.revenue_7day_avg",
        "new.revenue_growth_pct",
    )
