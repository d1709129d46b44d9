"""Streaming traffic metrics: conversion funnel, trending products, user visits and event delivery health."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.decimals import MONEY, money_sum, zero_if_null, percent
from tillhouse.functions.times import HOUR, MINUTE, elapsed, period
from tillhouse.models.gold import FUNNEL_COUNTS
from tillhouse.operators.frames import stack
from tillhouse.operators.picks import top_n_per_key
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import RAW_TABLES, to_ddl
from tillhouse.sources.tables import AppendOnlyTable, VersionedTable
from tillhouse.streaming.deliveries import EventBatch, DeduplicatingEventJob
from tillhouse.streaming.filing import (
    PARTITION_DAY_COLUMN,
    with_partition_day,
    isin_numbers,
    split_rows_and_partition_days,
)
from tillhouse.streaming.replay import replay

UNKNOWN = "unknown"
TRENDING_WINDOW = "24 hours"
TRENDING_SLIDE = "6 hours"
TRENDING_PLACES = 10
VISIT_INACTIVITY_GAP = 30 * MINUTE
LATENESS_THRESHOLD = 10 * MINUTE

_ENVELOPE_COLUMNS = ("event_id", "event_time", "received_at")


def _is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


class ChannelFunnel(DeduplicatingEventJob):
    """Aggregate the funnel per day, traffic source and device, attributing each session by its first event.

    When a late event changes a session's attribution, the session is retracted from its previous group.
    Sessions and totals are clustered by day, so a batch reads only the days on which its sessions had events.
    """

    _STEPS = {name: step for name, step in FUNNEL_COUNTS.items() if step != "page_view"}
    _CHANNEL = ("traffic_source", "device_type")
    reads = (
        *_ENVELOPE_COLUMNS,
        "session_id",
        "event_type",
        "props.traffic_source",
        "props.device_type",
        "props.order_value",
    )
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake, "funnel_by_channel")
        channel_ddl = ", ".join(f"{name} string" for name in self._CHANNEL)
        metrics_ddl = ", ".join(
            [*(f"{name} bigint" for name in self._STEPS), f"revenue {MONEY}"]
        )
        first_event_ddl = (
            f"opening struct<event_time timestamp, event_id string, {channel_ddl}>"
        )
        session_schema = f"session_id string, {PARTITION_DAY_COLUMN} bigint, {first_event_ddl}, {metrics_ddl}"
        totals_schema = f"{PARTITION_DAY_COLUMN} bigint, {channel_ddl}, sessions bigint, {metrics_ddl}"
        self.sessions = self.table(
            "sessions", ["session_id"], session_schema, sorted_by=PARTITION_DAY_COLUMN
        )
        self.totals = self.table(
            "totals",
            [PARTITION_DAY_COLUMN, *self._CHANNEL],
            totals_schema,
            sorted_by=PARTITION_DAY_COLUMN,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        channel_columns = (
            F.coalesce(f"props.{name}", F.lit(UNKNOWN)).alias(name)
            for name in self._CHANNEL
        )
        events_df = stream.select(
            *_ENVELOPE_COLUMNS,
            "session_id",
            F.struct("event_time", "event_id", *channel_columns).alias("opening"),
            *(_is_event_type(step).alias(name) for name, step in self._STEPS.items()),
            F.when(
                _is_event_type("purchase_complete"), F.col("props.order_value")
            ).alias("revenue"),
        )
        return with_partition_day(events_df, F.col("session_id"), "event_time")

    def counted_once(self, batch_df: DataFrame) -> DataFrame:
        """Select only revenue events for deduplication; duplicates don't affect a session's first event or steps."""
        return batch_df.filter("revenue IS NOT NULL")

    def count(self, batch: EventBatch) -> None:
        messages_df, days = split_rows_and_partition_days(batch.messages)
        day_filter = isin_numbers(PARTITION_DAY_COLUMN, days)
        agg_expr = F.struct(
            F.min(PARTITION_DAY_COLUMN),
            F.min("opening"),
            *map(F.max, self._STEPS),
            money_sum("revenue"),
        )
        self.sessions.merge(
            batch.number,
            stack(batch.events, messages_df.drop("revenue")),
            agg_expr,
            day_filter,
        )
        sign = F.col("_sign")
        deltas_df = self.sessions.changes(batch.number).select(
            PARTITION_DAY_COLUMN,
            "opening.traffic_source",
            "opening.device_type",
            sign.alias("sessions"),
            *((F.col(name) * sign).alias(name) for name in (*self._STEPS, "revenue")),
        )
        self.totals.merge_sums(batch.number, deltas_df, "sessions", day_filter)

    def result(self) -> DataFrame:
        totals_df = self.totals.read().select(
            F.date_from_unix_date(F.col(PARTITION_DAY_COLUMN).cast("int")).alias(
                "date"
            ),
            "*",
        )
        return totals_df.drop(PARTITION_DAY_COLUMN).withColumn(
            "cvr_pct", percent(F.col("purchases"), F.col("sessions"))
        )


class TrendingProducts(DeduplicatingEventJob):
    """Rank the most viewed products in sliding windows. Only windows affected by a batch are re-ranked."""

    reads = (*_ENVELOPE_COLUMNS, "product_id", "event_type")

    def __init__(self, lake: Lake):
        super().__init__(lake, "trending_products")
        window_ddl = "window_start timestamp, window_end timestamp"
        counts_ddl = "view_count bigint, cart_count bigint"
        window_key = ["window_start", "window_end"]
        schema = f"{window_ddl}, product_id string, {counts_ddl}"
        self.counts = self.table(
            "counts", [*window_key, "product_id"], schema, sorted_by="window_start"
        )
        schema = f"{window_ddl}, row_no bigint, product_id string, {counts_ddl}"
        self.leaders = self.table(
            "leaders", [*window_key, "row_no"], schema, sorted_by="window_start"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        product_events_df = stream.filter(
            F.col("product_id").isNotNull()
            & (_is_event_type("product_view") | _is_event_type("add_to_cart"))
        )
        return product_events_df.select(
            *_ENVELOPE_COLUMNS,
            "product_id",
            _is_event_type("product_view").alias("view_count"),
            _is_event_type("add_to_cart").alias("cart_count"),
        )

    def count(self, batch: EventBatch) -> None:
        batch_id = batch.number
        time_filter = batch.near("window_start", "window_end")
        windowed_df = batch.events.select(
            F.window("event_time", TRENDING_WINDOW, TRENDING_SLIDE), "*"
        )
        windowed_df = windowed_df.withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        self.counts.merge(
            batch_id,
            windowed_df,
            F.struct(F.sum("view_count"), F.sum("cart_count")),
            time_filter,
        )

        # Counts never decrease, so a window's new top N must come from its previous top N or the changed products.
        changed_df = (
            self.counts.changes(batch_id)
            .filter("_sign > 0 AND view_count > 0")
            .drop("_sign")
        )
        existing_df = self.leaders.read(batch_id - 1, where=time_filter)
        candidates_df = (
            stack(changed_df, existing_df.drop("row_no"))
            .groupBy(*self.counts.key)
            .agg(*(F.max(name).alias(name) for name in self.counts.values))
        )
        order_by = [F.desc("view_count"), F.desc("cart_count"), "product_id"]
        self.leaders.replace(
            batch_id,
            existing_df,
            top_n_per_key(candidates_df, ["window_start"], order_by, TRENDING_PLACES),
        )

    def result(self) -> DataFrame:
        return self.leaders.read()


class UserVisits(DeduplicatingEventJob):
    """Sessionize each user's events into visits separated by an inactivity gap. A late event may merge two visits."""

    reads = (*_ENVELOPE_COLUMNS, "user_id", "event_type")

    def __init__(self, lake: Lake):
        super().__init__(lake, "user_visits")
        schema = "user_id string, visit_start timestamp, visit_end timestamp, event_count bigint, purchases bigint"
        self.visits = self.table(
            "visits", ["user_id", "visit_start"], schema, sorted_by="visit_end"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        user_events_df = stream.filter(F.col("user_id").isNotNull())
        return user_events_df.select(
            *_ENVELOPE_COLUMNS,
            "user_id",
            _is_event_type("purchase_complete").alias("purchase"),
        )

    def count(self, batch: EventBatch) -> None:
        # A user's events in the same 30-minute bucket always belong to one visit. Pre-aggregating them
        # limits even a crawler to 48 rows per day, which bounds the window partition size below.
        partial_visits_df = (
            batch.events.groupBy(
                "user_id", period("event_time", VISIT_INACTIVITY_GAP).alias("period")
            )
            .agg(
                F.min("event_time").alias("visit_start"),
                F.max("event_time").alias("visit_end"),
                F.count("*").alias("event_count"),
                F.count_if("purchase").alias("purchases"),
            )
            .drop("period")
        )
        time_filter = batch.near("visit_start", "visit_end")
        existing_df = self.visits.read(
            batch.number - 1, like=batch.events.select("user_id"), where=time_filter
        )

        user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
        last_seen = F.max("visit_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_df = (
            stack(existing_df, partial_visits_df)
            .withColumn(
                "opens",
                (elapsed(last_seen, "visit_start") > VISIT_INACTIVITY_GAP).cast("int"),
            )
            .withColumn("visit", zero_if_null(F.sum("opens").over(user_window)))
            .groupBy("user_id", "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("event_count").alias("event_count"),
                F.sum("purchases").alias("purchases"),
            )
        )
        self.visits.replace(batch.number, existing_df, merged_df)

    def result(self) -> DataFrame:
        return self.visits.read()


class DeliveryMonitor(DeduplicatingEventJob):
    """Track volume, redeliveries and lateness per event-time hour. Late events are also saved in full to a side table."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "delivery_monitor")
        schema = "hour_start timestamp, messages bigint, event_count bigint, late_events bigint, max_delay_ms bigint"
        self.hours = VersionedTable(self.folder / "hours", schema)
        self.late_events = AppendOnlyTable(
            self.folder / "late_events", to_ddl(RAW_TABLES["web_events"])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_start = F.timestamp_micros(period("event_time", HOUR) * HOUR)
        return stream.withColumn("hour_start", hour_start)

    def count(self, batch: EventBatch) -> None:
        delay = elapsed("event_time", "received_at")
        is_late = delay > LATENESS_THRESHOLD
        metrics_df = stack(
            self.hours.read(batch.number - 1),
            batch.messages.select("hour_start", F.lit(1).alias("messages")),
            batch.events.select(
                "hour_start",
                F.lit(1).alias("event_count"),
                is_late.cast("int").alias("late_events"),
                F.floor(delay / 1000).alias("max_delay_ms"),
            ),
        )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("messages", "event_count", "late_events")
        )
        hourly_df = metrics_df.groupBy("hour_start").agg(
            *sum_exprs, F.max("max_delay_ms").alias("max_delay_ms")
        )
        run_concurrently(
            self.spark,
            lambda: self.hours.write(hourly_df, batch.number),
            lambda: self.late_events.append(
                batch.events.filter(is_late), str(batch.number)
            ),
        )

    def result(self) -> DataFrame:
        redeliveries = (F.col("messages") - F.col("event_count")).alias("redeliveries")
        hourly_df = self.hours.read()
        return hourly_df.select(
            "hour_start",
            "messages",
            "event_count",
            redeliveries,
            "late_events",
            "max_delay_ms",
        )


def stream_funnel_by_channel(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update the conversion funnel and revenue per day, traffic source and device."""
    return replay(ChannelFunnel(Lake(spark, lake_dir)), data_dir, "web_events")


def stream_trending_products(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Track the ten most viewed products in 24-hour windows that slide every 6 hours."""
    return replay(TrendingProducts(Lake(spark, lake_dir)), data_dir, "web_events")


def stream_user_visits(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's events into visits that end after 30 minutes of inactivity."""
    return replay(UserVisits(Lake(spark, lake_dir)), data_dir, "web_events")


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Count messages, redeliveries and events that arrived more than 10 minutes late, per hour."""
    return replay(DeliveryMonitor(Lake(spark, lake_dir)), data_dir, "web_events")
