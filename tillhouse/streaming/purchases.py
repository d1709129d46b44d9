"""Streaming jobs that match carts to purchases and purchases to orders, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import HOUR, elapsed, period
from tillhouse.models import silver
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import to_ddl
from tillhouse.streaming.filing import (
    PARTITION_DAY_COLUMN,
    with_partition_day,
    isin_numbers,
    split_rows_and_partition_days,
)
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay

CART_ABANDONMENT_TIMEOUT = HOUR
ORDER_TIME_TOLERANCE = HOUR


class AbandonedCarts(StreamJob):
    """Detect add-to-cart events with no purchase in the same session within the next hour.

    Event time is bucketed into one-hour periods. A cart converts if the last purchase in its period
    is at or after the add-to-cart time, or the first purchase in the next period is within the
    timeout. Two timestamps per session and period therefore summarize any number of purchases,
    which avoids joining carts to individual purchases and is idempotent under redelivery. Both
    tables are sorted by period, so a batch reads only the periods it affects.
    """

    _FOLLOW_UPS = {"purchase": "purchase_complete", "checkout": "checkout_start"}
    _SLOT = ["session_id", "period"]
    _CART = {
        "event_id": "string",
        "session_id": "string",
        "user_id": "string",
        "product_id": "string",
        "added_at": "timestamp",
        "quantity": "int",
    }
    reads = (
        "event_id",
        "session_id",
        "user_id",
        "product_id",
        "event_type",
        "event_time",
        "props.quantity",
    )

    def __init__(self, lake: Lake):
        super().__init__(lake, "abandoned_carts")
        timestamps_ddl = ", ".join(
            f"last_{kind} timestamp, next_{kind} timestamp" for kind in self._FOLLOW_UPS
        )
        follow_up_schema = f"session_id string, period bigint, {timestamps_ddl}"
        cart_schema = f"{to_ddl(self._CART)}, period bigint, reached_checkout boolean"
        self.slots = self.table(
            "follow_ups", self._SLOT, follow_up_schema, sorted_by="period"
        )
        self.carts = self.table("carts", ["event_id"], cart_schema, sorted_by="period")

    def prepare(self, stream: DataFrame) -> DataFrame:
        filtered_df = stream.filter(
            F.col("event_type").isin("add_to_cart", *self._FOLLOW_UPS.values())
        )
        return filtered_df.select(
            *self.reads, period("event_time", CART_ABANDONMENT_TIMEOUT).alias("period")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        periods = batch_df.agg(F.collect_set("period")).first()[0]
        if not periods:
            return
        period_filter = isin_numbers(
            "period", {period_id - offset for period_id in periods for offset in (0, 1)}
        )
        is_cart = F.col("event_type") == "add_to_cart"
        self._merge_follow_ups(batch_df.filter(~is_cart), batch_id, period_filter)

        added_df = batch_df.filter(is_cart).withColumnRenamed("event_time", "added_at")
        affected_keys = stack(
            added_df.select(*self._SLOT),
            self.slots.changes(batch_id).select(*self._SLOT),
        )
        existing_df = self.carts.read(
            batch_id - 1, like=affected_keys, where=period_filter
        )
        candidates_df = (
            stack(existing_df, added_df).select(*self._CART, "period").distinct()
        )
        joined_df = lookup_join(
            candidates_df,
            self.slots.read(batch_id, like=affected_keys, where=period_filter),
            self._SLOT,
            "left",
        )
        abandoned_df = joined_df.filter(~self._followed_by("purchase")).withColumn(
            "reached_checkout", self._followed_by("checkout")
        )
        self.carts.replace(batch_id, existing_df, abandoned_df)

    def result(self) -> DataFrame:
        return self.carts.read().drop("period")

    def _merge_follow_ups(
        self, events_df: DataFrame, batch_id: int, period_filter: Column
    ) -> None:
        """Merge each purchase or checkout into its own period and the previous one, as it affects carts in both."""
        offset = F.col("back")
        columns = {"period": F.col("period") - offset}
        agg_exprs = []
        for kind, event_type in self._FOLLOW_UPS.items():
            event_time = F.when(F.col("event_type") == event_type, F.col("event_time"))
            columns |= {
                f"last_{kind}": F.when(offset == 0, event_time),
                f"next_{kind}": F.when(offset == 1, event_time),
            }
            agg_exprs += [F.max(f"last_{kind}"), F.min(f"next_{kind}")]
        exploded_df = events_df.withColumn(
            "back", F.explode(F.array(F.lit(0), F.lit(1)))
        )
        self.slots.merge(
            batch_id,
            exploded_df.withColumns(columns),
            F.struct(*agg_exprs),
            period_filter,
        )

    @staticmethod
    def _followed_by(kind: str) -> Column:
        within_timeout = (F.col(f"last_{kind}") >= F.col("added_at")) | (
            elapsed("added_at", f"next_{kind}") <= CART_ABANDONMENT_TIMEOUT
        )
        return within_timeout.eqNullSafe(True)


class PurchaseMatching(StreamJob):
    """Reconcile each purchase event with the latest version of the order it references.

    The input is a union of clickstream events and raw order rows. A purchase is matched on arrival
    and again whenever its order changes. Both are clustered by day, so a batch reads only the days
    that contain the referenced orders and their purchases.
    """

    _PURCHASE = {
        "event_id": "string",
        "session_id": "string",
        "event_time": "timestamp",
        "order_id": "string",
        "order_value": "decimal(12,2)",
    }
    _ORDER = {"status": "string", "total_amount": "decimal(12,2)"}
    _ORDER_TIMES = {
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "ingested_at": "timestamp",
    }
    reads = (
        *_PURCHASE,
        "event_type",
        "props.order_id",
        "props.order_value",
        *_ORDER,
        *_ORDER_TIMES,
    )
    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake, "purchase_matching")
        order_schema = to_ddl(
            {"order_id": "string", PARTITION_DAY_COLUMN: "bigint"}
            | self._ORDER
            | self._ORDER_TIMES
        )
        match_schema = to_ddl(
            self._PURCHASE
            | self._ORDER
            | {"outcome": "string", PARTITION_DAY_COLUMN: "bigint"}
        )
        self.orders = self.newest_rows(
            "orders",
            ["order_id"],
            order_schema,
            silver.ORDERS.order(),
            sorted_by=PARTITION_DAY_COLUMN,
        )
        self.matches = self.table(
            "matches", ["event_id"], match_schema, sorted_by=PARTITION_DAY_COLUMN
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        filtered_df = stream.filter(
            F.col("event_id").isNull() | (F.col("event_type") == "purchase_complete")
        )
        order_columns = {
            "order_id": F.coalesce("order_id", "props.order_id"),
            "order_value": F.col("props.order_value"),
        }
        records_df = filtered_df.withColumns(order_columns).select(
            *self._PURCHASE, *self._ORDER, *self._ORDER_TIMES
        )
        return with_partition_day(
            records_df,
            F.coalesce("order_id", "event_id"),
            "event_time",
            "created_at",
            "ingested_at",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df, days = split_rows_and_partition_days(batch_df)
        day_filter = isin_numbers(PARTITION_DAY_COLUMN, days)
        self.orders.append(batch_id, records_df.filter("event_id IS NULL"))
        affected_df = self.matches.read(
            batch_id - 1,
            like=self.orders.commit(batch_id).select("order_id"),
            where=day_filter,
        )
        purchases_df = stack(
            records_df.filter("event_id IS NOT NULL"), affected_df
        ).select(*self._PURCHASE, PARTITION_DAY_COLUMN)
        purchases_df = checkpoint(purchases_df.distinct())
        orders_df = self.orders.read(
            batch_id, keys=purchases_df, where=day_filter
        ).drop(PARTITION_DAY_COLUMN)
        within_tolerance = (
            F.abs(elapsed("created_at", "event_time")) <= ORDER_TIME_TOLERANCE
        )
        outcome = (
            F.when(F.col("ingested_at").isNull(), "no_order")
            .when(~within_tolerance.eqNullSafe(True), "time_mismatch")
            .when(F.col("order_value") == F.col("total_amount"), "matched")
            .otherwise("amount_mismatch")
        )
        reconciled_df = lookup_join(
            purchases_df, orders_df, "order_id", "left"
        ).withColumn("outcome", outcome)
        self.matches.upsert(batch_id, reconciled_df, day_filter)

    def result(self) -> DataFrame:
        return self.matches.read().drop(PARTITION_DAY_COLUMN)


def stream_abandoned_carts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Report add-to-cart events with no purchase within an hour; a late-arriving purchase still retracts them."""
    return replay(AbandonedCarts(Lake(spark, lake_dir)), data_dir, "web_events")


def stream_purchase_matching(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Match purchase events to raw orders as both arrive, flagging missing orders and time or amount mismatches."""
    return replay(
        PurchaseMatching(Lake(spark, lake_dir)), data_dir, "web_events", "raw_orders"
    )
