"""Replica tables and aggregates maintained from the shop database's change data capture (CDC) feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.decimals import MONEY, money_sum
from tillhouse.functions.parsing import parse_text
from tillhouse.models import gold
from tillhouse.models.incremental import apply_order_changes
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join, null_safe_semi_join
from tillhouse.session import cached, checkpoint, run_concurrently
from tillhouse.sources import change_feed
from tillhouse.sources.change_feed import CUSTOMERS, DELETE, ORDER_ITEMS, ORDERS, Topic
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import to_ddl
from tillhouse.sources.tables import VersionedTable
from tillhouse.streaming.filing import (
    PARTITION_DAY_COLUMN,
    with_partition_day,
    isin_numbers,
    split_rows_and_partition_days,
)
from tillhouse.streaming.job import StreamJob
from tillhouse.streaming.replay import replay

UNKNOWN_SEGMENT = "unknown"


def _line_total() -> Column:
    return (F.col("quantity") * F.col("unit_price")).cast(MONEY)


class CdcReplicator(StreamJob):
    """Maintains a replica of each topic's table, keeping the change with the highest LSN per key.

    Deleted keys are kept as tombstones so that an older, late-arriving change cannot restore them.
    Batches are append-only and never read existing data. `day` names a numeric column that a subclass
    adds to each message; it is stored with the row and used as the table's sort column.
    """

    def __init__(self, lake: Lake, name: str, *topics: Topic, day: str | None = None):
        super().__init__(lake, name)
        self.topics = topics
        self._carried = {"lsn": "bigint", "message_id": "bigint", "deleted": "boolean"}
        if day:
            self._carried[day] = "bigint"
        latest_first = [F.desc("lsn"), F.desc("message_id")]
        self.tables = {
            topic.table: self.newest_rows(
                topic.table,
                [topic.key],
                to_ddl(topic.columns | self._carried),
                latest_first,
                day,
            )
            for topic in topics
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = change_feed.parse_messages(stream_df, *self.topics).drop("before")
        malformed_payload = F.when(~F.col("is_change"), F.col("payload"))
        return parsed_df.withColumns(
            {"payload": malformed_payload, "deleted": F.col("op") == DELETE}
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_changes(topic: Topic) -> None:
            changes_df = batch_df.filter(
                F.col("is_change") & (F.col("topic") == topic.name)
            )
            self.tables[topic.table].append(
                batch_id, changes_df.select(*topic.row(), *self._carried)
            )

        quarantine = partial(
            self.lake.set_aside,
            self.name,
            change_feed.get_malformed_messages(batch_df),
            str(batch_id),
        )
        run_concurrently(
            self.spark,
            quarantine,
            *(partial(append_changes, topic) for topic in self.topics),
        )

    def current(self, topic: Topic, keys: DataFrame | None = None) -> DataFrame:
        """Return the current, non-deleted rows of a topic's table, optionally restricted to `keys`."""
        return (
            self.tables[topic.table]
            .read(keys=keys)
            .filter("NOT deleted")
            .select(*topic.columns, "lsn")
        )

    def result(self) -> DataFrame:
        return self.current(self.topics[0])


class StreamingDailyRevenue(CdcReplicator):
    """Maintains daily totals by retracting an order's previous amounts and adding its new ones on each change.

    Orders are clustered by creation day, so a batch scans only its own orders' days for previous amounts.
    """

    output_mode = "update"

    def __init__(self, lake: Lake):
        super().__init__(lake, "cdc_daily_revenue", ORDERS, day=PARTITION_DAY_COLUMN)
        self.totals = VersionedTable(
            self.folder / "daily_revenue", gold.DAILY_TOTALS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        created_at = parse_text(change_feed.after("created_at"), "timestamp")
        return with_partition_day(
            super().prepare(stream_df), F.col("row_key"), created_at, "received_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        messages_df, partition_days = split_rows_and_partition_days(batch_df)
        super().process(messages_df, batch_id)
        changes_df = self.tables["orders"].changes(
            batch_id, isin_numbers(PARTITION_DAY_COLUMN, partition_days)
        )
        self.totals.write(
            apply_order_changes(self.totals.read(batch_id - 1), changes_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class StreamingCategorySales(CdcReplicator):
    """Maintains sales by category and customer segment from all three topics and the product catalog.

    Each order's contribution to each category is stored. A batch recomputes the contributions of the
    affected orders and applies the delta to the totals. A customer change affects that customer's
    orders only if the segment differs. If the catalog has changed since the previous run,
    orders containing the changed products are recomputed at startup.
    """

    _MEASURES = f"order_count bigint, units_sold bigint, revenue {MONEY}"

    def __init__(self, lake: Lake, products: DataFrame):
        super().__init__(lake, "cdc_category_sales", ORDERS, ORDER_ITEMS, CUSTOMERS)
        self.categories = gold.categories(products)
        dimensions_ddl = "category string, segment string"
        contribution_ddl = (
            f"order_id string, customer_id string, {dimensions_ddl}, {self._MEASURES}"
        )
        self.by_order = self.table(
            "by_order", ["order_id", "category"], contribution_ddl
        )
        self.totals = VersionedTable(
            self.folder / "totals", f"{dimensions_ddl}, {self._MEASURES}"
        )
        self.applied_categories = VersionedTable(
            self.folder / "categories", self.categories.schema
        )
        self._follows_catalog = False

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        if not self._follows_catalog:
            self._follow_catalog()
            self._follows_catalog = True
        return super().start(stream_df, **trigger)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        orders, items, customers = self.tables.values()
        segments_df = (
            customers.commit(batch_id)
            .fillna(UNKNOWN_SEGMENT)
            .selectExpr("customer_id", "segment AS named")
        )
        # An item may have moved between orders, so every order in its stored history is affected.
        affected_dfs = [
            orders.commit(batch_id),
            null_safe_semi_join(
                items.history(batch_id - 1), items.commit(batch_id).select("item_id")
            ),
            items.commit(batch_id),
            lookup_join(self.by_order.history(), segments_df, "customer_id").filter(
                "segment != named"
            ),
        ]
        self._restate(stack(*(df.select("order_id") for df in affected_dfs)))

    def result(self) -> DataFrame:
        return self.totals.read()

    def _follow_catalog(self) -> None:
        if self.applied_categories.versions():
            union_df = self.applied_categories.read().union(self.categories)
            changed_df = checkpoint(
                union_df.groupBy(*union_df.columns)
                .count()
                .filter("count = 1")
                .select("product_id")
            )
            if changed_df.isEmpty():
                return
            self._restate(
                null_safe_semi_join(
                    self.tables["order_items"].history(), changed_df
                ).select("order_id")
            )
        self.applied_categories.write(self.categories)

    def _restate(self, order_ids_df: DataFrame) -> None:
        """Recompute the given orders' contributions from the replica tables, then update the totals. Idempotent."""
        with cached(order_ids_df.distinct()) as affected_df:
            affected_df.count()
            old_df = self.by_order.read(like=affected_df)
            new_df = self._contributions(affected_df)
            self.by_order.replace(self.by_order.next_commit(), old_df, new_df)
        measures = ("order_count", "units_sold", "revenue")
        for commit_id in range(
            max(self.totals.versions(), default=-1) + 1, self.by_order.next_commit()
        ):
            signed_df = stack(
                self.totals.read().withColumn("_sign", F.lit(1)),
                self.by_order.changes(commit_id),
            )
            sums = (
                F.sum(F.col(name) * F.col("_sign")).alias(name) for name in measures
            )
            self.totals.write(
                signed_df.groupBy("category", "segment")
                .agg(*sums)
                .filter("order_count > 0"),
                commit_id,
            )

    def _contributions(self, order_ids_df: DataFrame) -> DataFrame:
        is_valid_sale = (F.col("total_amount") > 0) & ~F.col("status").eqNullSafe(
            "cancelled"
        )
        orders_df = self.current(ORDERS, order_ids_df).filter(is_valid_sale)
        order_history_df = null_safe_semi_join(
            self.tables["orders"].history(), order_ids_df
        )
        customers_df = self.current(CUSTOMERS, order_history_df).select(
            "customer_id", "segment"
        )
        orders_df = lookup_join(orders_df, customers_df, "customer_id", "left").fillna(
            UNKNOWN_SEGMENT, "segment"
        )
        items_df = self.current(
            ORDER_ITEMS,
            null_safe_semi_join(self.tables["order_items"].history(), order_ids_df),
        )
        items_df = items_df.filter("quantity > 0 AND unit_price > 0")
        category_sales_df = (
            lookup_join(items_df, self.categories, "product_id")
            .groupBy("order_id", "category")
            .agg(
                F.sum("quantity").alias("units_sold"),
                money_sum(_line_total()).alias("revenue"),
            )
        )
        return lookup_join(category_sales_df, orders_df, "order_id").withColumn(
            "order_count", F.lit(1)
        )


def _replay_feed(job: CdcReplicator, data_dir: str) -> DataFrame:
    return replay(job, data_dir, "change_feed")


def cdc_apply_orders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a current orders table: snapshot, inserts, updates and deletes."""
    return _replay_feed(
        CdcReplicator(Lake(spark, lake_dir), "cdc_orders", ORDERS), data_dir
    )


def cdc_apply_order_items(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a current order items table and recompute the derived line total."""
    items_df = _replay_feed(
        CdcReplicator(Lake(spark, lake_dir), "cdc_order_items", ORDER_ITEMS), data_dir
    )
    line_total = _line_total().alias("line_total")
    return items_df.select(
        "item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        line_total,
        "created_at",
        "lsn",
    )


def cdc_apply_customers(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Stream the change feed into a current customers table, excluding deleted customers."""
    return _replay_feed(
        CdcReplicator(Lake(spark, lake_dir), "cdc_customers", CUSTOMERS), data_dir
    )


def cdc_daily_revenue(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Maintain daily revenue from the change feed, retracting amounts when orders are updated or deleted."""
    return _replay_feed(StreamingDailyRevenue(Lake(spark, lake_dir)), data_dir)


def cdc_category_sales(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Maintain sales by category and segment, applying cancellations and segment changes retroactively."""
    warehouse = Warehouse(spark, data_dir, lake_dir)
    products_df = checkpoint(
        warehouse.table("stg_products").select("product_id", "category")
    )
    return _replay_feed(StreamingCategorySales(warehouse.lake, products_df), data_dir)
