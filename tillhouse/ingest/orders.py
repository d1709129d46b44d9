"""Incremental extract of orders and order items."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, from_micros, scheduled_time, wall_clock
from tillhouse.monitoring.ledger import Run, RunLedger
from tillhouse.monitoring.watermarks import DEFAULT_LOOKBACK, Watermarks
from tillhouse.operators.frames import to_struct_type
from tillhouse.operators.joins import lookup_join, null_safe_semi_join
from tillhouse.quality import contracts
from tillhouse.quality.log import QualityLog
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources import database
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import CUSTOMER, ORDER, ORDER_ITEM, RAW_TABLES, to_ddl

SOURCE, LATE_SOURCE = "orders", "late_orders"
# Bronze keeps ingested_at, which silver uses to break ties between versions with the same updated_at.
BRONZE_COLUMNS = {
    "orders": RAW_TABLES["raw_orders"]
    | {"customer_email": "string", "customer_segment": "string"},
    "order_items": RAW_TABLES["raw_order_items"],
}
_LOAD_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class Shop:
    """The three shop database tables that the extract reads, from files or over JDBC.

    They contain every row that had landed by `read_at`. For a database source, `related` pushes
    the watermark filter down, fetching only the rows related to orders updated after it.
    """

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    read_at: datetime = field(default_factory=wall_clock)
    related: Callable[[datetime], dict[str, DataFrame]] = lambda watermark: {}

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Shop":
        """Read the shop data from the raw tables populated by its hourly loads."""
        read_at = wall_clock()
        tables = [
            read_raw(spark, data_dir, name)
            for name in ("raw_orders", "raw_order_items", "raw_customers")
        ]
        return cls(*tables, read_at)

    @classmethod
    def from_database(
        cls,
        spark: SparkSession,
        url: str,
        schema: str = "source_data",
        **properties: str,
    ) -> "Shop":
        """Read the current shop tables over JDBC. `properties`, such as the user, are passed to the connection."""
        read_at = wall_clock()

        def read(
            table: str, key: str, columns: dict[str, str], where: str | None = None
        ) -> DataFrame:
            name = f"{schema}.{table}"
            df = database.read_table(
                spark,
                url,
                name,
                key,
                to_ddl(columns),
                where=where,
                properties=properties,
            )
            return df.withColumn("ingested_at", F.lit(read_at))

        def read_related(watermark: datetime) -> dict[str, DataFrame]:
            from_clause = (
                f"FROM {schema}.orders WHERE updated_at > '{watermark.isoformat()}'"
            )
            return {
                "orders": orders.filter(F.col("updated_at") > watermark),
                "items": read(
                    "order_items",
                    "item_id",
                    ORDER_ITEM,
                    f"order_id IN (SELECT order_id {from_clause})",
                ),
                "customers": read(
                    "customers",
                    "customer_id",
                    CUSTOMER,
                    f"customer_id IN (SELECT customer_id {from_clause})",
                ),
            }

        # JDBC partitions are read at different times. Exclude updates after read_at so that one
        # partition cannot advance the watermark past updates that another missed.
        within_cutoff = F.col("updated_at").isNull() | (F.col("updated_at") <= read_at)
        orders = read("orders", "order_id", ORDER).filter(within_cutoff)
        return cls(
            orders=orders,
            items=read("order_items", "item_id", ORDER_ITEM),
            customers=read("customers", "customer_id", CUSTOMER),
            read_at=read_at,
            related=read_related,
        )

    def as_seen_at(self, cutoff: datetime) -> "Shop":
        """Return a point-in-time view that excludes orders and items ingested after `cutoff`."""
        has_landed = F.col("ingested_at") <= cutoff
        return replace(
            self,
            orders=self.orders.filter(has_landed),
            items=self.items.filter(has_landed),
            read_at=cutoff,
        )

    def past(self, watermark: datetime) -> "Shop":
        """Checkpoint orders updated after `watermark`, with their items and customers, for reuse across runs."""
        orders = checkpoint(self.orders.filter(F.col("updated_at") > watermark))
        items, customers = run_concurrently(
            orders.sparkSession,
            lambda: checkpoint(
                null_safe_semi_join(self.items, orders.select("order_id"))
            ),
            lambda: checkpoint(
                null_safe_semi_join(self.customers, orders.select("customer_id"))
            ),
        )
        return Shop(orders, items, customers, self.read_at)


@dataclass(frozen=True)
class ExtractResult:
    """The watermarks before and after an extract run, and the number of rows it wrote."""

    watermark_from: datetime
    watermark_to: datetime
    orders: int = 0
    items: int = 0


class OrdersExtract:
    """Copies the orders that changed since the watermark, and all their items, to bronze.

    The watermark advances only after both writes, and each load is named after its starting
    watermark. Retries are therefore idempotent: an interrupted run is repeated in full and
    overwrites its own rows in the date partition of its first attempt.
    """

    def __init__(self, lake: Lake, bronze: Bronze | None = None):
        self.bronze = bronze or Bronze(lake)
        self.ledger = RunLedger(lake)
        self.watermarks = Watermarks(lake)
        self.quality_log = QualityLog(lake)

    def resume_from(self, run_log: DataFrame) -> None:
        """Restore the watermark from a run log, unless a later one is already stored."""
        self.watermarks.apply(run_log.filter(F.col("source_name") == SOURCE))

    def run(self, shop: Shop, run_date: date) -> ExtractResult:
        """Copy orders updated after the watermark, then advance it to the latest `updated_at` copied."""
        with self.ledger.run(SOURCE, run_date) as run:
            state = self.watermarks.find(SOURCE)
            load_id = (
                f"since-{state.last_watermark:{_LOAD_TIME_FORMAT}}"
                if state
                else "first"
            )
            day = self.bronze.day_of("orders", load_id) or run_date
            watermark = (
                state.last_watermark
                if state
                else scheduled_time(day) - DEFAULT_LOOKBACK
            )
            shop = replace(shop, **shop.related(watermark))
            (max_updated_at, items_written), max_ingested_at = run_concurrently(
                shop.orders.sparkSession,
                lambda: self._copy(
                    shop, F.col("updated_at") > watermark, run, day, load_id
                ),
                lambda: _get_max_timestamp(shop.orders, "ingested_at"),
            )
            if max_updated_at:
                self.watermarks.update(
                    SOURCE, max_updated_at, shop.read_at, max_ingested_at
                )
            return ExtractResult(
                watermark, max_updated_at or watermark, run.rows_written, items_written
            )

    def sweep(self, shop: Shop, run_date: date) -> None:
        """Copy late-arriving orders that `run` skips: those ingested since the last run but behind its watermark.

        This does not change the watermark and must be called before `run`, which advances it.
        A database source has no ingestion timestamps, so everything behind the watermark is copied.
        """
        with self.ledger.run(LATE_SOURCE, run_date) as run:
            if state := self.watermarks.find(SOURCE):
                behind_watermark = F.col("updated_at").isNull() | (
                    F.col("updated_at") <= state.last_watermark
                )
                is_late = behind_watermark & (F.col("ingested_at") > state.landed_by)
                load_id = f"late-{state.landed_by:{_LOAD_TIME_FORMAT}}"
                self._copy(
                    shop,
                    is_late,
                    run,
                    self.bronze.day_of("orders", load_id) or run_date,
                    load_id,
                )

    def stored(self, source: str, run_date: date | None = None) -> DataFrame:
        """Read the rows that extracts wrote to the bronze source "orders" or "order_items"."""
        return self.bronze.read(
            source, to_struct_type(to_ddl(BRONZE_COLUMNS[source])), run_date
        ).filter("_run_date IS NOT NULL")

    def _copy(
        self, shop: Shop, condition: Column, run: Run, day: date, load_id: str
    ) -> tuple[datetime | None, int]:
        """Write orders matching `condition`, then their items; return the latest `updated_at` and the item count.

        Counts and validation use the written data, so concurrent source changes do not affect them.
        """
        changed = shop.orders.filter(condition)
        customers = shop.customers.selectExpr(
            "customer_id", "email AS customer_email", "segment AS customer_segment"
        )
        orders = lookup_join(changed, customers, "customer_id").select(
            *BRONZE_COLUMNS["orders"]
        )
        orders = self.bronze.write("orders", orders, day, load_id)
        order_count, max_updated_micros = orders.agg(
            F.count("*"), F.unix_micros(F.max("updated_at"))
        ).first()
        if not order_count:
            return None, 0

        items = null_safe_semi_join(
            shop.items, changed.select("order_id").dropna()
        ).select(*BRONZE_COLUMNS["order_items"])
        items_written, _ = run_concurrently(
            orders.sparkSession,
            lambda: self.bronze.write("order_items", items, day, load_id).count(),
            lambda: contracts.validate(
                orders,
                contracts.ORDERS,
                self.quality_log,
                run.run_id,
                batch=["ingested_at"],
            ),
        )
        run.rows_extracted = run.rows_written = order_count
        return (
            None if max_updated_micros is None else from_micros(max_updated_micros)
        ), items_written


def _get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    micros = df.agg(F.unix_micros(F.max(timestamp_col))).first()[0]
    return None if micros is None else from_micros(micros)


def run_orders_extract(lake: Lake, data_dir: str, run_date: date) -> OrdersExtract:
    """Extract from the raw tables, resuming from the watermark in their run log."""
    extract = OrdersExtract(lake)
    extract.resume_from(read_raw(lake.spark, data_dir, "run_log"))
    extract.run(Shop.from_folder(lake.spark, data_dir), run_date)
    return extract


def extract_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Extract known customers' orders that changed since the watermark; return the day's bronze orders."""
    extract = run_orders_extract(Lake(spark, lake_dir), data_dir, run_date)
    return extract.stored("orders", run_date).drop("ingested_at")


def extract_order_items(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the orders extract and return the day's bronze items: all items of every order that changed."""
    extract = run_orders_extract(Lake(spark, lake_dir), data_dir, run_date)
    return extract.stored("order_items", run_date).drop("ingested_at")
