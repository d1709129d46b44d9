"""Access to raw, silver and gold tables by name."""

from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import AS_OF
from tillhouse.models import gold
from tillhouse.models.merged import BRONZE_FEEDS, IncrementalSilverTable
from tillhouse.models.silver import SILVER_MODELS
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import RAW_TABLES

GOLD_MODELS: dict[str, Callable[["Warehouse"], DataFrame]] = {
    "mart_daily_revenue": lambda w: gold.daily_revenue(w.table("stg_orders")),
    "mart_category_performance": lambda w: gold.category_performance(
        w.product_days(), w.table("stg_products")
    ),
    "mart_inventory_health": lambda w: gold.inventory_health(
        w.table("stg_inventory"),
        w.product_days(since=w.as_of - timedelta(gold.SALES_RATE_DAYS)),
    ),
    "mart_top_products": lambda w: gold.top_products(
        w.sales_per_product(), w.table("stg_products")
    ),
    "mart_funnel_daily": lambda w: gold.funnel_daily(
        w.table("stg_events" if w.holds("stg_events") else "web_events")
    ),
}

# Marts built on the silver tables and rebuilt by the scheduled runs.
SALES_MARTS = (
    "mart_daily_revenue",
    "mart_category_performance",
    "mart_inventory_health",
    "mart_top_products",
)
# Marts whose rows depend on the as-of date.
_DATE_DEPENDENT_MODELS = ("mart_inventory_health",)
_SILVER_GATE = "pipeline_meta.silver_gate"


class SilverNotValidatedError(Exception):
    """Raised when the lake's silver tables have not passed validation and must not be used downstream."""


def _qualified_table_name(model_name: str) -> str:
    return (
        f"silver.{model_name}" if model_name in BRONZE_FEEDS else f"gold.{model_name}"
    )


class Warehouse:
    """Resolves a shop's tables: raw tables in `data_dir`, if given, and derived tables in the lake at `lake_dir`.

    A silver or gold table is read from the lake if it is materialized and otherwise derived from
    its inputs, so every report can also run on raw tables alone. Without `lake_dir`, writes go to
    a new temporary lake. A date-dependent mart materialized for a different `as_of` is treated as missing.
    Reading silver while a daily run blocks it for validation raises an error, unless `to_inspect` is set.

    Joining items to orders is the largest shuffle of any mart. A job that derives several marts
    should set `share_sales` to compute the join once and reuse the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        lake_dir: str | None = None,
        as_of: date = AS_OF,
        *,
        share_sales: bool = False,
        to_inspect: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.lake_dir = lake_dir
        self.as_of = as_of
        self._rebuilt: dict[str, DataFrame] = {}
        self._share_sales = share_sales
        self._to_inspect = to_inspect
        self._shared_days: DataFrame | None = None
        self._sharing = Lock()

    @cached_property
    def lake(self) -> Lake:
        """The lake that stores the derived tables."""
        return Lake(self.spark, self.lake_dir)

    def holds(self, name: str) -> bool:
        """Return whether a silver or gold table is already materialized."""
        return name in self._rebuilt or bool(self._record(name))

    def table(self, name: str) -> DataFrame:
        """Return a raw, silver or gold table by name."""
        if name in RAW_TABLES:
            return read_raw(self.spark, self.data_dir, name)
        if name in self._rebuilt:
            return self._rebuilt[name]
        if name in SILVER_MODELS and self.lake_dir and not self._to_inspect:
            if run_date := self.lake.register(_SILVER_GATE).get().get("held_by"):
                raise SilverNotValidatedError(
                    f"silver has not passed its tests; resume the daily run of {run_date}"
                )
        metadata = self._record(name)
        if metadata.get("merged"):
            return IncrementalSilverTable(self.lake, name).read()
        return (
            self.lake.read(_qualified_table_name(name))
            if metadata
            else self._derive(name)
        )

    def hold_silver(self, blocked: bool) -> None:
        """Block other jobs from reading silver while validation is pending, or unblock them."""
        self.lake.register(_SILVER_GATE).put(
            {"held_by": self.as_of if blocked else None}
        )

    def sales(self, since: date | None = None) -> DataFrame:
        """Return the silver items of non-cancelled orders, optionally only those ordered on or after `since`."""
        return gold.sales(
            self.table("stg_order_items"), self.table("stg_orders"), since
        )

    def product_sales(self) -> DataFrame:
        """Return sales with a non-null product_id."""
        return self.sales().filter("product_id IS NOT NULL")

    def product_days(self, since: date | None = None) -> DataFrame:
        """Aggregate sales by product and order date, optionally only for dates on or after `since`."""
        if not self._share_sales:
            return gold.aggregate_sales(self.sales(since), "product_id", "order_date")
        with self._sharing:
            if self._shared_days is None:
                self._shared_days = checkpoint(
                    gold.aggregate_sales(self.sales(), "product_id", "order_date")
                )
            daily_sales = self._shared_days
        return (
            daily_sales.filter(daily_sales["order_date"] >= since)
            if since
            else daily_sales
        )

    def sales_per_product(self) -> DataFrame:
        """Aggregate sales by product, or by product and order date when `share_sales` is set."""
        return (
            self.product_days()
            if self._share_sales
            else gold.aggregate_sales(self.sales(), "product_id")
        )

    def rebuild(self, name: str, run_at: datetime | None = None) -> DataFrame:
        """Recompute a silver or gold table, overwrite it in the lake and return the stored rows."""
        self._rebuilt[name] = self.lake.replace(
            _qualified_table_name(name), self._derive(name), run_at, as_of=self.as_of
        )
        if name in SILVER_MODELS:
            self._shared_days = None
        return self._rebuilt[name]

    def _record(self, name: str) -> dict:
        metadata = (
            self.lake.register(_qualified_table_name(name)).get()
            if self.lake_dir
            else {}
        )
        return (
            {}
            if name in _DATE_DEPENDENT_MODELS
            and metadata.get("as_of") != str(self.as_of)
            else metadata
        )

    def _derive(self, name: str) -> DataFrame:
        if name in SILVER_MODELS:
            model = SILVER_MODELS[name]
            return model.build(self.table(model.source))
        return GOLD_MODELS[name](self)
