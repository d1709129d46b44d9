"""Silver layer: one cleaned, typed row per business key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.decimals import zero_if_null
from tillhouse.functions.times import utc_date
from tillhouse.operators.picks import first_per_key
from tillhouse.sources.schemas import ORDER, ORDER_ITEM, PRODUCT, STOCK_COUNT, WEB_EVENT


@dataclass(frozen=True)
class SilverModel:
    """Defines how a raw table is deduplicated, validated and transformed into a silver table.

    Deduplication keeps the row with the highest `version` per `key` (SQL expressions, nulls lowest).
    Validation `rules` run afterwards, so a key whose latest row is invalid is dropped rather than
    falling back to an older row. With `keeps_first`, the lowest version is kept instead (nulls last).
    """

    source: str
    key: str
    version: tuple[str, ...]
    rules: tuple[str, ...]
    shape: Callable[[DataFrame], DataFrame]
    keeps_first: bool = False

    def version_columns(self) -> list[Column]:
        """Return the version expressions as columns, most significant first."""
        return [F.expr(expr) for expr in self.version]

    def order(self) -> list[Column]:
        """Return the deduplication sort order, which ranks the row to keep first."""
        return [
            col.asc_nulls_last() if self.keeps_first else col.desc()
            for col in self.version_columns()
        ]

    def newest(self, raw_df: DataFrame) -> DataFrame:
        """Deduplicate to one row per key, without validating."""
        return first_per_key(raw_df, [self.key], self.order())

    def is_valid(self) -> Column:
        """Return a predicate for rows that pass all rules. It can be null if a rule evaluates to null."""
        return F.expr(" AND ".join(self.rules) or "true")

    def broken_rules(self) -> Column:
        """Return an array column with the SQL text of each rule that the row fails."""
        violations = (
            F.when(~F.expr(rule).eqNullSafe(True), rule) for rule in self.rules
        )
        return F.array_compact(F.array(*violations).cast("array<string>"))

    def clean(self, deduplicated_df: DataFrame) -> DataFrame:
        """Drop invalid rows from deduplicated input and transform the rest to the silver schema."""
        return self.shape(deduplicated_df.filter(self.is_valid()))

    def build(self, raw_df: DataFrame) -> DataFrame:
        """Build the silver table from a raw table."""
        return self.clean(self.newest(raw_df))


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: zero_if_null(name).cast(dtypes[name]) for name in columns}
    )


def with_order_flags(orders: DataFrame) -> DataFrame:
    """Add the UTC order_date, is_completed and is_cancelled."""
    return orders.withColumns(
        {
            "order_date": utc_date("created_at"),
            "is_completed": F.col("status").eqNullSafe("delivered"),
            "is_cancelled": F.col("status").eqNullSafe("cancelled"),
        }
    )


def _transform_orders(orders: DataFrame) -> DataFrame:
    amount_cols = ("subtotal", "discount_amount", "tax_amount", "shipping_amount")
    return with_order_flags(_fill_nulls_with_zero(orders.select(*ORDER), *amount_cols))


def _transform_order_items(items: DataFrame) -> DataFrame:
    return items.select(*ORDER_ITEM)


def _transform_products(products: DataFrame) -> DataFrame:
    return _fill_nulls_with_zero(products, "rating", "rating_count").select(
        *PRODUCT, "created_at"
    )


def clean_stock_counts(counts: DataFrame) -> DataFrame:
    """Set missing and negative stock to 0, and flag the counts that were negative."""
    quantity = zero_if_null("quantity_on_hand")
    cleaned_cols = {
        "had_negative_quantity": quantity < 0,
        "quantity_on_hand": F.greatest(quantity, F.lit(0)),
    }
    return _fill_nulls_with_zero(counts, "reorder_point").withColumns(cleaned_cols)


def _transform_inventory(counts: DataFrame) -> DataFrame:
    return clean_stock_counts(counts.select(*STOCK_COUNT))


# A null timestamp ranks as the latest version for orders, items and products, but as the oldest for stock counts.
ORDERS = SilverModel(
    source="raw_orders",
    key="order_id",
    version=("updated_at IS NULL", "updated_at", "ingested_at"),
    rules=("total_amount > 0",),
    shape=_transform_orders,
)
ORDER_ITEMS = SilverModel(
    source="raw_order_items",
    key="item_id",
    version=("created_at IS NULL", "created_at", "ingested_at"),
    rules=("quantity > 0", "unit_price > 0"),
    shape=_transform_order_items,
)
PRODUCTS = SilverModel(
    source="raw_products",
    key="product_id",
    version=("created_at IS NULL", "created_at", "ingested_at"),
    rules=("price > 0",),
    shape=_transform_products,
)
INVENTORY = SilverModel(
    source="raw_inventory",
    key="sku_id",
    version=("last_count_date", "file_date", "line_id"),
    rules=(),
    shape=_transform_inventory,
)
EVENTS = SilverModel(
    source="events",
    key="event_id",
    version=("event_time", "session_id", "event_type"),
    rules=(),
    shape=lambda events: events.select(*WEB_EVENT),
    keeps_first=True,
)

# The models that are built from a raw table.
SILVER_MODELS = {
    "stg_orders": ORDERS,
    "stg_order_items": ORDER_ITEMS,
    "stg_products": PRODUCTS,
    "stg_inventory": INVENTORY,
}
