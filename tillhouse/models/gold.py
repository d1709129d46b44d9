"""Gold layer: transformations that build the marts from the silver tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.decimals import MONEY, money_sum, zero_if_null, percent, ratio
from tillhouse.functions.times import utc_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_count_above
from tillhouse.session import checkpoint
from tillhouse.sources.schemas import STOCK_COUNT

ROLLING_WINDOW_ROWS = 7
SALES_RATE_DAYS = 30
OVERSTOCK_FACTOR = 3
STOCK_STATUSES = ("out_of_stock", "low_stock", "healthy", "overstock")

DAILY_TOTALS_SCHEMA = (
    f"date date, order_count bigint, total_revenue {MONEY}, "
    f"cancelled_orders bigint, completed_orders bigint, completed_revenue {MONEY}"
)

# Each funnel column counts the sessions that have an event of this type.
FUNNEL_COUNTS = {
    "page_views": "page_view",
    "product_views": "product_view",
    "add_to_carts": "add_to_cart",
    "checkouts": "checkout_start",
    "purchases": "purchase_complete",
}


def sales(items: DataFrame, orders: DataFrame, since: date | None = None) -> DataFrame:
    """Return the line items of non-cancelled orders, enriched with customer_id, order_date and ordered_at.

    If `since` is given, only orders on or after that date are included.
    """
    eligible_orders = orders.filter(~F.col("is_cancelled")).withColumnRenamed(
        "created_at", "ordered_at"
    )
    if since:
        eligible_orders = eligible_orders.filter(F.col("order_date") >= since)
    return lookup_join(
        items,
        eligible_orders.select("order_id", "customer_id", "order_date", "ordered_at"),
        "order_id",
    )


def aggregate_sales(line_items: DataFrame, *grain: str) -> DataFrame:
    """Aggregate sales by product_id, or by product_id and order_date. The marts need no finer item detail.

    Each order has a single date, so even the distinct `orders` count is additive across a product's days.
    """
    return line_items.groupBy(*grain).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("items"),
        F.sum("quantity").alias("units"),
        money_sum("line_total").alias("revenue"),
        money_sum("unit_price").alias("unit_prices"),
    )


def order_metric_columns() -> dict[str, Column]:
    """Return expressions for a silver order's contribution to each daily total."""
    return {
        "order_count": F.lit(1),
        "total_revenue": F.col("total_amount"),
        "cancelled_orders": F.col("is_cancelled").cast("int"),
        "completed_orders": F.col("is_completed").cast("int"),
        "completed_revenue": F.when(
            F.col("is_completed"), F.col("total_amount")
        ).otherwise(0),
    }


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per day, including cancelled orders, and apply `with_trend_metrics`."""
    agg_exprs = (
        F.sum(metric).alias(name) for name, metric in order_metric_columns().items()
    )
    return with_trend_metrics(
        orders.groupBy(F.col("order_date").alias("date")).agg(*agg_exprs)
    )


def with_trend_metrics(daily_totals: DataFrame) -> DataFrame:
    """Add average order value, rolling average revenue and revenue growth to daily totals.

    The rolling average spans days that have orders, not calendar days. The window is
    unpartitioned because the input is small, with only one row per day.
    """
    date_window = Window.orderBy(F.asc_nulls_last("date"))
    rolling_window = date_window.rowsBetween(1 - ROLLING_WINDOW_ROWS, 0)
    revenue = F.col("total_revenue").cast(MONEY)
    prev_revenue = F.lag(revenue).over(date_window)
    return daily_totals.select(
        "date",
        "order_count",
        revenue.alias("total_revenue"),
        ratio(revenue, F.col("order_count")).alias("avg_order_value"),
        "cancelled_orders",
        "completed_orders",
        F.col("completed_revenue").cast(MONEY),
        ratio(
            F.sum(revenue).over(rolling_window), F.count("*").over(rolling_window)
        ).alias("revenue_7day_avg"),
        prev_revenue.alias("prev_day_revenue"),
        percent(revenue - prev_revenue, prev_revenue).alias("revenue_growth_pct"),
    )


def categories(products: DataFrame) -> DataFrame:
    """Return the product-to-category lookup, excluding null categories."""
    return products.filter(F.col("category").isNotNull()).select(
        "product_id", "category"
    )


def category_performance(
    daily_product_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by day and category, with each category's share of daily revenue. order_count counts line items."""
    day_total = F.sum("revenue").over(Window.partitionBy("date"))
    return (
        lookup_join(daily_product_sales, categories(products), "product_id")
        .groupBy(F.col("order_date").alias("date"), "category")
        .agg(
            F.sum("items").alias("order_count"),
            F.sum("units").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("revenue_share_pct", percent(F.col("revenue"), day_total))
    )


def avg_daily_units_sold() -> Column:
    """Return an aggregate expression that averages a product's daily units sold, counting only days with sales."""
    return ratio(F.sum("units"), F.count("*")).alias("avg_daily_units_sold")


def with_stock_status(stock: DataFrame) -> DataFrame:
    """Add days_of_stock and status_flag to stock counts that already have an avg_daily_units_sold column."""
    quantity = F.col("quantity_on_hand")
    reorder_point = F.col("reorder_point").cast("bigint")
    status = (
        F.when(quantity == 0, "out_of_stock")
        .when(quantity < reorder_point, "low_stock")
        .when(quantity > OVERSTOCK_FACTOR * reorder_point, "overstock")
        .otherwise("healthy")
    )
    sales_rate = zero_if_null("avg_daily_units_sold").cast(MONEY)
    return stock.withColumns(
        {
            "avg_daily_units_sold": sales_rate,
            "days_of_stock": ratio(quantity, sales_rate, scale=1),
            "status_flag": status,
        }
    )


def needs_stock_alert(status_col: str = "status_flag") -> Column:
    """Return a predicate that is true for out-of-stock and low-stock SKUs."""
    return F.col(status_col).isin("out_of_stock", "low_stock")


def inventory_health(inventory: DataFrame, recent_daily_sales: DataFrame) -> DataFrame:
    """Return each SKU's stock status and days of stock at the product's recent sales rate."""
    sales_rates = recent_daily_sales.groupBy("product_id").agg(avg_daily_units_sold())
    return with_stock_status(
        lookup_join(inventory, sales_rates, "product_id", "left")
    ).select(
        *STOCK_COUNT,
        "avg_daily_units_sold",
        "days_of_stock",
        "status_flag",
        "had_negative_quantity",
    )


def product_totals(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return all-time sales per product, joined to the catalog. The average price is per line item, not per unit."""
    totals = product_sales.groupBy("product_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("units").alias("units_sold"),
        money_sum("revenue").alias("total_revenue"),
        ratio(money_sum("unit_prices"), F.sum("items")).alias("avg_selling_price"),
    )
    return totals.join(products, "product_id", "left").select(
        "product_id",
        F.col("title").alias("product_name"),
        "category",
        "order_count",
        "units_sold",
        "total_revenue",
        "avg_selling_price",
        F.col("price").alias("list_price"),
    )


def top_products(product_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank every product with sales by revenue and by units. Ties share a rank and leave a gap, as in SQL RANK."""
    totals = checkpoint(product_totals(product_sales, products))
    ranked = with_count_above(
        totals, {"by_revenue": F.col("total_revenue"), "by_units": F.col("units_sold")}
    )
    return ranked.selectExpr(
        "by_revenue + 1 AS rank", *totals.columns, "by_units + 1 AS units_rank"
    )


def funnel_daily(events: DataFrame) -> DataFrame:
    """Count sessions by start date, and how many of them reached each funnel step."""
    step_flags = (
        F.bool_or(F.col("event_type") == event_type).alias(name)
        for name, event_type in FUNNEL_COUNTS.items()
    )
    return (
        events.groupBy("session_id")
        .agg(utc_date(F.min("event_time")).alias("date"), *step_flags)
        .groupBy("date")
        .agg(
            F.count("*").alias("sessions"),
            *(F.count_if(name).alias(name) for name in FUNNEL_COUNTS),
        )
        .withColumn("cvr_pct", percent(F.col("purchases"), F.col("sessions")))
        .withColumn(
            "cart_rate_pct", percent(F.col("add_to_carts"), F.col("product_views"))
        )
    )
