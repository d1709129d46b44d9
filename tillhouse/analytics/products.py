"""Product analytics: ABC classification, markdowns, and demand versus stock."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import MONEY, money_sum, zero_if_null, percent
from tillhouse.functions.times import utc_midnight
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import as_of_interval_join, with_running_aggregates
from tillhouse.operators.picks import first_per_key
from tillhouse.session import checkpoint

# A product qualifies for a class if higher-revenue products account for less than this share of revenue.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def product_abc_classes(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Classify sold products as A, B or C by cumulative revenue share. Ties get the same share and class."""
    sales = Warehouse(spark, data_dir, lake_dir).product_sales()
    products = checkpoint(
        sales.groupBy("product_id").agg(money_sum("line_total").alias("revenue"))
    )
    total = F.lit(products.agg(money_sum("revenue")).first()[0])
    revenue_groups = products.groupBy("revenue").agg(money_sum("revenue").alias("held"))
    revenue_groups = with_running_aggregates(
        revenue_groups, [], [F.desc("revenue")], sums={"ahead": F.col("held")}
    )
    prior_sum = F.col("ahead").cast(MONEY)
    cumulative = (prior_sum + F.col("held")).cast(MONEY)
    abc_class = (
        F.when(prior_sum < total * CLASS_A_SHARE, "A")
        .when(prior_sum < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return lookup_join(products, revenue_groups, "revenue").select(
        "product_id",
        "revenue",
        cumulative.alias("cumulative_revenue"),
        percent(cumulative, total).alias("cumulative_share_pct"),
        abc_class.alias("abc_class"),
    )


def price_at_sale(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compare the price paid with the list price in effect at order time, by product and month.

    An item counts as priced if a product version existed at order time and its price is positive.
    """
    warehouse = Warehouse(spark, data_dir, lake_dir)
    sales = warehouse.product_sales().filter("ordered_at IS NOT NULL")
    sales = sales.select(
        "product_id",
        F.col("ordered_at").alias("at"),
        "order_date",
        "quantity",
        "line_total",
    )
    updates = (
        warehouse.table("raw_products")
        .filter("updated_at IS NOT NULL")
        .withColumnRenamed("updated_at", "at")
    )
    versions = first_per_key(
        updates, ["product_id", "at"], [F.desc("ingested_at")]
    ).select("product_id", "at", "price")
    is_priced = F.col("version.price") > 0
    return (
        as_of_interval_join(sales, versions, ["product_id"], "at")
        .groupBy("product_id", F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(is_priced).alias("priced_items"),
            money_sum(
                F.when(is_priced, F.col("quantity") * F.col("version.price"))
            ).alias("list_revenue"),
            money_sum(F.when(is_priced, F.col("line_total"))).alias("paid_revenue"),
        )
        .withColumn(
            "markdown_pct",
            percent(
                F.col("list_revenue") - F.col("paid_revenue"), F.col("list_revenue")
            ),
        )
    )


def product_demand_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Summarize recent browsing, sales and stock per product, flagging out-of-stock products with demand."""
    warehouse = Warehouse(spark, data_dir, lake_dir)
    start_date = as_of - timedelta(days)
    event_type = F.col("event_type")
    engagement = (
        warehouse.table("web_events")
        .filter(F.col("event_time") >= utc_midnight(F.lit(start_date)))
        .filter(event_type.isin("product_view", "add_to_cart"))
        .select("product_id", "session_id", "event_type")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count_if(event_type == "product_view").alias("view_sessions"),
            F.count_if(event_type == "add_to_cart").alias("cart_sessions"),
        )
    )
    sales = (
        warehouse.sales(since=start_date)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_sold"),
            money_sum("line_total").alias("revenue"),
        )
    )
    stock = (
        warehouse.table("stg_inventory")
        .groupBy("product_id")
        .agg(F.sum("quantity_on_hand").alias("units_on_hand"))
    )
    overview = warehouse.table("stg_products")
    for product_metrics in (engagement, sales, stock):
        overview = overview.join(product_metrics, "product_id", "left")
    views = zero_if_null("view_sessions")
    carts = zero_if_null("cart_sessions")
    on_hand = zero_if_null("units_on_hand")
    return overview.select(
        "product_id",
        "category",
        views.alias("view_sessions"),
        carts.alias("cart_sessions"),
        percent(carts, views).alias("cart_rate_pct"),
        zero_if_null("units_sold").alias("units_sold"),
        zero_if_null("revenue").alias("revenue"),
        on_hand.alias("units_on_hand"),
        ((carts > 0) & (on_hand == 0)).alias("wanted_but_out"),
    )
