"""Full-refresh jobs that each rebuild one silver or gold table and return its rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import AS_OF
from tillhouse.models.warehouse import Warehouse


def stg_orders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver orders: keep each order's latest version if its total is positive, and add date and flag columns."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("stg_orders")


def stg_order_items(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver order items: keep each item's latest version if its quantity and price are positive."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("stg_order_items")


def stg_products(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver catalog: keep each product's latest version if it has a price. Missing ratings default to 0."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("stg_products")


def stg_inventory(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild silver inventory: keep each SKU's latest stock count. Negative quantities are set to 0 and flagged."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("stg_inventory")


def mart_daily_revenue(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild daily revenue, with order counts, growth and a rolling average over the last seven days that had orders."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("mart_daily_revenue")


def mart_category_performance(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild sales per day and category, with each category's share of daily revenue."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("mart_category_performance")


def mart_inventory_health(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Rebuild stock status and days of stock per SKU, based on sales in the 30 days before `as_of`."""
    return Warehouse(spark, data_dir, lake_dir, as_of).rebuild("mart_inventory_health")


def mart_top_products(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the all-time sales of every product, ranked by revenue and by units."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("mart_top_products")


def mart_funnel_daily(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily conversion funnel of clickstream sessions."""
    return Warehouse(spark, data_dir, lake_dir).rebuild("mart_funnel_daily")
