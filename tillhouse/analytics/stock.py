"""Reorder suggestions for low-stock and out-of-stock SKUs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import zero_if_null
from tillhouse.models.gold import OVERSTOCK_FACTOR, needs_stock_alert
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join


def reorder_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    cover_days: int = 14,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Compute the units each low or out-of-stock SKU needs to stay at its reorder point for `cover_days` days.

    A product's sales rate is split evenly among its SKUs. `spare_elsewhere` is the overstock in
    the product's other SKUs, which could be transferred instead of purchased.
    """
    warehouse = Warehouse(spark, data_dir, lake_dir, as_of)
    on_hand = F.col("quantity_on_hand")
    reorder_point = F.col("reorder_point").cast("bigint")
    overstock = F.greatest(on_hand - OVERSTOCK_FACTOR * reorder_point, F.lit(0))
    product_stock = (
        warehouse.table("stg_inventory")
        .groupBy("product_id")
        .agg(F.count("*").alias("skus"), F.sum(overstock).alias("spare_elsewhere"))
    )
    expected_sales = zero_if_null(
        F.ceil(F.col("avg_daily_units_sold") * cover_days / F.col("skus"))
    )
    low_stock = lookup_join(
        warehouse.table("mart_inventory_health").filter(needs_stock_alert()),
        product_stock,
        "product_id",
        "left",
    )
    return low_stock.select(
        "supplier_code",
        "sku_id",
        "product_id",
        "warehouse_id",
        "quantity_on_hand",
        (reorder_point + expected_sales - on_hand).cast("bigint").alias("units_needed"),
        zero_if_null("spare_elsewhere").alias("spare_elsewhere"),
    ).filter("units_needed > 0")
