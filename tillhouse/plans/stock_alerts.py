"""Stock alert pipeline: process landed inventory files through the bronze, silver and gold layers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, scheduled_time
from tillhouse.ingest.intake import landed, ingest_raw_tables
from tillhouse.ingest.pickups import land_inventory, ingest_inventory_file
from tillhouse.models.gold import needs_stock_alert
from tillhouse.models.merged import sync_silver_tables
from tillhouse.models.warehouse import Warehouse
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.operators.joins import join_old_and_new
from tillhouse.serving.inventory import rank_alerts
from tillhouse.sources import inventory_csv
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw import read_raw

_OUTPUT_COLUMNS = (
    "status_flag",
    "product_name",
    "product_id",
    "warehouse_id",
    "quantity_on_hand",
    "reorder_point",
    "last_count_date",
    "avg_daily_units_sold",
    "days_of_stock",
)


def refresh_stock(
    spark: SparkSession, landing_dir: str, lake_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Ingest landed inventory files, merge bronze into silver, then rebuild and return the inventory health mart.

    `inventory_alerts` then serves that mart for the same `as_of`. If any step fails, the previous mart is preserved.
    """
    lake = Lake(spark, lake_dir)
    with RunLedger(lake).run("refresh_stock", as_of):
        file_names = LandingZone(lake, "inventory", landing_dir).waiting(
            inventory_csv.FILE_PATTERN
        )
        for file_date in filter(None, map(inventory_csv.date_of, file_names)):
            ingest_inventory_file(lake, file_date, landing_dir)
        sync_silver_tables(lake, "stg_inventory", "stg_orders", "stg_order_items")
        return Warehouse(spark, None, lake_dir, as_of).rebuild(
            "mart_inventory_health", scheduled_time(as_of)
        )


def stock_alert_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Refresh stock before and after the inventory files land, and label each alert raised, cleared or standing."""
    lake = Lake(spark, lake_dir)
    paths = LandingZone(lake, "inventory").folder.path, lake.root.path
    ingest_raw_tables(
        lake, landed(spark, data_dir, "inventory", "orders", "order_items"), as_of
    )
    old_df = refresh_stock(spark, *paths, as_of=as_of)
    land_inventory(lake, read_raw(spark, data_dir, "inventory_lines"))
    new_df = refresh_stock(spark, *paths, as_of=as_of)

    def has_alert(alias: str) -> Column:
        return needs_stock_alert(f"{alias}.status_flag").eqNullSafe(True)

    alert_change = (
        F.when(~has_alert("old"), "raised")
        .when(~has_alert("new"), "cleared")
        .otherwise("standing")
    )
    ranks_df = rank_alerts(new_df).select(F.col("sku_id").alias("listed_sku"), "row_no")
    alerts_df = join_old_and_new(
        old_df.select("sku_id", "status_flag"), new_df, "sku_id"
    ).filter(has_alert("old") | has_alert("new"))
    return alerts_df.join(
        ranks_df, F.col("sku_id").eqNullSafe(F.col("listed_sku")), "left"
    ).select(
        "sku_id",
        alert_change.alias("alert_change"),
        "row_no",
        F.col("old.status_flag").alias("old_status"),
        *(f"new.{name}" for name in _OUTPUT_COLUMNS),
    )
