"""Inventory health and stock alert queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.models.gold import needs_stock_alert
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.picks import top_n_per_key
from tillhouse.serving.parameters import validate_range

MAX_LIMIT = 500
NO_FILTER = "all"

_OUTPUT_COLUMNS = (
    "sku_id",
    "product_name",
    "product_id",
    "warehouse_id",
    "quantity_on_hand",
    "reorder_point",
    "days_of_stock",
    "status_flag",
    "avg_daily_units_sold",
)
_DAYS_OF_STOCK_ORDER = ("days_of_stock", "sku_id")


def inventory_health_list(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str | None = None,
    limit: int = 100,
    as_of: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Return the `limit` SKUs (1 to 500) with the fewest days of stock. SKUs without recent sales sort first.

    `status` is a stock status, or "all" for no filter. If omitted, results for all five filters are returned.
    """
    mart_df = Warehouse(spark, data_dir, lake_dir, as_of).table("mart_inventory_health")
    exploded_df = mart_df.select(
        F.explode(F.array(F.lit(NO_FILTER), "status_flag")).alias("status_filter"),
        *_OUTPUT_COLUMNS,
    )
    if status is not None:
        exploded_df = exploded_df.filter(F.col("status_filter") == status)
    ranked_df = top_n_per_key(
        exploded_df,
        ["status_filter"],
        _DAYS_OF_STOCK_ORDER,
        validate_range("limit", limit, MAX_LIMIT),
    )
    return ranked_df.select("status_filter", "row_no", *_OUTPUT_COLUMNS)


def inventory_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Return all out-of-stock SKUs followed by low-stock SKUs, each group ranked by days of stock."""
    return rank_alerts(
        Warehouse(spark, data_dir, lake_dir, as_of).table("mart_inventory_health")
    )


def rank_alerts(inventory_health_df: DataFrame) -> DataFrame:
    """Return the alerts in an inventory health mart, numbered with the most urgent first."""
    alerts_df = inventory_health_df.filter(needs_stock_alert()).select(*_OUTPUT_COLUMNS)
    return with_row_number(
        alerts_df, [F.col("status_flag") != "out_of_stock", *_DAYS_OF_STOCK_ORDER]
    )
