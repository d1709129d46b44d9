"""Top products by revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.decimals import percent
from tillhouse.models import gold
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.picks import top
from tillhouse.serving.parameters import validate_range

MAX_LIMIT = 50


def top_products_list(
    spark: SparkSession, data_dir: str, *, limit: int = 10, lake_dir: str | None = None
) -> DataFrame:
    """Return the top `limit` products (1 to 50) by revenue, with each one's revenue as a percentage of the highest."""
    limit = validate_range("limit", limit, MAX_LIMIT)
    warehouse = Warehouse(spark, data_dir, lake_dir)
    if warehouse.holds("mart_top_products"):
        totals_df = warehouse.table("mart_top_products")
    else:
        totals_df = gold.product_totals(
            warehouse.sales_per_product(), warehouse.table("stg_products")
        )
    # Ranks within the top N match the global ranks, so the remaining products do not need ranking.
    top_products_df = top(
        totals_df, [F.desc("total_revenue"), F.asc_nulls_last("product_id")], limit
    )
    revenue_window = Window.orderBy(F.desc("total_revenue"))
    max_revenue = F.first("total_revenue").over(revenue_window)
    return top_products_df.select(
        "row_no",
        F.rank().over(revenue_window).cast("bigint").alias("rank"),
        "product_id",
        "product_name",
        F.coalesce("product_name", "product_id").alias("display_name"),
        "category",
        "total_revenue",
        "units_sold",
        "order_count",
        "avg_selling_price",
        percent(F.col("total_revenue"), max_revenue).alias("leader_share_pct"),
    )
