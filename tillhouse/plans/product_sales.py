"""Load catalog snapshots, orders and order items through bronze and silver into the product and category marts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, scheduled_time
from tillhouse.ingest.intake import RawSource, changed_days, landed, ingest_raw_tables
from tillhouse.ingest.products import load_product_snapshot
from tillhouse.models.merged import sync_silver_tables
from tillhouse.models.warehouse import Warehouse
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.operators.joins import join_old_and_new
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

_PRODUCT_PAYLOAD_ORIGIN = RawSource("product_payloads", "fetch_date", "payload")


def refresh_product_sales(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str,
    *,
    run_date: date = AS_OF,
    back_dated: bool = False
) -> DataFrame:
    """Load new products, orders and order items into bronze and silver, then rebuild the product and category marts.

    A product's latest listing upserts its row, or deletes it if it has no price. A `back_dated` run only sees
    data that had landed by its scheduled time. On failure, the existing marts are kept. Returns the product mart.
    """
    lake = Lake(spark, lake_dir)
    scheduled_at = scheduled_time(run_date)
    responses = read_raw(spark, data_dir, _PRODUCT_PAYLOAD_ORIGIN.table)
    if back_dated:
        responses = responses.filter(F.col("fetch_date") <= run_date)
    sales_tables = landed(
        spark,
        data_dir,
        "orders",
        "order_items",
        by=scheduled_at if back_dated else None,
    )

    with RunLedger(lake).run("refresh_product_sales", run_date):
        ingest_raw_tables(
            lake, landed(spark, data_dir, "products") | sales_tables, run_date
        )
        with changed_days(lake, _PRODUCT_PAYLOAD_ORIGIN, responses) as fetch_dates:
            for fetch_date in fetch_dates:
                load_product_snapshot(lake, responses, fetch_date)
        sync_silver_tables(lake, "stg_products", "stg_orders", "stg_order_items")
        warehouse = Warehouse(spark, None, lake_dir, run_date, share_sales=True)
        product_mart, _ = run_concurrently(
            spark,
            lambda: warehouse.rebuild("mart_top_products", scheduled_at),
            lambda: warehouse.rebuild("mart_category_performance", scheduled_at),
        )
    return product_mart


def product_sales_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Refresh product sales for the previous day and `run_date`, and compare each product's rank, revenue and price."""
    lake_dir = Lake(spark, lake_dir).root.path
    previous_mart = refresh_product_sales(
        spark, data_dir, lake_dir, run_date=run_date - timedelta(1), back_dated=True
    )
    current_mart = refresh_product_sales(spark, data_dir, lake_dir, run_date=run_date)
    return (
        join_old_and_new(previous_mart, current_mart, "product_id")
        .filter(F.col("new").isNotNull())
        .selectExpr(
            "new.*",
            "old.rank old_rank",
            "old.total_revenue old_revenue",
            "old.list_price old_list_price",
        )
    )
