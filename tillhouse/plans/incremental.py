"""The incremental run: propagate orders through bronze and silver to daily revenue without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import AS_OF
from tillhouse.ingest.intake import landed, ingest_raw_tables
from tillhouse.models.incremental import IncrementalDailyRevenue
from tillhouse.models.merged import IncrementalSilverTable
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.sources.lake import Lake


def incremental_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Ingest newly landed orders into bronze, merge all pending loads into silver and update daily revenue.

    Returns the daily revenue mart used by the revenue reports. It matches a full rebuild, but only new
    rows are shuffled and written. If a run is interrupted, any later run completes the work.
    """
    lake = Lake(spark, lake_dir)
    silver_orders = IncrementalSilverTable(lake, "stg_orders")
    with RunLedger(lake).run("incremental_run", run_date):
        ingest_raw_tables(lake, landed(spark, data_dir, "orders"), run_date)
        silver_orders.catch_up()
        return IncrementalDailyRevenue(lake, silver_orders).refresh()
