"""Jobs that validate landed data against the data contracts."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.decimals import zero_if_null
from tillhouse.quality import contracts
from tillhouse.quality.log import QualityLog
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.inventory_csv import parse_lines, split_records
from tillhouse.sources.lake import Lake
from tillhouse.sources.product_json import listings
from tillhouse.sources.raw import read_raw_with_file_schema, read_raw


def _load_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    contract_columns = [field.name for field in contracts.PRODUCTS.fields]
    listings_df = listings(read_raw(spark, data_dir, "product_payloads"))
    return checkpoint(listings_df.select("fetch_date", "payload_id", *contract_columns))


def _load_inventory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records_df, _ = split_records(
        parse_lines(read_raw(spark, data_dir, "inventory_lines"))
    )
    return records_df


def orders_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations in landed orders. IDs must be unique per load."""
    orders_df = read_raw_with_file_schema(spark, data_dir, "raw_orders")
    return contracts.ORDERS.violations(
        orders_df, identify=["order_id", "ingested_at"], batch=["ingested_at"]
    )


def products_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all contract violations in product listings. IDs must be unique per fetch."""
    id_columns = ["fetch_date", "payload_id", "product_id"]
    return contracts.PRODUCTS.violations(
        _load_product_listings(spark, data_dir), id_columns, batch=["fetch_date"]
    )


def inventory_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of inventory records that are null or cannot be cast to their declared type."""
    return contracts.INVENTORY.violations(
        _load_inventory_records(spark, data_dir), identify=["line_id", "file_date"]
    )


def validate_and_log(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Check all three data contracts, append the violations to the quality log and return a summary of the log."""
    log = QualityLog(Lake(spark, lake_dir))
    run_id = str(uuid4())
    validate = partial(contracts.validate, log=log, run_id=run_id)
    run_concurrently(
        spark,
        lambda: log.take_over(read_raw(spark, data_dir, "quality_results")),
        lambda: validate(
            read_raw_with_file_schema(spark, data_dir, "raw_orders"),
            contracts.ORDERS,
            batch=["ingested_at"],
        ),
        lambda: validate(
            _load_product_listings(spark, data_dir),
            contracts.PRODUCTS,
            batch=["fetch_date"],
        ),
        lambda: validate(_load_inventory_records(spark, data_dir), contracts.INVENTORY),
    )
    is_current_run = F.col("run_id").eqNullSafe(run_id)
    return (
        log.read()
        .groupBy("table_name", "column_name", "check_name", "check_result")
        .agg(
            F.count_if(~is_current_run).alias("entries_before"),
            F.count_if(is_current_run).alias("entries_added"),
            zero_if_null(F.sum("failing_rows")).alias("failing_rows"),
        )
    )
