"""Daily full snapshot of the product catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.quality import contracts
from tillhouse.quality.log import QualityLog
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.product_json import (
    LISTING_COLUMNS,
    listings,
    get_malformed_responses,
)
from tillhouse.sources.raw import read_raw

SOURCE = "products"


def load_product_snapshot(lake: Lake, payloads: DataFrame, run_date: date) -> DataFrame:
    """Flatten the responses fetched on `run_date` into that day's bronze partition and return its rows."""
    bronze = Bronze(lake)
    with RunLedger(lake).run(SOURCE, run_date) as run:
        daily_payloads = payloads.filter(F.col("fetch_date") == run_date)
        products = checkpoint(listings(daily_payloads))
        run.rows_written, *_ = run_concurrently(
            lake.spark,
            lambda: bronze.write(SOURCE, products, run_date).count(),
            lambda: contracts.validate(
                products, contracts.PRODUCTS, QualityLog(lake), run.run_id
            ),
            lambda: lake.set_aside(
                SOURCE, get_malformed_responses(daily_payloads), run_date.isoformat()
            ),
        )
        run.rows_extracted = run.rows_written
    return bronze.read(SOURCE, products.select(*LISTING_COLUMNS).schema, run_date)


def extract_products(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Write the catalog fetched on `run_date` to bronze, one row per listing. A rerun overwrites that day."""
    return load_product_snapshot(
        Lake(spark, lake_dir), read_raw(spark, data_dir, "product_payloads"), run_date
    )
