"""The on-demand full refresh: rebuild all layers, then run the tests."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, wall_clock
from tillhouse.models.silver import SILVER_MODELS
from tillhouse.models.warehouse import SALES_MARTS, Warehouse
from tillhouse.monitoring.ledger import MANUAL_SOURCE, RunLedger
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans import steps
from tillhouse.quality.suites import GOLD_TESTS, SILVER_TESTS, SOURCE_TESTS, run_tests
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake


def _write_all_layers(warehouse: Warehouse) -> dict[str, dict[str, int]]:
    """Write bronze, silver and gold in order, and return the row counts by layer and table."""
    run_at = wall_clock()
    extracts = (steps.take_orders, steps.take_products, steps.take_inventory)
    extract_counts = run_concurrently(
        warehouse.spark, *(partial(extract, warehouse) for extract in extracts)
    )
    return {
        "bronze": {
            table: row_count
            for counts in extract_counts
            for table, row_count in counts.items()
        },
        "silver": steps.rebuild(warehouse, SILVER_MODELS, run_at),
        "gold": steps.rebuild(warehouse, SALES_MARTS, run_at),
    }


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Run the extracts, rebuild silver and gold, then run all declared tests. Test failures are non-blocking.

    The run ledger records the refresh as a manual trigger. Returns one row per written table with
    its row count and the number of tests that ran and failed.
    """
    lake = Lake(spark, lake_dir)
    warehouse = Warehouse(spark, data_dir, lake.root.path, run_date, share_sales=True)
    with RunLedger(lake).run(MANUAL_SOURCE, run_date) as run:
        counts_by_layer = _write_all_layers(warehouse)
        warehouse.hold_silver(False)
        test_results = run_tests(
            warehouse, SOURCE_TESTS | SILVER_TESTS | GOLD_TESTS, run.run_id
        )

    failed_count = F.count_if(F.col("check_result") == "fail")
    test_counts = test_results.groupBy("table_name").agg(
        F.count("*").alias("tests_run"), failed_count.alias("tests_failed")
    )
    row_counts = create_literal_df(
        spark,
        "layer string, table_name string, row_count bigint",
        (
            {"layer": layer, "table_name": table, "row_count": row_count}
            for layer, counts in counts_by_layer.items()
            for table, row_count in counts.items()
        ),
    )
    return row_counts.join(test_counts, "table_name").select(
        *row_counts.columns, "tests_run", "tests_failed"
    )
