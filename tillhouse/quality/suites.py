"""Test suites for each layer, warn-only revenue expectations, and the quality gate between stages."""

import logging
from collections.abc import Mapping, Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models.gold import STOCK_STATUSES
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality.checks import (
    Check,
    accepted_values,
    between,
    evaluate_checks,
    not_null,
    relationships,
    row_count,
    unique,
)
from tillhouse.quality.log import QualityLog
from tillhouse.sources.schemas import ORDER_STATUSES

logger = logging.getLogger(__name__)

SOURCE_TESTS = {
    "raw_orders": not_null("order_id", "status", "total_amount")
    + unique("order_id")
    + accepted_values("status", ORDER_STATUSES),
    "raw_order_items": not_null("item_id", "quantity") + unique("item_id"),
    "raw_customers": not_null("customer_id", "email") + unique("customer_id", "email"),
    "raw_products": not_null("product_id") + unique("product_id"),
    "raw_inventory": not_null("sku_id"),
}

SILVER_TESTS = {
    "stg_orders": not_null(
        "order_id", "customer_id", "status", "total_amount", "order_date"
    )
    + unique("order_id")
    + accepted_values("status", ORDER_STATUSES),
    "stg_order_items": not_null("item_id", "order_id", "quantity", "unit_price")
    + unique("item_id")
    + relationships("order_id", "stg_orders"),
    "stg_products": not_null("product_id", "price") + unique("product_id"),
    "stg_inventory": not_null("sku_id", "quantity_on_hand"),
}

GOLD_TESTS = {
    "mart_daily_revenue": not_null("date", "total_revenue", "order_count")
    + unique("date"),
    "mart_category_performance": not_null("date", "category"),
    "mart_inventory_health": not_null("sku_id")
    + accepted_values("status_flag", STOCK_STATUSES),
    "mart_top_products": not_null("product_id", "rank") + unique("product_id"),
}

REVENUE_EXPECTATIONS = {
    "mart_daily_revenue": not_null("date", "avg_order_value", "total_revenue")
    + unique("date")
    + between("total_revenue", 0, 1_000_000)
    + between("order_count", 1, 10_000)
    + row_count(1, 365),
}


class GatePolicy(StrEnum):
    """Whether test failures block downstream stages or only log a warning."""

    BLOCK = "block"
    WARN = "warn"


class ChecksFailedError(Exception):
    """Raised when tests fail at a blocking quality gate; `failed` lists the failing tests."""

    def __init__(self, failed_checks: Sequence[str]):
        super().__init__(f"{len(failed_checks)} failing: {', '.join(failed_checks)}")
        self.failed = failed_checks


def run_tests(
    warehouse: Warehouse,
    checks_by_table: Mapping[str, Sequence[Check]],
    run_id: str | None = None,
) -> DataFrame:
    """Run the given tests, append the results to the quality log and return the stored entries.

    `unique` and `accepted_values` count distinct failing values; the other tests count rows.
    """
    counts_distinct = F.col("check_name").isin("unique", "accepted_values")
    results_df = evaluate_checks(checks_by_table, warehouse.table).select(
        F.regexp_replace("table_name", "^raw_", "").alias("table_name"),
        "column_name",
        "check_name",
        F.when(counts_distinct, F.col("failing_values"))
        .otherwise(F.col("failing_rows"))
        .alias("failing_rows"),
        "total_rows",
        F.when(F.col("passed"), "pass").otherwise("fail").alias("check_result"),
    )
    return QualityLog(warehouse.lake).record(results_df, run_id)


def run_expectations(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Evaluate the revenue expectations, append the results to the quality log and return the stored entries."""
    results_df = evaluate_checks(REVENUE_EXPECTATIONS, warehouse.table)
    check_result = F.when(F.col("passed"), "pass").otherwise("warn")
    return QualityLog(warehouse.lake).record(
        results_df.withColumn("check_result", check_result), run_id
    )


def enforce_quality_gate(results_df: DataFrame, gate: GatePolicy) -> int:
    """Raise `ChecksFailedError` if a test failed at a blocking gate; otherwise return the number of failed tests."""
    label = F.format_string("%s(%s.%s)", "check_name", "table_name", "column_name")
    failed_checks = sorted(
        row[0]
        for row in results_df.filter("check_result != 'pass'").select(label).collect()
    )
    if failed_checks and gate == GatePolicy.BLOCK:
        raise ChecksFailedError(failed_checks)
    if failed_checks:
        logger.warning("%s", ChecksFailedError(failed_checks))
    return len(failed_checks)


def _build_test_report(
    warehouse: Warehouse,
    checks_by_table: Mapping[str, Sequence[Check]],
    gate: GatePolicy,
) -> DataFrame:
    results_df = run_tests(warehouse, checks_by_table)
    enforce_quality_gate(results_df, gate)
    return results_df.select(
        "table_name",
        "column_name",
        F.col("check_name").alias("test_name"),
        F.col("failing_rows").alias("failures"),
        "total_rows",
        "check_result",
    )


def source_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    gate: GatePolicy = GatePolicy.WARN,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the column tests on the five raw tables, including superseded versions and duplicate rows."""
    return _build_test_report(Warehouse(spark, data_dir, lake_dir), SOURCE_TESTS, gate)


def silver_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    gate: GatePolicy = GatePolicy.WARN,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the tests on the silver tables. With a blocking `gate`, any failure raises `ChecksFailedError`."""
    return _build_test_report(
        Warehouse(spark, data_dir, lake_dir, to_inspect=True), SILVER_TESTS, gate
    )


def gold_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    gate: GatePolicy = GatePolicy.WARN,
    lake_dir: str | None = None,
) -> DataFrame:
    """Run the tests on the gold marts. With a blocking `gate`, any failure raises `ChecksFailedError`."""
    return _build_test_report(
        Warehouse(spark, data_dir, lake_dir, share_sales=True), GOLD_TESTS, gate
    )


def revenue_expectation_suite(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Run sanity checks on daily revenue. Failed expectations log a warning and never block the pipeline."""
    results_df = run_expectations(Warehouse(spark, data_dir, lake_dir))
    enforce_quality_gate(results_df, GatePolicy.WARN)
    success = F.col("check_result") == "pass"
    return results_df.select(
        F.col("check_name").alias("expectation"),
        "column_name",
        "failing_rows",
        "total_rows",
        success.alias("success"),
        F.bool_and(success)
        .over(Window.partitionBy("table_name"))
        .alias("suite_success"),
    )
