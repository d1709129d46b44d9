"""Audits for source freshness, malformed records, dropped rows, referential integrity and order totals."""

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import NOW
from tillhouse.functions.decimals import MONEY, money_sum, zero_if_null
from tillhouse.functions.times import HOUR, elapsed_since, micros_to_hours, utc_midnight
from tillhouse.models.silver import SILVER_MODELS
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources import event_json
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

TAX_RATE = Decimal("0.08")

# The column used to measure each source's freshness, and the (warn, error) thresholds in hours.
LOADED_AT_COLUMNS = {
    "orders": "updated_at",
    "order_items": "created_at",
    "customers": "created_at",
    "products": "created_at",
    "inventory": "last_count_date",
}
FRESHNESS_LIMITS = {"orders": (12, 25)}

# Maps each silver table's foreign key columns to their parent tables.
FOREIGN_KEYS = {
    "stg_order_items": {"order_id": "stg_orders", "product_id": "stg_products"},
    "stg_inventory": {"product_id": "stg_products"},
    "stg_orders": {"customer_id": "raw_customers"},
}


def source_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return the age of each source's latest row, with a pass, warn or error status where thresholds are set."""
    lag = elapsed_since("max_loaded_at", now)

    def get_freshness_status(source: str) -> Column:
        if source not in FRESHNESS_LIMITS:
            return F.lit("unchecked")
        warn_after, error_after = FRESHNESS_LIMITS[source]
        return (
            F.when(lag <= warn_after * HOUR, "pass")
            .when(lag <= error_after * HOUR, "warn")
            .otherwise("error")
        )

    def measure_freshness(source: str) -> DataFrame:
        raw_df = read_raw(spark, data_dir, f"raw_{source}")
        column = LOADED_AT_COLUMNS[source]
        max_loaded_at = (
            utc_midnight(F.max(column))
            if dict(raw_df.dtypes)[column] == "date"
            else F.max(column)
        )
        return raw_df.agg(max_loaded_at.alias("max_loaded_at")).select(
            F.lit(source).alias("source_name"),
            "max_loaded_at",
            micros_to_hours(lag).alias("age_hours"),
            get_freshness_status(source).alias("status"),
        )

    return stack(*map(measure_freshness, LOADED_AT_COLUMNS))


def event_file_audit(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Count blank, malformed, invalid-timestamp and valid lines per event file, and quarantine rejected lines."""
    parsed_df = event_json.parse_events(
        read_raw(spark, data_dir, "event_lines").drop("landed_at")
    )
    parse_status = F.col("verdict")
    # Aggregate valid and blank lines per file but keep each rejected line, so one parse produces both outputs.
    rejected_line = F.when(
        ~parse_status.isin(event_json.GOOD, event_json.BLANK),
        F.struct("line_id", "line"),
    )
    counts_df = checkpoint(
        parsed_df.groupBy("file_name", "verdict", rejected_line.alias("bad")).agg(
            F.count("*").alias("lines"),
            F.min("event_time").alias("earliest"),
            F.max("event_time").alias("latest"),
        )
    )
    rejected_df = counts_df.filter("bad IS NOT NULL").select(
        "file_name", "bad.*", parse_status.alias("reason")
    )
    Lake(spark, lake_dir).set_aside("event_audit", rejected_df, "all")

    statuses = (
        event_json.BLANK,
        event_json.MALFORMED,
        event_json.BAD_TIME,
        event_json.GOOD,
    )
    return counts_df.groupBy("file_name").agg(
        F.sum("lines").alias("total_lines"),
        *(
            F.sum(F.when(parse_status == status, F.col("lines")).otherwise(0)).alias(
                f"{status}_lines"
            )
            for status in statuses
        ),
        F.min("earliest").alias("first_event_time"),
        F.max("latest").alias("last_event_time"),
    )


def _reconcile_row_counts(lake: Lake, data_dir: str, name: str) -> DataFrame:
    model = SILVER_MODELS[name]
    raw_df = read_raw(lake.spark, data_dir, model.source)
    columns = raw_df.drop("line_id").columns
    per_key_aggs = {
        "rows": F.sum("count"),
        "versions": F.count("*"),
        "rejected": F.lit(None),
    }
    if model.rules:
        rejected_record = F.struct(*columns, model.broken_rules().alias("broken_rules"))
        is_invalid = ~model.is_valid().eqNullSafe(True)
        per_key_aggs["rejected"] = F.max_by(
            F.when(is_invalid, rejected_record), F.struct(*model.version_columns())
        )
    # Aggregate all valid keys into one row but keep each invalid key, so one pass produces both outputs.
    counts_df = checkpoint(
        raw_df.groupBy(*columns)
        .count()
        .groupBy(model.key)
        .agg(*(expr.alias(alias) for alias, expr in per_key_aggs.items()))
        .groupBy("rejected")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("versions").alias("versions"),
            F.count("*").alias("keys"),
        )
    )
    if model.rules:
        lake.set_aside(
            name, counts_df.filter("rejected IS NOT NULL").select("rejected.*"), "all"
        )

    row_count, version_count, key_count = (
        zero_if_null(F.sum(column)) for column in ("rows", "versions", "keys")
    )
    return counts_df.agg(
        F.lit(name).alias("table_name"),
        row_count.alias("raw_rows"),
        (row_count - version_count).alias("repeated_rows"),
        (version_count - key_count).alias("superseded_rows"),
        F.count("rejected").alias("invalid_rows"),
        (key_count - F.count("rejected")).alias("kept_rows"),
    )


def silver_row_accounting(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Count each raw table's duplicate, superseded, invalid and retained rows, and quarantine the invalid ones."""
    lake = Lake(spark, lake_dir)
    return stack(
        *run_concurrently(
            spark,
            *(
                partial(_reconcile_row_counts, lake, data_dir, name)
                for name in SILVER_MODELS
            ),
        )
    )


def broken_references(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """List silver rows whose order, product or customer is missing: `filtered` by cleaning or `never_landed`."""
    warehouse = Warehouse(spark, data_dir, lake_dir, to_inspect=True)

    def get_parent_keys(parent: str, column: str) -> DataFrame:
        if parent not in SILVER_MODELS:
            return warehouse.table(parent).select(
                column, F.lit(True).alias(f"{column}_kept")
            )
        model = SILVER_MODELS[parent]
        is_valid = model.is_valid().eqNullSafe(True)
        return model.newest(warehouse.table(model.source)).select(
            column, is_valid.alias(f"{column}_kept")
        )

    def check_foreign_key(column: str) -> Column:
        is_parent_valid = F.col(f"{column}_kept")
        reason = (
            F.when(is_parent_valid.isNull(), "never_landed")
            .when(~is_parent_valid, "filtered")
            .alias("reason")
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("missing_value"),
            reason,
        )

    def find_orphaned_rows(child: str, foreign_keys: dict[str, str]) -> DataFrame:
        child_df = warehouse.table(child).select(
            F.col(SILVER_MODELS[child].key).alias("row_key"), *foreign_keys
        )
        for column, parent in foreign_keys.items():
            child_df = lookup_join(
                child_df, get_parent_keys(parent, column), column, "left"
            )
        return (
            child_df.select(
                "row_key", F.inline(F.array(*map(check_foreign_key, foreign_keys)))
            )
            .filter("missing_value IS NOT NULL AND reason IS NOT NULL")
            .select(
                F.lit(child).alias("table_name"),
                "column_name",
                "row_key",
                "missing_value",
                "reason",
            )
        )

    return stack(
        *(
            find_orphaned_rows(child, foreign_keys)
            for child, foreign_keys in FOREIGN_KEYS.items()
        )
    )


def order_total_reconciliation(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Find orders that have no items, or whose subtotal, tax or total is off by a cent or more."""
    warehouse = Warehouse(spark, data_dir, lake_dir, to_inspect=True)
    item_totals_df = (
        warehouse.table("stg_order_items")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            money_sum("line_total").alias("items_total"),
        )
    )
    net_amount = F.col("subtotal") - F.col("discount_amount")
    amounts = {
        "items_total": zero_if_null("items_total"),
        "subtotal_diff": F.col("subtotal") - zero_if_null("items_total"),
        "tax_diff": F.col("tax_amount") - F.round(net_amount * TAX_RATE, 2),
        "total_diff": F.col("total_amount")
        - (net_amount + F.col("tax_amount") + F.col("shipping_amount")),
    }
    return (
        warehouse.table("stg_orders")
        .join(item_totals_df, "order_id", "left")
        .select(
            "order_id",
            zero_if_null("item_count").alias("item_count"),
            *(amount.cast(MONEY).alias(name) for name, amount in amounts.items()),
        )
        .filter(
            "item_count = 0 OR subtotal_diff != 0 OR tax_diff != 0 OR total_diff != 0"
        )
    )
