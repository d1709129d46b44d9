"""Erase the personal data of customers deleted at the source, while retaining their orders and revenue."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.changes import HISTORY_TABLE, cdc_customer_history
from tillhouse.functions.decimals import MONEY, money_sum
from tillhouse.functions.parsing import string_struct_type, with_json
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.change_feed import (
    CUSTOMERS,
    DELETE,
    ORDERS,
    build_current_snapshot,
    parse_messages,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw
from tillhouse.sources.tables import AppendOnlyTable

ARCHIVE_TABLE = "archive.change_feed"
ORDERS_TABLE = "silver.current_orders"

_COUNT_COLUMN_BY_TABLE = {
    ARCHIVE_TABLE: "messages_removed",
    HISTORY_TABLE: "versions_removed",
    ORDERS_TABLE: "orders_unlinked",
}
_ERASURE_LOG_SCHEMA = f"customer_id string, lsn bigint, {' bigint, '.join(_COUNT_COLUMN_BY_TABLE.values())} bigint, amount_kept {MONEY}"


class IncompleteErasureError(Exception):
    """Raised when the lake still contains data for erased customers."""


def erase_deleted_customers(lake: Lake) -> DataFrame:
    """Purge messages and history and unlink orders for customers whose latest change is a delete; return the log.

    The erasure log is written first and each table is replaced atomically, so an interruption leaves every table
    readable and the next call completes the work. Old table versions can only be deleted from a lake created
    by this process. For any other lake, `IncompleteErasureError` lists them until they are removed.
    """
    erasure_log = AppendOnlyTable(
        lake.folder("pipeline_meta.erasures"), _ERASURE_LOG_SCHEMA
    )
    changes = parse_messages(lake.read(ARCHIVE_TABLE), CUSTOMERS).filter("is_change")
    all_changes = stack(
        changes.withColumnRenamed("row_key", "customer_id"),
        erasure_log.read().withColumn("op", F.lit(DELETE)),
    )
    latest_changes = all_changes.groupBy("customer_id").agg(
        F.max(F.struct("lsn", "message_id", "op")).alias("last")
    )
    deleted_customers = checkpoint(
        latest_changes.filter(F.col("last.op") == DELETE).select(
            "customer_id", "last.lsn"
        )
    )

    customer_records = checkpoint(_find_customer_records(lake, deleted_customers))
    count_exprs = (
        F.count_if(F.col("table") == table).alias(name)
        for table, name in _COUNT_COLUMN_BY_TABLE.items()
    )
    retained_amount = money_sum("total_amount").alias("amount_kept")
    log_entries = (
        stack(deleted_customers, customer_records)
        .groupBy("customer_id")
        .agg(F.max("lsn").alias("lsn"), *count_exprs, retained_amount)
    )
    erasure_log.append(
        log_entries.join(erasure_log.read(), ["customer_id", "lsn"], "left_anti")
    )

    if not customer_records.isEmpty():
        deletion_flags = deleted_customers.select(
            "customer_id", F.lit(True).alias("gone")
        )
        orders = lookup_join(
            lake.read(ORDERS_TABLE), deletion_flags, "customer_id", "left"
        )
        unlinked_orders = orders.withColumn(
            "customer_id", F.when(F.col("gone").isNull(), F.col("customer_id"))
        )
        cleaned_tables = {
            ARCHIVE_TABLE: lake.read(ARCHIVE_TABLE).join(
                customer_records, "message_id", "left_anti"
            ),
            HISTORY_TABLE: lookup_join(
                lake.read(HISTORY_TABLE), deleted_customers, "customer_id", "left_anti"
            ),
            ORDERS_TABLE: unlinked_orders.select(*ORDERS.columns, "lsn"),
        }
        run_concurrently(
            lake.spark,
            *(partial(lake.replace, *item) for item in cleaned_tables.items()),
        )
        if not _find_customer_records(lake, deleted_customers).isEmpty():
            raise IncompleteErasureError(
                "the stored tables still name erased customers"
            )
    if remaining_folders := lake.discard(
        version
        for table in _COUNT_COLUMN_BY_TABLE
        for version in lake.old_versions(table)
    ):
        raise IncompleteErasureError(
            f"clear these older copies and run again: {', '.join(folder.path for folder in remaining_folders)}"
        )
    return erasure_log.read()


def _find_customer_records(lake: Lake, customers: DataFrame) -> DataFrame:
    """Return `table`, customer_id, and message_id or total_amount for each stored row belonging to `customers`."""
    messages = parse_messages(lake.read(ARCHIVE_TABLE), CUSTOMERS)
    messages = with_json(
        messages, "key", F.col("message_key"), string_struct_type("customer_id")
    )
    customer_ids = F.array_distinct(
        F.array(F.when(F.col("is_change"), F.col("row_key")), "key.customer_id")
    )
    records_by_table = {
        ARCHIVE_TABLE: messages.select(
            F.explode(customer_ids).alias("customer_id"), "message_id"
        ),
        HISTORY_TABLE: lake.read(HISTORY_TABLE).select("customer_id"),
        ORDERS_TABLE: lake.read(ORDERS_TABLE).select("customer_id", "total_amount"),
    }
    all_records = stack(
        *(
            df.withColumn("table", F.lit(table))
            for table, df in records_by_table.items()
        )
    )
    return lookup_join(all_records, customers, "customer_id", "left_semi")


def store_change_data(lake: Lake, data_dir: str) -> None:
    """Archive the change feed and write the customer history and current orders derived from it."""
    change_feed = read_raw(lake.spark, data_dir, "change_feed")
    run_concurrently(
        lake.spark,
        lambda: lake.replace(ARCHIVE_TABLE, change_feed),
        lambda: cdc_customer_history(lake.spark, data_dir, lake_dir=lake.root.path),
        lambda: lake.replace(ORDERS_TABLE, build_current_snapshot(change_feed, ORDERS)),
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CDC data into a new lake, erase the deleted customers from it, and return the erasure log."""
    lake = Lake(spark)
    store_change_data(lake, data_dir)
    return erase_deleted_customers(lake)
