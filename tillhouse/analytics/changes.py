"""Historical analysis of the CDC feed. Changes are processed in LSN order, regardless of arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.ordered import with_running_aggregates, with_previous_row
from tillhouse.sources.change_feed import (
    CUSTOMERS,
    DELETE,
    INSERT,
    ORDERS,
    TOPICS,
    UPDATE,
    after,
    build_change_log,
)
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

HISTORY_TABLE = "silver.customer_history"
TRACKED_CUSTOMER_FIELDS = ("city", "country", "segment")
DELETED_STATE, NO_STATE = "(deleted)", "(none)"


def _filter_state_changes(changes: DataFrame) -> DataFrame:
    """Keep each key's first change and every change whose `state` differs from the previous one."""
    with_previous = with_previous_row(changes, ["row_key"], ["lsn"], "state")
    state_changed = F.col("previous").isNull() | ~F.col("state").eqNullSafe(
        F.col("previous.state")
    )
    return with_previous.filter(state_changed).drop("previous")


def cdc_customer_history(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build and write the SCD Type 2 history of each customer's city, country and segment."""
    profile = F.when(
        F.col("op") != DELETE,
        F.struct(*(after(name).alias(name) for name in TRACKED_CUSTOMER_FIELDS)),
    )
    feed = read_raw(spark, data_dir, "change_feed")
    changes = build_change_log(
        feed, CUSTOMERS, state=profile, at=F.timestamp_millis("ts_ms")
    )
    opens_version = F.col("state").isNotNull()
    # Consecutive deletes are collapsed, so each remaining change closes the open version, if there is one.
    boundaries = with_running_aggregates(
        _filter_state_changes(changes),
        ["row_key"],
        ["lsn"],
        sums={"opened": opens_version.cast("int")},
        lasts={"was_live": opens_version},
    )
    versions = boundaries.filter(opens_version).select(
        "row_key",
        (F.col("opened") + 1).alias("version_no"),
        "state.*",
        F.col("at").alias("valid_from"),
    )
    version_ends = boundaries.filter("was_live").select(
        "row_key",
        F.col("opened").alias("version_no"),
        F.col("at").alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    history = versions.join(version_ends, ["row_key", "version_no"], "left").fillna(
        {"is_current": True}
    )
    return Lake(spark, lake_dir).replace(
        HISTORY_TABLE, history.withColumnRenamed("row_key", "customer_id")
    )


def cdc_order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status transitions and measure the time spent in the previous status."""
    state = F.when(F.col("op") == DELETE, DELETED_STATE).otherwise(
        F.coalesce(after("status"), F.lit(NO_STATE))
    )
    changes = build_change_log(
        read_raw(spark, data_dir, "change_feed"),
        ORDERS,
        state=state,
        ts_ms=F.col("ts_ms"),
    )
    status_changes = _filter_state_changes(changes.filter("ts_ms IS NOT NULL"))
    wait_ms = F.col("ts_ms") - F.col("previous.ts_ms")
    return (
        with_previous_row(status_changes, ["row_key"], ["lsn"], "state", "ts_ms")
        .filter("previous IS NOT NULL")
        .groupBy(
            F.col("previous.state").alias("from_status"),
            F.col("state").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("row_key").alias("order_count"),
            F.avg(wait_ms).alias("avg_wait_ms"),
            F.max(wait_ms).alias("max_wait_ms"),
        )
    )


def _row_fingerprint(image_col: str) -> Column:
    """Hash a CDC row image, ignoring field order and treating missing fields as null."""
    fields = F.map_filter(
        F.coalesce(image_col, F.create_map()), lambda _, value: value.isNotNull()
    )
    return F.unhex(F.sha2(F.to_json(F.sort_array(F.map_entries(fields))), 256))


def cdc_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing CDC messages by finding changes inconsistent with the previous change for the same key."""
    fingerprints = {
        "before": _row_fingerprint("before"),
        "after": _row_fingerprint("after"),
    }
    changes = build_change_log(
        read_raw(spark, data_dir, "change_feed"), *TOPICS, **fingerprints
    )
    op = F.col("op")
    row_existed = F.coalesce(F.col("previous.op") != DELETE, F.lit(False))
    gap_type = (
        F.when(op.isin(UPDATE, DELETE) & ~row_existed, "missing_insert")
        .when((op == INSERT) & row_existed, "missing_delete")
        .when(
            op.isin(UPDATE, DELETE) & (F.col("before") != F.col("previous.after")),
            "missing_update",
        )
    )
    return (
        with_previous_row(changes, ["topic", "row_key"], ["lsn"], "op", "after")
        .select("topic", "row_key", "lsn", "op", gap_type.alias("problem"))
        .filter("problem IS NOT NULL")
    )
