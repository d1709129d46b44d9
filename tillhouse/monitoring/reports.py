"""Pipeline health reports.

Each report reads its logs from the lake at `lake_dir` if given, and otherwise from `data_dir`.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import NOW
from tillhouse.functions.decimals import zero_if_null, ratio
from tillhouse.functions.times import (
    HOUR,
    SECOND,
    elapsed_since,
    elapsed,
    micros_to_hours,
)
from tillhouse.monitoring.ledger import RunLedger, summarize_runs
from tillhouse.monitoring.watermarks import Watermarks, get_logged_watermarks
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_row_number
from tillhouse.operators.picks import top
from tillhouse.quality.log import QualityLog
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw

# (amber, red) thresholds in hours, for the time since a source's last run and for its watermark lag.
RUN_AGE_THRESHOLDS = (12, 25)
WATERMARK_LAG_THRESHOLDS = (12, 24)
# Error messages in alerts are truncated to this many characters.
MAX_ALERT_ERROR_LENGTH = 500


def _load_runs(spark: SparkSession, data_dir: str, lake_dir: str | None) -> DataFrame:
    if lake_dir:
        return RunLedger(Lake(spark, lake_dir)).runs()
    return summarize_runs(read_raw(spark, data_dir, "run_log"))


def _load_watermarks(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    if lake_dir:
        return Watermarks(Lake(spark, lake_dir)).read()
    return get_logged_watermarks(read_raw(spark, data_dir, "run_log"))


def _load_quality_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> DataFrame:
    if lake_dir:
        return QualityLog(Lake(spark, lake_dir)).read()
    return read_raw(spark, data_dir, "quality_results")


def _classify_by_thresholds(
    value: Column, amber_threshold: int, red_threshold: int
) -> Column:
    return (
        F.when(value < amber_threshold, "green")
        .when(value < red_threshold, "amber")
        .otherwise("red")
    )


def recent_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 50,
    now: datetime = NOW,
    lake_dir: str | None = None
) -> DataFrame:
    """Return the latest runs with their duration in seconds. Unfinished runs are measured up to `now`."""
    duration = elapsed("started_at", F.coalesce("finished_at", F.lit(now)))
    runs = _load_runs(spark, data_dir, lake_dir).select(
        "run_id",
        "source_name",
        "status",
        "rows_extracted",
        "rows_written",
        "started_at",
        "finished_at",
        "error_message",
        ratio(duration, F.lit(SECOND), scale=0)
        .cast("bigint")
        .alias("duration_seconds"),
    )
    return top(runs, [F.desc("started_at"), "run_id"], limit)


def data_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    lake_dir: str | None = None
) -> DataFrame:
    """Classify each source as green, amber or red by the time since its watermark was last updated."""
    run_age = elapsed_since("last_run_at", now)
    status = _classify_by_thresholds(
        run_age, *(hours * HOUR for hours in RUN_AGE_THRESHOLDS)
    )
    return _load_watermarks(spark, data_dir, lake_dir).withColumns(
        {"hours_since_update": micros_to_hours(run_age), "status": status}
    )


def watermark_staleness(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    lake_dir: str | None = None
) -> DataFrame:
    """Rank sources by how many hours their watermark lags behind `now`. Bands are based on the rounded lag."""
    lag_hours = micros_to_hours(elapsed_since("last_watermark", now))
    sources = _load_watermarks(spark, data_dir, lake_dir).select(
        "source_name",
        lag_hours.alias("hours_stale"),
        _classify_by_thresholds(lag_hours, *WATERMARK_LAG_THRESHOLDS).alias("band"),
    )
    return with_row_number(sources, [F.desc("hours_stale"), "source_name"])


def quality_last_day(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 50,
    now: datetime = NOW,
    lake_dir: str | None = None
) -> DataFrame:
    """Return the latest quality check results from the 24 hours before `now`."""
    recent_results = _load_quality_log(spark, data_dir, lake_dir).filter(
        F.col("checked_at") > now - timedelta(hours=24)
    )
    output_cols = (
        "result_id",
        "checked_at",
        "check_name",
        "table_name",
        "column_name",
        "check_result",
        "failing_rows",
    )
    return top(
        recent_results.select(*output_cols), [F.desc("checked_at"), "result_id"], limit
    )


def run_health_daily(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Summarize run statuses, rows written and failed quality checks by source and run date."""
    failed_checks = (
        _load_quality_log(spark, data_dir, lake_dir)
        .filter("check_result = 'fail'")
        .groupBy("run_id")
        .count()
    )
    status = F.col("status")
    return (
        _load_runs(spark, data_dir, lake_dir)
        .join(failed_checks, "run_id", "left")
        .groupBy("source_name", "run_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == "success").alias("succeeded"),
            F.count_if(status == "failed").alias("failed"),
            F.count_if(status == "running").alias("still_running"),
            zero_if_null(F.sum("rows_written")).alias("rows_written"),
            zero_if_null(F.sum("count")).alias("quality_failures"),
            F.count("count").alias("runs_with_failures"),
        )
    )


def run_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    stuck_hours: int = 6,
    now: datetime = NOW,
    lake_dir: str | None = None
) -> DataFrame:
    """Return on-call alerts for sources with failed or stuck runs since their last success.

    There is one row per source and alert type, "failing" or "stuck" (running for over `stuck_hours`), with
    the run count, earliest start time and latest error. A later successful run clears the alert.
    """
    runs = _load_runs(spark, data_dir, lake_dir)
    status = F.col("status")
    last_successes = (
        runs.filter(status == "success")
        .groupBy("source_name")
        .agg(F.max("started_at").alias("last_success_at"))
    )
    is_stuck = (status == "running") & (
        elapsed_since("started_at", now) > stuck_hours * HOUR
    )
    flagged_runs = runs.withColumn(
        "alert", F.when(status == "failed", "failing").when(is_stuck, "stuck")
    )
    truncated_error = F.substring("error_message", 1, MAX_ALERT_ERROR_LENGTH)
    return (
        lookup_join(
            flagged_runs.filter("alert IS NOT NULL"),
            last_successes,
            "source_name",
            "left",
        )
        .filter("last_success_at IS NULL OR started_at > last_success_at")
        .groupBy("source_name", "alert", "last_success_at")
        .agg(
            F.count("*").alias("runs"),
            F.min("started_at").alias("since"),
            F.max_by(truncated_error, F.struct("started_at", "run_id")).alias(
                "last_error"
            ),
        )
    )
