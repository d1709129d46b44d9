"""Revenue by day, month and category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import MONEY, money_sum, zero_if_null, percent, ratio
from tillhouse.models.gold import needs_stock_alert
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.ordered import with_row_number
from tillhouse.serving.parameters import window_start


def _with_daily_row_number(daily_df: DataFrame, order_by: Column) -> DataFrame:
    """Add row numbers to the daily mart. It has one row per day, so a single-partition window is safe."""
    return daily_df.select(
        F.row_number().over(Window.orderBy(order_by)).cast("bigint").alias("row_no"),
        "*",
    )


def _aggregate_month_to_date(daily_df: DataFrame, as_of: date) -> DataFrame:
    month_start = as_of.replace(day=1)
    prev_month_start = (month_start - timedelta(1)).replace(day=1)
    is_current_month = F.col("date") >= month_start

    def when_current_month(column: str) -> Column:
        return F.when(is_current_month, F.col(column))

    revenue = money_sum(when_current_month("total_revenue"))
    prev_revenue = money_sum(F.when(~is_current_month, F.col("total_revenue")))
    return daily_df.filter(
        F.col("date").between(prev_month_start, F.last_day(F.lit(month_start)))
    ).agg(
        revenue.alias("total_revenue_mtd"),
        zero_if_null(F.sum(when_current_month("order_count"))).alias("order_count_mtd"),
        money_sum(when_current_month("avg_order_value")).alias("order_values"),
        F.count_if(is_current_month).alias("days"),
        percent(revenue - prev_revenue, prev_revenue).alias("revenue_growth_pct"),
    )


def revenue_last_days(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Return daily revenue metrics for the last `days` days (1 to 365), newest first."""
    mart_df = Warehouse(spark, data_dir, lake_dir).table("mart_daily_revenue")
    recent_df = mart_df.filter(F.col("date") >= window_start(as_of, days)).select(
        "date",
        "total_revenue",
        "order_count",
        "avg_order_value",
        "revenue_7day_avg",
        "prev_day_revenue",
        "revenue_growth_pct",
    )
    return _with_daily_row_number(recent_df, F.desc("date"))


def revenue_trend(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the full revenue history with its rolling average, oldest first."""
    mart_df = Warehouse(spark, data_dir, lake_dir).table("mart_daily_revenue")
    return _with_daily_row_number(
        mart_df.select("date", "total_revenue", "revenue_7day_avg"),
        F.asc_nulls_last("date"),
    )


def revenue_month_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Return revenue and order count for the month of `as_of`, with growth against the full previous month.

    `aov` is the unweighted mean of the daily average order values.
    """
    mtd_df = _aggregate_month_to_date(
        Warehouse(spark, data_dir, lake_dir).table("mart_daily_revenue"), as_of
    )
    aov = zero_if_null(F.try_divide(F.col("order_values").cast("double"), "days"))
    return mtd_df.select(
        "total_revenue_mtd", "order_count_mtd", aov.alias("aov"), "revenue_growth_pct"
    )


def dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Return one row of dashboard KPIs: the month's revenue, order count, AOV and growth, and the stock alert count."""
    warehouse = Warehouse(spark, data_dir, lake_dir, as_of)
    alert_count_df = (
        warehouse.table("mart_inventory_health")
        .filter(needs_stock_alert())
        .agg(F.count("*"))
    )
    return _aggregate_month_to_date(
        warehouse.table("mart_daily_revenue"), as_of
    ).select(
        "total_revenue_mtd",
        "order_count_mtd",
        zero_if_null(ratio(F.col("order_values"), F.col("days")))
        .cast(MONEY)
        .alias("aov"),
        "revenue_growth_pct",
        alert_count_df.scalar().alias("inventory_alerts"),
    )


def _get_recent_category_sales(warehouse: Warehouse, days: int) -> DataFrame:
    return warehouse.table("mart_category_performance").filter(
        F.col("date") >= window_start(warehouse.as_of, days)
    )


def category_last_days(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Return daily sales per category for the last `days` days (1 to 365), by descending date and then revenue."""
    recent_df = _get_recent_category_sales(
        Warehouse(spark, data_dir, lake_dir, as_of), days
    )
    output_df = recent_df.select(
        "date", "category", "revenue", "units_sold", "order_count", "revenue_share_pct"
    )
    return with_row_number(output_df, [F.desc("date"), F.desc("revenue"), "category"])


def category_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Return revenue and units sold per category over the last `days` days, highest revenue first."""
    totals_df = (
        _get_recent_category_sales(Warehouse(spark, data_dir, lake_dir, as_of), days)
        .groupBy("category")
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("units_sold").alias("units_sold"),
        )
    )
    return with_row_number(totals_df, [F.desc("revenue"), "category"])
