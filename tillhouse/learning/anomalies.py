"""Anomaly detection for daily revenue by category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import zero_if_null
from tillhouse.models.warehouse import Warehouse
from tillhouse.session import checkpoint

# A day is anomalous if its absolute residual exceeds both this multiple of the category's RMSE and one cent.
RESIDUAL_LIMIT = 3
MIN_RESIDUAL = 0.01
_EPSILON = 1e-6


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def fit_trend_and_weekdays(series_df: DataFrame) -> DataFrame:
    """Add `expected_revenue`, a per-category least-squares fit of a linear trend with weekday intercepts.

    With weekday intercepts, the slope comes from regressing revenue on date after centring both within
    each weekday. Every window partition has at most one row per day.
    """
    category_window = Window.partitionBy("category")
    weekday_window = Window.partitionBy("category", F.weekday("date"))
    epoch_day = F.unix_date("date")
    revenue = F.col("revenue").cast("double")
    centred_df = series_df.repartition("category").withColumns(
        {
            "offset": epoch_day - F.avg(epoch_day).over(weekday_window),
            "level": F.avg(revenue).over(weekday_window),
        }
    )
    offset, level = F.col("offset"), F.col("level")
    covariance = F.sum(offset * (revenue - level)).over(category_window)
    variance = F.sum(offset * offset).over(category_window)
    slope = zero_if_null(F.try_divide(covariance, variance))
    return centred_df.select(
        *series_df.columns, (level + slope * offset).alias("expected_revenue")
    )


def category_revenue_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None
) -> DataFrame:
    """Fit trend and weekly seasonality to each category's daily revenue before `as_of`, and flag anomalies.

    Days without sales are filled with zero revenue.
    """
    mart_df = Warehouse(spark, data_dir, lake_dir).table("mart_category_performance")
    sales_df = checkpoint(
        mart_df.filter(F.col("date") < as_of).select("category", "date", "revenue")
    )
    min_date, max_date = (
        F.lit(day).cast("date")
        for day in sales_df.agg(F.min("date"), F.max("date")).first()
    )
    date_spine_df = (
        sales_df.select("category")
        .distinct()
        .withColumn("date", F.explode(F.sequence(min_date, max_date)))
    )
    series_df = date_spine_df.join(sales_df, ["category", "date"], "left").withColumn(
        "revenue", zero_if_null("revenue")
    )

    residual = F.col("revenue").cast("double") - F.col("expected_revenue")
    rmse = F.sqrt(F.avg(residual * residual).over(Window.partitionBy("category")))
    return fit_trend_and_weekdays(series_df).select(
        *series_df.columns,
        _zero_if_negligible(F.col("expected_revenue")).alias("expected_revenue"),
        _zero_if_negligible(rmse).alias("residual_scale"),
        (
            F.abs(residual) > F.greatest(RESIDUAL_LIMIT * rmse, F.lit(MIN_RESIDUAL))
        ).alias("is_anomaly"),
    )
