"""Customer analytics: segment revenue, cohort retention and RFM scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import money_sum, percent, ratio
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_count_above
from tillhouse.session import checkpoint

UNKNOWN = "unknown"
SCORE_LEVELS = 5
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _get_orders_with_month(warehouse: Warehouse) -> DataFrame:
    orders = warehouse.table("stg_orders").filter(
        ~F.col("is_cancelled") & F.col("order_date").isNotNull()
    )
    return orders.withColumn("order_month", F.trunc("order_date", "month"))


def _aggregate_monthly_spend(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id", "order_month").agg(
        F.count("*").alias("orders"), money_sum("total_amount").alias("spend")
    )


def _with_profile(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    profiles = warehouse.table("raw_customers").select(
        "customer_id", "segment", "country"
    )
    return lookup_join(df, profiles, "customer_id", "left").fillna(
        UNKNOWN, ["segment", "country"]
    )


def compute_rfm_metrics(warehouse: Warehouse) -> DataFrame:
    """Return `recency_days` (days since the latest order), `order_count` and `revenue` per customer with orders."""
    return (
        _get_orders_with_month(warehouse)
        .filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.date_diff(F.lit(warehouse.as_of), F.max("order_date")).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def segment_revenue_monthly(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly revenue and buyers by customer segment and country, with segment and month subtotals."""
    warehouse = Warehouse(spark, data_dir, lake_dir)
    dimensions = ["order_month", "segment", "country"]
    grain = (
        F.when(F.grouping("country") == 0, "country")
        .when(F.grouping("segment") == 0, "segment")
        .otherwise("month")
    )
    return (
        _with_profile(
            _aggregate_monthly_spend(_get_orders_with_month(warehouse)), warehouse
        )
        .groupingSets([dimensions, dimensions[:2], dimensions[:1]], *dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("orders").alias("order_count"),
            F.count("customer_id").alias("buyers"),
            money_sum("spend").alias("revenue"),
        )
        .select("grain", *dimensions, "order_count", "buyers", "revenue")
        .withColumn("avg_order_value", ratio(F.col("revenue"), F.col("order_count")))
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first-order month."""
    orders = _get_orders_with_month(Warehouse(spark, data_dir, lake_dir)).filter(
        "customer_id IS NOT NULL"
    )
    # In both windows, each partition holds at most one row per month.
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        _aggregate_monthly_spend(orders)
        .withColumn("cohort_month", first_month)
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month")
            .cast("int")
            .alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), money_sum("spend").alias("revenue")
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn(
            "retention_pct", percent(F.col("active_customers"), F.col("cohort_size"))
        )
    )


def customer_value_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_dir: str | None = None,
) -> DataFrame:
    """Assign each buyer RFM (recency, frequency, monetary) scores from 1 to 5 by the share of buyers ranked lower."""
    rfm_metrics = checkpoint(
        compute_rfm_metrics(Warehouse(spark, data_dir, lake_dir, as_of))
    )
    buyer_count = rfm_metrics.count()
    rank_keys = {
        "recency_score": F.col("recency_days"),
        "frequency_score": -F.col("order_count"),
        "monetary_score": -F.col("revenue"),
    }

    def compute_score(name: str) -> Column:
        return (
            (1 + F.call_function("div", F.col(name) * SCORE_LEVELS, F.lit(buyer_count)))
            .cast("int")
            .alias(name)
        )

    return with_count_above(rfm_metrics, rank_keys).select(
        *rfm_metrics.columns, *map(compute_score, rank_keys)
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per month and segment using mergeable quantile sketches."""
    warehouse = Warehouse(spark, data_dir, lake_dir)
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _with_profile(_get_orders_with_month(warehouse), warehouse)
        .groupBy("order_month", "segment")
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
