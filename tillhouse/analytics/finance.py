"""Revenue breakdown from booked totals to net sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.decimals import money_sum
from tillhouse.models.warehouse import Warehouse


def revenue_bridge_monthly(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile dashboard revenue to net sales by month and currency.

    `booked` matches daily revenue, which sums order totals regardless of status or currency.
    Subtracting cancelled orders, tax, shipping and the `unexplained` residual in the order amounts
    gives `net_sales`: merchandise after `discounts`. Undated orders are grouped under a null month.
    """
    not_cancelled = ~F.col("is_cancelled")
    total = F.col("total_amount")
    tax = F.col("tax_amount")
    shipping = F.col("shipping_amount")
    net = F.col("subtotal") - F.col("discount_amount")
    components = {
        "booked": total,
        "cancelled": F.when(~not_cancelled, total),
        "tax": F.when(not_cancelled, tax),
        "shipping": F.when(not_cancelled, shipping),
        "unexplained": F.when(not_cancelled, total - tax - shipping - net),
        "net_sales": F.when(not_cancelled, net),
        "discounts": F.when(not_cancelled, F.col("discount_amount")),
    }
    return (
        Warehouse(spark, data_dir, lake_dir)
        .table("stg_orders")
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "currency")
        .agg(
            F.count("*").alias("order_count"),
            *(money_sum(amount).alias(name) for name, amount in components.items())
        )
    )
