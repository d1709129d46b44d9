"""Market basket analysis. A basket is the set of distinct products in one order, with no size limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.cooccurrence import (
    find_frequent_itemsets,
    find_top_cooccurring_items,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint


def to_basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct order and product ID pairs as checkpointed (`group`, `item`) rows."""
    return checkpoint(
        sales.select(
            F.col("order_id").alias("group"), F.col("product_id").alias("item")
        ).distinct()
    )


def with_confidence(item_pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Add `confidence` to each pair: the fraction of baskets containing `item` that also contain `partner`."""
    order_counts = basket_items.groupBy("item").agg(F.count("*").alias("orders"))
    return lookup_join(item_pairs, order_counts, "item").withColumn(
        "confidence", F.col("shared") / F.col("orders")
    )


def bought_together(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 5,
    min_orders: int = 2,
    lake_dir: str | None = None
) -> DataFrame:
    """Return the top `limit` co-purchased products for each product, with confidence and lift."""
    basket_items = to_basket_items(Warehouse(spark, data_dir, lake_dir).product_sales())
    total_orders = basket_items.agg(F.count_distinct("group")).scalar()
    partner_counts = basket_items.groupBy(F.col("item").alias("partner")).agg(
        F.count("*").alias("partner_orders")
    )
    top_pairs = with_confidence(
        find_top_cooccurring_items(basket_items, min_orders, limit), basket_items
    )
    return lookup_join(top_pairs, partner_counts, "partner").select(
        F.col("item").alias("product_id"),
        "row_no",
        F.col("partner").alias("other_product_id"),
        F.col("shared").alias("pair_orders"),
        "confidence",
        (F.col("confidence") * total_orders / F.col("partner_orders")).alias("lift"),
    )


def frequent_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_orders: int = 5,
    max_size: int = 4,
    lake_dir: str | None = None
) -> DataFrame:
    """Return all frequent itemsets of 2 to `max_size` products that appear in at least `min_orders` orders."""
    basket_items = to_basket_items(Warehouse(spark, data_dir, lake_dir).product_sales())
    return find_frequent_itemsets(basket_items, min_orders, max_size).select(
        F.array_join("items", ",").alias("bundle"),
        F.size("items").alias("bundle_size"),
        F.col("shared").alias("order_count"),
    )
