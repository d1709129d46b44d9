"""Item-to-item product recommendations for each customer, based on co-purchases."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import with_confidence
from tillhouse.clock import AS_OF
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.cooccurrence import find_cooccurring_items
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_row_number, with_running_aggregates
from tillhouse.operators.picks import first_per_key, top_n_per_key
from tillhouse.session import checkpoint

MIN_SHARED_ORDERS = 2
# The first pass scans this many entries of each neighbour list; each later pass multiplies the depth by it.
_DEPTH_GROWTH_FACTOR = 4
# Candidates are hash-partitioned into shards for customers with more purchases than this.
PURCHASES_PER_SHARD = 128


def _top_unpurchased_products(
    candidate_dfs: list[DataFrame], purchased_df: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's top `limit` candidates (customer, purchases, product, score) not in `purchased_df`."""
    customer_cols = ["customer", "purchases"]
    order_by = [F.desc("score"), "product"]
    unpurchased_df = (
        stack(*candidate_dfs, purchased_df)
        .withColumn(
            "shard",
            F.pmod(F.hash("product"), F.ceil(F.col("purchases") / PURCHASES_PER_SHARD)),
        )
        .repartition("customer", "shard")
        .groupBy(*customer_cols, "shard", "product")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    shard_top_df = top_n_per_key(
        unpurchased_df, ["customer", "shard"], order_by, limit
    ).select(*customer_cols, "product", "score")
    return top_n_per_key(shard_top_df, ["customer"], order_by, limit)


def _compute_search_bounds(
    scans_df: DataFrame, neighbours_df: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's neighbour list with the best score at rank `limit`, and the maximum `depth` to scan."""
    tails = neighbours_df.filter(F.col("ahead") >= limit - 1).groupBy("item")
    tails = tails.agg(
        F.max("score").alias("score"), (F.max("ahead") + 1).alias("length")
    )
    best_lists_df = first_per_key(
        lookup_join(scans_df, tails, "item"), ["customer"], [F.desc("score"), "item"]
    )
    return best_lists_df.select(
        *scans_df.columns, F.least("length", F.col("purchases") + limit).alias("depth")
    )


def _top_co_purchased_products(
    purchased_df: DataFrame, neighbours_df: DataFrame, limit: int
) -> DataFrame:
    """Return each customer's top `limit` unpurchased products from the neighbour lists of their purchases.

    The lists in `neighbours_df` (item, product, score, ahead) are scanned in passes of increasing depth.
    A customer's scan of a list stops once its next entry cannot beat their current result at rank `limit`,
    since no later entry can either. To set that threshold early, their most promising list is scanned up front.
    """
    scans_df = purchased_df.withColumnRenamed("product", "item")
    bounds_df = checkpoint(_compute_search_bounds(scans_df, neighbours_df, limit))
    seed_df = lookup_join(
        bounds_df.withColumn("ahead", F.expr("explode(sequence(0, depth - 1))")),
        neighbours_df,
        ["item", "ahead"],
    )
    sort_key = F.struct((-F.col("score")).alias("behind"), "product")
    completed_dfs = []
    carryover_df = seed_df
    start = 0
    stop = _DEPTH_GROWTH_FACTOR
    while True:
        candidates_df = lookup_join(
            scans_df,
            neighbours_df.filter(F.col("ahead").between(start, stop - 1)),
            "item",
        )
        candidates_df = candidates_df.filter(
            F.col("ahead") < F.col("purchases") + limit
        )
        top_df = checkpoint(
            _top_unpurchased_products(
                [candidates_df, carryover_df], purchased_df, limit
            )
        )
        thresholds_df = top_df.filter(F.col("row_no") == limit).select(
            "customer", sort_key.alias("bar")
        )
        next_df = neighbours_df.filter(F.col("ahead") == stop).select(
            "item", sort_key.alias("next")
        )
        scans_df = lookup_join(
            lookup_join(scans_df, next_df, "item"), thresholds_df, "customer", "left"
        ).filter("bar IS NULL OR next < bar")
        scans_df = checkpoint(
            lookup_join(
                scans_df.drop("bar", "next"),
                bounds_df,
                ["customer", "item"],
                "left_anti",
            )
        )
        if scans_df.isEmpty():
            return stack(*completed_dfs, top_df)
        pending_customers_df = scans_df.select("customer").distinct()
        completed_dfs.append(
            lookup_join(top_df, pending_customers_df, "customer", "left_anti")
        )
        carryover_df = lookup_join(
            top_df, pending_customers_df, "customer", "left_semi"
        )
        purchased_df = lookup_join(
            purchased_df, pending_customers_df, "customer", "left_semi"
        )
        start, stop = stop, stop * _DEPTH_GROWTH_FACTOR


def _get_popular_candidates(
    customers: DataFrame, products: int, limit: int
) -> DataFrame:
    """Return enough popular products for each customer to have `limit` unpurchased ones, capped at `products`."""
    ranks = F.sequence(F.lit(1), F.least(F.col("purchases") + limit, F.lit(products)))
    return customers.select(
        "customer",
        "purchases",
        F.explode(ranks).alias("product"),
        F.lit(0.0).alias("score"),
    )


def recommend(sales_df: DataFrame, limit: int) -> DataFrame:
    """Return each customer's top `limit` unpurchased products, or all of them if there are fewer.

    A product's score is its maximum confidence over the customer's purchases: the fraction of a purchased item's
    orders that also contain it, or 0 if they share fewer than `MIN_SHARED_ORDERS` orders. Ties go to the product
    with more buyers. The search is exact: each neighbour list is scanned for as long as it can change the result.
    """
    order_items_df = checkpoint(
        sales_df.select("customer_id", "order_id", "product_id").distinct()
    )
    baskets_df = order_items_df.selectExpr("order_id AS group", "product_id AS item")
    # Candidates far outnumber purchases, so use integer surrogate keys. A product's key is its rank by buyer count.
    customers_df = order_items_df.select("customer_id").distinct()
    customers_df = checkpoint(
        customers_df.withColumn("customer", F.monotonically_increasing_id())
    )
    interactions_df = checkpoint(
        lookup_join(order_items_df, customers_df, "customer_id")
        .select("customer", "product_id")
        .distinct()
    )
    ranking_df = with_row_number(
        interactions_df.groupBy("product_id").count(), [F.desc("count"), "product_id"]
    )
    ranking_df = checkpoint(ranking_df.selectExpr("product_id", "row_no AS product"))
    counts_df = checkpoint(
        interactions_df.groupBy("customer").agg(F.count("*").alias("purchases"))
    )
    purchased_df = checkpoint(
        lookup_join(
            lookup_join(interactions_df, ranking_df, "product_id"),
            counts_df,
            "customer",
        ).drop("product_id")
    )

    neighbours_df = with_confidence(
        find_cooccurring_items(baskets_df, MIN_SHARED_ORDERS), baskets_df
    )
    neighbours_df = lookup_join(
        neighbours_df, ranking_df.toDF("item", "number"), "item"
    )
    neighbours_df = lookup_join(
        neighbours_df, ranking_df.toDF("partner", "product"), "partner"
    )
    neighbours_df = neighbours_df.selectExpr(
        "number AS item", "product", "confidence AS score"
    )
    neighbours_df = checkpoint(
        with_running_aggregates(
            neighbours_df,
            ["item"],
            [F.desc("score"), "product"],
            sums={"ahead": F.lit(1)},
        )
    )

    top_df = checkpoint(_top_co_purchased_products(purchased_df, neighbours_df, limit))
    under_limit_df = lookup_join(
        counts_df, top_df.filter(F.col("row_no") == limit), "customer", "left_anti"
    )
    partial_df = lookup_join(top_df, under_limit_df, "customer", "left_semi")
    fallback_df = _get_popular_candidates(under_limit_df, ranking_df.count(), limit)
    padded_df = _top_unpurchased_products(
        [partial_df, fallback_df],
        lookup_join(purchased_df, under_limit_df, "customer", "left_semi"),
        limit,
    )
    recommendations_df = stack(
        lookup_join(top_df, under_limit_df, "customer", "left_anti"), padded_df
    )
    recommendations_df = lookup_join(
        lookup_join(recommendations_df, ranking_df, "product"), customers_df, "customer"
    )
    return recommendations_df.select("customer_id", "row_no", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    cut_off: date = AS_OF - timedelta(30),
    lake_dir: str | None = None,
) -> DataFrame:
    """Write the top `limit` unpurchased products for each customer, based on orders placed before `cut_off`."""
    warehouse = Warehouse(spark, data_dir, lake_dir)
    history_df = warehouse.product_sales().filter(
        F.col("customer_id").isNotNull() & (F.col("order_date") < cut_off)
    )
    return warehouse.lake.replace(
        "gold.product_recommendations", recommend(history_df, limit)
    )
