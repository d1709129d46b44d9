"""Load the product catalog from catalog service payloads and detect changes between snapshots."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF
from tillhouse.operators.joins import join_old_and_new
from tillhouse.operators.picks import first_per_key
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.product_json import DEFAULT_CATEGORY, listings
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import PRODUCT, to_ddl
from tillhouse.sources.tables import ChangelogTable

# The catalog's maximum column widths, in characters, and default values for nulls.
COLUMN_WIDTHS = {"title": 500, "category": 100, "description": 2000, "image_url": 500}
COLUMN_DEFAULTS = {"category": DEFAULT_CATEGORY, "description": "", "image_url": ""}
REQUIRED_COLUMNS = ("product_id", "title", "price")


def load_catalog(
    lake: Lake, existing_products: DataFrame, incoming_listings: DataFrame
) -> DataFrame:
    """Insert new products from `incoming_listings` into the catalog, seeding it with `existing_products` on first load."""
    catalog = ChangelogTable(
        lake.folder("source_data.products"),
        ["product_id"],
        to_ddl(PRODUCT | {"origin": "string"}),
    )
    if not catalog.commits():
        latest_products = first_per_key(
            existing_products, ["product_id"], [F.desc("ingested_at")]
        )
        catalog.insert(0, latest_products.withColumn("origin", F.lit("existing")))

    rejection_reason = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), f"no {name}") for name in REQUIRED_COLUMNS)
    )
    incoming_listings = checkpoint(
        incoming_listings.withColumn("reason", rejection_reason)
    )
    valid_products = (
        first_per_key(
            incoming_listings.filter("reason = ''"),
            ["product_id"],
            ["fetch_date", "payload_id", "place"],
        )
        .fillna(COLUMN_DEFAULTS)
        .withColumns(
            {name: F.substring(name, 1, width) for name, width in COLUMN_WIDTHS.items()}
        )
        .withColumns({"rating": F.col("rating_rate"), "origin": F.lit("inserted")})
    )
    commit_id = catalog.next_commit()
    run_concurrently(
        lake.spark,
        lambda: catalog.insert(commit_id, valid_products),
        lambda: lake.set_aside(
            "listings", incoming_listings.filter("reason != ''"), str(commit_id)
        ),
    )
    return catalog.read()


def product_catalog_load(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Insert newly fetched products into the catalog, truncated to its column widths. Existing products are unchanged.

    Deduplication keeps each product's first listing. Listings missing an id, title or price are quarantined.
    """
    incoming_listings = listings(read_raw(spark, data_dir, "product_payloads"))
    return load_catalog(
        Lake(spark, lake_dir),
        read_raw(spark, data_dir, "raw_products"),
        incoming_listings,
    )


def product_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    fetch_date: date = AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Return the products that were added, removed, repriced or edited between two catalog snapshots.

    `since` defaults to the day before `fetch_date`. Each snapshot keeps the last listing per product.
    """
    payloads = read_raw(spark, data_dir, "product_payloads")
    tracked_cols = ("price", "title", "category")

    def get_snapshot(snapshot_date: date) -> DataFrame:
        day_listings = listings(
            payloads.filter(F.col("fetch_date") == snapshot_date)
        ).filter("product_id IS NOT NULL")
        latest_listings = first_per_key(
            day_listings, ["product_id"], [F.desc("payload_id"), F.desc("place")]
        )
        return latest_listings.select("product_id", *tracked_cols)

    def has_changed(name: str) -> Column:
        return ~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))

    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(has_changed("price"), "repriced")
        .when(has_changed("title") | has_changed("category"), "edited")
    )
    old_and_new_cols = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in tracked_cols
        for side in ("old", "new")
    )
    joined = join_old_and_new(
        get_snapshot(since or fetch_date - timedelta(1)),
        get_snapshot(fetch_date),
        "product_id",
    )
    return joined.select(
        "product_id", change_type.alias("change_type"), *old_and_new_cols
    ).filter("change_type IS NOT NULL")
