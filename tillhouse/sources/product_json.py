"""Parse catalog service responses, which use either a primary or a fallback schema.

Primary:   [{id, title, price, category, description, image, rating: {rate, count}}]
Fallback:  {products: [{id, title, price, category, description, thumbnail, rating, stock}]}
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import (
    parse_text,
    strip,
    string_struct_type,
    with_json,
    with_parsed,
)

DEFAULT_CATEGORY = "general"

LISTING_COLUMNS = [
    "product_id",
    "title",
    "category",
    "price",
    "description",
    "image_url",
    "rating_rate",
    "rating_count",
]
_LISTING_SCHEMA = string_struct_type(
    "id",
    "title",
    "price",
    "category",
    "description",
    "image",
    "thumbnail",
    "rating",
    "stock",
)


def _with_entries(payloads_df: DataFrame) -> DataFrame:
    """Add `entries`, an array with one JSON string per product, or null if the response is malformed."""
    first_char = F.substring(strip(F.col("payload")), 1, 1)
    entries = F.when(first_char == "[", F.from_json("document", "array<string>")).when(
        first_char == "{", F.from_json("document", "products array<string>")["products"]
    )
    responses_df = with_json(
        payloads_df, "document", F.col("payload"), "string"
    ).withColumn("fallback", first_char == "{")
    return with_parsed(responses_df, "entries", entries)


def get_malformed_responses(payloads_df: DataFrame) -> DataFrame:
    """Return responses that match neither schema, such as null payloads, truncated JSON and error pages."""
    malformed_df = _with_entries(payloads_df).filter(F.col("entries").isNull())
    return malformed_df.select(
        *payloads_df.columns, F.lit("unreadable_response").alias("reason")
    )


def listings(payloads_df: DataFrame) -> DataFrame:
    """Return one row per listing: fetch_date, payload_id, `place` (index in the response) and `LISTING_COLUMNS`."""
    entries_df = _with_entries(payloads_df).select(
        "fetch_date",
        "payload_id",
        "fallback",
        F.posexplode("entries").alias("place", "entry"),
    )
    entries_df = with_parsed(
        entries_df.filter(F.col("entry").startswith("{")),
        "listing",
        F.from_json("entry", _LISTING_SCHEMA),
    )
    listing = F.col("listing")
    rating = F.from_json(listing["rating"], string_struct_type("rate", "count"))

    def select_by_schema(primary: Column, fallback: Column, default: str) -> Column:
        return F.when(
            F.col("fallback"), F.coalesce(fallback, F.lit(default))
        ).otherwise(primary)

    rating_rate = select_by_schema(
        F.coalesce(rating["rate"], F.lit("0")), listing["rating"], "0"
    )
    rating_count = select_by_schema(
        F.coalesce(rating["count"], F.lit("0")), listing["stock"], "0"
    )
    return entries_df.select(
        "fetch_date",
        "payload_id",
        "place",
        listing["id"].alias("product_id"),
        listing["title"].alias("title"),
        select_by_schema(
            listing["category"], listing["category"], DEFAULT_CATEGORY
        ).alias("category"),
        parse_text(listing["price"], "decimal(10,2)").alias("price"),
        select_by_schema(listing["description"], listing["description"], "").alias(
            "description"
        ),
        select_by_schema(listing["image"], listing["thumbnail"], "").alias("image_url"),
        parse_text(rating_rate, "decimal(3,2)").alias("rating_rate"),
        parse_text(rating_count, "int").alias("rating_count"),
    )
