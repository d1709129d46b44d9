"""Silver tables merged incrementally from bronze instead of being rebuilt from the raw tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models import silver
from tillhouse.models.silver import SilverModel
from tillhouse.operators.frames import create_empty_df, stack
from tillhouse.session import run_concurrently
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.inventory_csv import POSITION_TYPE
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import RAW_TABLES, WEB_EVENT, to_ddl
from tillhouse.sources.tables import LatestRecordTable


@dataclass(frozen=True)
class BronzeFeed:
    """A silver model with a bronze `source`, the `columns` to read, and a pre-merge transform (`admits`)."""

    model: SilverModel
    columns: Mapping[str, str]
    admits: Callable[[DataFrame], DataFrame] = lambda rows: rows


def _normalize_products(rows: DataFrame) -> DataFrame:
    filtered_df = rows.filter("product_id IS NOT NULL OR fetch_date IS NULL")
    return filtered_df.withColumn("rating", F.coalesce("rating_rate", "rating"))


_LISTING_METADATA_COLUMNS = {
    "fetch_date": "date",
    "payload_id": "bigint",
    "place": "int",
}
# Stock count tie-breakers: prefer file rows over preloaded rows, and a corrected file over the original.
_INGESTION_ORDER = ("if(position IS NULL, NULL, _ingested_at)", "position")

BRONZE_FEEDS = {
    "stg_orders": BronzeFeed(
        replace(silver.ORDERS, source="orders"), RAW_TABLES["raw_orders"]
    ),
    "stg_order_items": BronzeFeed(
        replace(silver.ORDER_ITEMS, source="order_items"), RAW_TABLES["raw_order_items"]
    ),
    # A product's latest catalog snapshot listing takes precedence over all of its preloaded versions.
    "stg_products": BronzeFeed(
        replace(
            silver.PRODUCTS,
            source="products",
            version=(*_LISTING_METADATA_COLUMNS, *silver.PRODUCTS.version),
        ),
        RAW_TABLES["raw_products"]
        | _LISTING_METADATA_COLUMNS
        | {"rating_rate": "decimal(3,2)"},
        _normalize_products,
    ),
    "stg_inventory": BronzeFeed(
        replace(
            silver.INVENTORY,
            source="inventory",
            version=("last_count_date", "file_date", *_INGESTION_ORDER, "line_id"),
        ),
        RAW_TABLES["raw_inventory"]
        | {"position": POSITION_TYPE, "_ingested_at": "timestamp"},
    ),
    "stg_events": BronzeFeed(
        silver.EVENTS,
        WEB_EVENT,
        lambda rows: rows.dropna(subset=["event_id", "session_id"]),
    ),
}


class IncrementalSilverTable:
    """A table for one of the `BRONZE_FEEDS`, deduplicated by key. Its rows persist after bronze partitions expire.

    Invalid rows are stored too and filtered out on read; otherwise a late-arriving older version would
    restore a deleted key. Reports read the table by name. If a fully rebuilt table already exists under
    that name, its rows are merged in to preserve history that was never in bronze.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.feed = BRONZE_FEEDS[name]
        self.table = f"silver.{name}"
        self.folder, self._register = lake.folder(self.table), lake.register(self.table)
        self.newest = LatestRecordTable(
            self.folder,
            [self.feed.model.key],
            to_ddl(self.feed.columns),
            self.feed.model.order(),
        )

    def merge(self, batch_df: DataFrame) -> int:
        """Upsert a batch, filling missing columns with null, and return the commit number."""
        commit = self.newest.next_commit()
        if "version" in self._register.get():
            batch_df = stack(batch_df, self.lake.read(self.table))
        self.newest.append(
            commit,
            self.feed.admits(
                stack(batch_df, create_empty_df(self.lake.spark, self.newest.schema))
            ),
        )
        if not self._is_published():
            self._register.put({"merged": True})
        return commit

    def catch_up(self) -> None:
        """Merge all unprocessed bronze files, regardless of which job wrote them or when."""
        stream_df = Bronze(self.lake).stream(self.feed.model.source, self.newest.schema)
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.merge(batch_df)
        ).trigger(availableNow=True)
        writer.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        ).start().awaitTermination()
        if not self._is_published():
            self.merge(create_empty_df(self.lake.spark, self.newest.schema))
        self.newest.compact()

    def read(self, as_of_commit: int | None = None) -> DataFrame:
        """Return the silver rows at `as_of_commit`, which defaults to the latest commit."""
        return self.feed.model.clean(self.newest.read(as_of_commit))

    def _is_published(self) -> bool:
        return "merged" in self._register.get()


def sync_silver_tables(lake: Lake, *table_names: str) -> None:
    """Merge new bronze data into the given silver tables concurrently."""
    run_concurrently(
        lake.spark,
        *(IncrementalSilverTable(lake, name).catch_up for name in table_names),
    )
