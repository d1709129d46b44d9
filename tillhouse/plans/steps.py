"""Pipeline steps shared by the daily run and the full refresh."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from tillhouse.ingest.orders import run_orders_extract
from tillhouse.ingest.pickups import land_inventory, ingest_inventory_file
from tillhouse.ingest.products import load_product_snapshot
from tillhouse.models.warehouse import Warehouse
from tillhouse.session import run_concurrently


def take_orders(warehouse: Warehouse) -> dict[str, int]:
    """Run the orders extract and return the day's bronze row counts by table."""
    extract = run_orders_extract(warehouse.lake, warehouse.data_dir, warehouse.as_of)
    return {
        source: extract.stored(source, warehouse.as_of).count()
        for source in ("orders", "order_items")
    }


def take_products(warehouse: Warehouse) -> dict[str, int]:
    """Run the products extract and return the day's bronze row counts by table."""
    snapshot = load_product_snapshot(
        warehouse.lake, warehouse.table("product_payloads"), warehouse.as_of
    )
    return {"products": snapshot.count()}


def take_inventory(warehouse: Warehouse) -> dict[str, int]:
    """Run the inventory extract and return the day's bronze row counts by table."""
    land_inventory(warehouse.lake, warehouse.table("inventory_lines"))
    return {"inventory": ingest_inventory_file(warehouse.lake, warehouse.as_of).count()}


def rebuild(
    warehouse: Warehouse, models: Iterable[str], run_at: datetime
) -> dict[str, int]:
    """Rebuild independent models concurrently and return their row counts by name."""

    def rebuild_model(name: str) -> tuple[str, int]:
        return name, warehouse.rebuild(name, run_at).count()

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(rebuild_model, name) for name in models)
        )
    )
