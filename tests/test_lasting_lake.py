"""Consecutive runs on one lake: reruns, failure recovery, corrections and maintenance. File contents are synthetic."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from helpers import day, collect_as_map, collect_rows
from pyspark.sql import functions as F
from shop_rows import count, event, feed, item, order

from tillhouse.__main__ import main
from tillhouse.clock import AS_OF
from tillhouse.ingest.intake import landed, ingest_raw_tables
from tillhouse.ingest.orders import extract_orders
from tillhouse.models import builds
from tillhouse.models.merged import IncrementalSilverTable
from tillhouse.models.warehouse import Warehouse
from tillhouse.plans import erasure
from tillhouse.plans.clickstream import refresh_funnel
from tillhouse.plans.incremental import incremental_run
from tillhouse.plans.maintenance import maintain_lake, retired_folders
from tillhouse.plans.product_sales import refresh_product_sales
from tillhouse.plans.stock_alerts import refresh_stock
from tillhouse.serving.inventory import inventory_alerts
from tillhouse.serving.products import top_products_list
from tillhouse.serving.revenue import category_totals, revenue_trend
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.files import VersionedRecord
from tillhouse.sources.lake import Lake


@contextmanager
def stopping_at(owner, method):
    def raise_error(*_, **__):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(owner, method, raise_error)
        yield


def list_data_files(lake, *layers):
    return {
        path
        for layer in layers
        for path in Path(lake.root.path, layer).rglob("*.parquet")
    }


def test_incremental_revenue_matches_full_rebuild_after_failure_and_extract(
    spark, shop, lake
):
    def run_job(run_date, job=incremental_run):
        data_dir = shop(raw_orders=orders, raw_customers=[{"customer_id": "c"}])
        return job(spark, data_dir, run_date=day(run_date), lake_dir=lake.root.path)

    orders = [
        order("old", 1, updated="2024-01-01", landed="2024-01-01"),
        order("guest", 10) | {"customer_id": None},
    ]
    with stopping_at(IncrementalSilverTable, "catch_up"):
        run_job("2025-06-15")
    orders.append(order("extracted", 100, updated="2025-06-15", landed="2025-06-15"))
    assert run_job("2025-06-15", extract_orders).count() == 1
    orders.append(order("dated like an earlier load", 1000))
    assert collect_as_map(run_job("2025-06-18"), "date", "total_revenue") == {
        day("2025-06-01"): 1111
    }
    assert (
        revenue_trend(spark, shop(), lake_dir=lake.root.path).first().total_revenue
        == 1111
    )
    assert (
        spark.read.parquet(Bronze(lake).folder("orders").path)
        .filter("order_id = 'guest'")
        .count()
        == 1
    )


def test_inventory_alerts_reflect_landed_file_and_its_correction(
    spark, shop, lake, tmp_path
):
    def get_alerts(as_of=AS_OF):
        alerts_df = inventory_alerts(
            spark, shop(), as_of=as_of, lake_dir=lake.root.path
        )
        return collect_as_map(alerts_df, "sku_id", "avg_daily_units_sold")

    sales = {
        "raw_orders": [order("o", 1)],
        "raw_order_items": [item("i", "o", "1", 3, 1)],
    }
    data_dir = shop(raw_inventory=[count("a", 9), count("b", 0)], **sales)
    builds.stg_inventory(spark, data_dir, lake_dir=lake.root.path)
    ingest_raw_tables(lake, landed(spark, data_dir, "orders", "order_items"), AS_OF)
    (landing_dir := tmp_path / "in box").mkdir()
    (landing_dir / "inventory_2025-06-17.csv").write_text(
        "a,,1,,1,5,2025-06-17,\nb,,1,,9,5,2025-05-01,\n"
    )
    main(["refresh_stock", str(landing_dir), lake.root.path])
    assert get_alerts() == {"a": 3, "b": 3} and get_alerts(day("2025-07-15")) == {
        "a": 0,
        "b": 0,
    }

    (landing_dir / "inventory_2025-06-17.csv").write_text("a,,1,,8,5,2025-06-17,\n")
    with stopping_at(Lake, "replace"):
        refresh_stock(spark, str(landing_dir), lake.root.path)
    assert get_alerts() == {"a": 3, "b": 3}
    refresh_stock(spark, str(landing_dir), lake.root.path)
    assert get_alerts() == {"b": 3}


def test_listings_update_or_delete_products_and_rerun_writes_no_rows(spark, shop, lake):
    listings = [
        {
            "id": 1,
            "title": "new",
            "category": "lamps",
            "price": 4,
            "rating": {"rate": 3},
        },
        {"id": 2, "price": 0},
    ]
    data_dir = shop(
        raw_products=[
            {"product_id": n, "title": "old", "price": 1, "ingested_at": "2025-06-01"}
            for n in "123"
        ],
        product_payloads=[
            {
                "payload_id": 1,
                "fetch_date": "2025-06-17",
                "payload": json.dumps(listings),
            }
        ],
        raw_orders=[order("o", 1)],
        raw_order_items=[item(n, "o", n, 1, 2) for n in "123"],
    )
    refresh_product_sales(spark, data_dir, lake.root.path)
    files_before = list_data_files(lake, "bronze", "silver")
    refresh_product_sales(spark, data_dir, lake.root.path)
    assert list_data_files(lake, "bronze", "silver") == files_before
    top_products_df = top_products_list(spark, shop(), lake_dir=lake.root.path)
    assert collect_as_map(top_products_df, "product_id", "product_name") == {
        "1": "new",
        "2": None,
        "3": "old",
    }
    assert collect_as_map(
        category_totals(spark, shop(), lake_dir=lake.root.path), "category", "revenue"
    ) == {"lamps": 2}
    assert collect_as_map(
        IncrementalSilverTable(lake, "stg_products").read(), "product_id", "rating"
    ) == {"1": 3, "3": 0}


def test_late_event_in_overwritten_file_updates_session_date(
    spark, shop, lake, tmp_path
):
    ingest_raw_tables(
        lake,
        landed(
            spark, shop(web_events=[event("s", "page_view", "2025-06-10")]), "events"
        ),
        AS_OF,
    )
    (landing_dir := tmp_path / "landing").mkdir()
    for date in ("2025-06-09", "2025-06-08"):
        message = {"event_id": date, "session_id": "s", "timestamp": f"{date}T10:00Z"}
        (landing_dir / "a.json").write_text(json.dumps(message))
        assert collect_as_map(
            refresh_funnel(spark, str(landing_dir), lake.root.path),
            "date",
            "page_views",
        ) == {day(date): 1}
    assert IncrementalSilverTable(lake, "stg_events").read().count() == 3


def test_maintenance_recovers_from_failure_expires_only_on_request_and_deletes_no_files(
    spark, shop, lake
):
    def read_order_ids():
        return sorted(
            row.order_id
            for row in bronze.read("orders", tables["orders"].schema).collect()
        )

    bronze = Bronze(lake)
    orders = [
        order("old", 1, landed="2025-03-19"),
        order("alone", 1, landed="2025-03-20"),
    ]
    for _ in range(2):
        orders.append(order("twice", 1))
        ingest_raw_tables(
            lake, tables := landed(spark, shop(raw_orders=orders), "orders"), AS_OF
        )
    spark.range(1).write.parquet(
        bronze.folder("not ours", day("2020-01-01"), "theirs").path
    )
    IncrementalSilverTable(lake, "stg_orders").catch_up()
    files_before = list_data_files(lake, "bronze")

    with stopping_at(VersionedRecord, "put"):
        maintain_lake(spark, lake.root.path)
    assert read_order_ids() == ["alone", "old", "twice", "twice"]
    assert maintain_lake(spark, lake.root.path).collect() == [
        ("orders", 0, 0, 3, 4, 3, 0)
    ]
    assert [len(loads) for loads in bronze.loads("orders").values()] == [1, 1, 1]
    assert maintain_lake(spark, lake.root.path, expire=True).collect() == [
        ("orders", 1, 1, 2, 3, 3, 1)
    ]
    assert (
        read_order_ids() == ["alone", "twice", "twice"]
        and bronze.days("not ours")
        and files_before < list_data_files(lake, "bronze")
    )
    assert Warehouse(spark, None, lake.root.path).table("stg_orders").count() == 3
    retired_prefixes = sorted(
        Path(row.path).name[:11]
        for row in retired_folders(spark, lake.root.path).collect()
    )
    assert retired_prefixes == ["_load=added", "_load=added", "_load=compa", "day=19"]


@pytest.fixture
def deletions(shop):
    deleted, recreated = (
        {"customer_id": name, "city": f"{name} town"} for name in ("gone", "back")
    )
    messages = feed(
        "customers",
        ("c", 1, None, deleted),
        ("d", 2, deleted, None),
        ("d", 3, recreated, None),
        ("c", 4, None, recreated),
    )
    messages += [
        messages[0]
        | {
            "message_id": 5,
            "message_key": '{"customer_id": "gone"}',
            "payload": "{gone town",
        }
    ]
    order_insert = (
        "c",
        6,
        None,
        {"order_id": "o", "customer_id": "gone", "total_amount": "7.00"},
    )
    return shop(change_feed=messages + feed("orders", order_insert))


def test_interrupted_erasure_completes_on_retry_and_leaves_no_copies(spark, deletions):
    lake = Lake(spark)
    erasure.store_change_data(lake, deletions)
    with stopping_at(Lake, "discard"):
        erasure.erase_deleted_customers(lake)
    assert erasure.erase_deleted_customers(lake).collect() == [("gone", 2, 3, 1, 1, 7)]
    assert collect_as_map(
        lake.read(erasure.ORDERS_TABLE), "customer_id", "total_amount"
    ) == {None: 7}
    all_rows_df = spark.read.option("mergeSchema", "true").parquet(
        *map(str, list_data_files(lake, "archive", "silver"))
    )
    contents = str(collect_rows(all_rows_df.select(F.to_json(F.struct("*")))))
    assert "back town" in contents and "gone town" not in contents


def test_erasure_reports_old_versions_it_is_not_allowed_to_delete(lake, deletions):
    erasure.store_change_data(lake, deletions)
    with pytest.raises(erasure.IncompleteErasureError, match="archive/change_feed/v"):
        erasure.erase_deleted_customers(lake)
    assert lake.read(erasure.ARCHIVE_TABLE).count() == 3
