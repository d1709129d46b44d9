"""Test what the extract jobs write, including after reruns and failures. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from helpers import at, day, collect_as_map, collect_rows
from pyspark.sql import functions as F

from tillhouse.clock import AS_OF, NOW
from tillhouse.ingest.orders import OrdersExtract, Shop, extract_orders
from tillhouse.ingest.pickups import (
    extract_events,
    extract_inventory,
    ingest_event_files,
    ingest_inventory_file,
)
from tillhouse.ingest.products import extract_products
from tillhouse.ingest.recovery import extract_late_orders
from tillhouse.ingest.retention import bronze_retention, expire_partitions
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.quality.log import QualityLog
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import LandingZone

CUSTOMERS = [{"customer_id": "c", "email": "c@shop.example"}]
VALID_EVENT = '{"event_id": "e", "timestamp": "2025-06-17T00:00:00Z", "properties": {"browser": "Lumo"}}'


def order(order_id, updated, status="pending"):
    timestamps = {"created_at": updated, "updated_at": updated, "ingested_at": updated}
    return {
        "order_id": order_id,
        "customer_id": "c",
        "status": status,
        "total_amount": 1,
        **timestamps,
    }


def list_files(lake, pattern):
    return sorted(Path(lake.root.path).glob(pattern))


def collect_ledger_rows(lake):
    runs_df = (
        RunLedger(lake)
        .runs()
        .orderBy("started_at")
        .select("status", "rows_extracted", "rows_written")
    )
    return [tuple(row) for row in runs_df.collect()]


def test_orders_rerun_appends_only_new_rows(spark, shop, lake):
    first = order("a", "2025-06-16", status="lost")
    second = order("b", "2025-06-17")
    for orders, expected in (
        ([first], ["a"]),
        ([first], ["a"]),
        ([first, second], ["a", "b"]),
    ):
        bronze_df = extract_orders(
            spark,
            shop(raw_orders=orders, raw_customers=CUSTOMERS),
            lake_dir=lake.root.path,
        )
        assert sorted(row.order_id for row in bronze_df.collect()) == expected
    assert collect_ledger_rows(lake) == [
        ("success", 1, 1),
        ("success", 0, 0),
        ("success", 1, 1),
    ]
    assert [entry["details"] for entry in collect_rows(QualityLog(lake).read())] == [
        "lost"
    ]
    assert OrdersExtract(lake).watermarks.get("orders", NOW) == at("2025-06-17")

    written_files = list_files(
        lake, "bronze/orders/year=2025/month=06/day=18/*/*.snappy.parquet"
    )
    assert "_ingested_at" in spark.read.parquet(str(written_files[0])).columns
    assert not list_files(lake, "bronze/order_items/**/*.parquet")


def test_uniqueness_check_flags_only_duplicates_within_one_load(spark, shop, lake):
    orders = [
        order("edited", "2025-06-15"),
        order("edited", "2025-06-16"),
        *[order("copied", "2025-06-16")] * 2,
    ]
    extract_orders(
        spark, shop(raw_orders=orders, raw_customers=CUSTOMERS), lake_dir=lake.root.path
    )
    assert [
        (row.check_name, row.details) for row in QualityLog(lake).read().collect()
    ] == [("unique", "copied")] * 2


def test_late_orders_are_recovered_after_backdated_extract(spark, shop, lake):
    orders = [order("taken", "2025-06-10")]
    initial_dir = shop(raw_orders=orders, raw_customers=CUSTOMERS)
    extract_orders(
        spark, initial_dir, run_date=day("2025-06-11"), lake_dir=lake.root.path
    )
    orders.append(order("late", "2025-06-09") | {"ingested_at": "2025-06-12"})
    late_df = extract_late_orders(
        spark, shop(raw_orders=orders, raw_customers=CUSTOMERS), lake_dir=lake.root.path
    )
    assert [row.order_id for row in late_df.collect()] == ["late"]


def test_items_failure_does_not_advance_watermark_and_next_day_retry_is_idempotent(
    spark, shop, lake
):
    data_dir = shop(
        raw_orders=[order("a", "2025-06-16")],
        raw_customers=CUSTOMERS,
        raw_order_items=[{"order_id": "a"}],
    )
    source = Shop.from_folder(spark, data_dir)
    failing = Shop(
        source.orders,
        source.items.withColumn("item_id", F.raise_error("disk gone")),
        source.customers,
    )
    extract = OrdersExtract(lake)
    with pytest.raises(Exception, match="disk gone"):
        extract.run(failing, day("2025-06-17"))
    assert extract.watermarks.read().isEmpty()
    extract.run(source, AS_OF)
    assert (
        extract.stored("orders").count(),
        extract.stored("order_items").count(),
    ) == (1, 1)
    assert collect_ledger_rows(lake) == [("failed", 0, 0), ("success", 1, 1)]


def test_late_orders_are_recovered_once_without_changing_watermark(spark, shop, lake):
    log_entry = {
        "source_name": "orders",
        "entry_type": "watermark",
        "logged_at": "2025-06-17T03:00",
    }
    late_arrival = {"ingested_at": "2025-06-17T04:00"}
    orders = [order("taken", "2025-06-16"), order("new", "2025-06-17T04:00")]
    orders += [
        order("late", "2025-06-16") | late_arrival,
        order("undated", None) | late_arrival,
    ]
    data_dir = shop(
        raw_orders=orders,
        raw_order_items=[{"order_id": "late"}, {"order_id": "new"}],
        raw_customers=CUSTOMERS,
        run_log=[log_entry | {"log_id": 1, "new_watermark": "2025-06-16"}],
    )
    for _ in range(2):
        late_df = extract_late_orders(spark, data_dir, lake_dir=lake.root.path)
        assert sorted(row.order_id for row in late_df.collect()) == ["late", "undated"]
    assert [
        row.order_id for row in OrdersExtract(lake).stored("order_items").collect()
    ] == ["late"]
    bronze_df = extract_orders(spark, data_dir, lake_dir=lake.root.path)
    assert sorted(row.order_id for row in bronze_df.collect()) == [
        "late",
        "new",
        "undated",
    ]


def test_products_rerun_overwrites_only_its_own_partition(spark, shop, lake):
    def run_extract(run_date, *payloads):
        responses = [
            {"payload_id": i, "fetch_date": run_date, "payload": text}
            for i, text in enumerate(payloads)
        ]
        data_dir = shop(product_payloads=responses)
        extract_products(
            spark, data_dir, run_date=day(run_date), lake_dir=lake.root.path
        )

    run_extract("2025-06-16", "[]")
    run_extract("2025-06-17", '[{"id": 1}]')
    run_extract("2025-06-18", '[{"id": 2}]')
    run_extract("2025-06-18", '{"products": [{"id": 3}]}', "<html>")
    bronze_df = spark.read.parquet(Bronze(lake).folder("products").path)
    assert collect_as_map(bronze_df, "product_id", "_run_date") == {
        "1": "2025-06-17",
        "3": "2025-06-18",
    }
    assert Bronze(lake).days("products") == [day("2025-06-17"), day("2025-06-18")]
    assert [row.payload for row in lake.quarantined("products").collect()] == ["<html>"]


def test_inventory_extract_loads_only_run_date_file_and_is_idempotent(
    spark, shop, lake
):
    lines = [
        ("2025-06-17", "old,,,,,,,"),
        ("2025-06-18", "new,,,,,,,"),
        ("2025-06-18", "too,short"),
    ]
    data_dir = shop(
        inventory_lines=[
            {"line_id": i, "file_date": d, "line": line}
            for i, (d, line) in enumerate(lines)
        ]
    )
    for _ in range(2):
        assert [
            row.sku_id
            for row in extract_inventory(
                spark, data_dir, lake_dir=lake.root.path
            ).collect()
        ] == ["new"]
    assert collect_ledger_rows(lake) == [("success", 2, 1), ("success", 0, 0)]
    assert [path.name for path in list_files(lake, "landing/inventory/*.csv")] == [
        "inventory_2025-06-17.csv"
    ]
    assert [
        path.name for path in list_files(lake, "landing/inventory/processed/*/*.csv")
    ] == ["inventory_2025-06-18.csv"]
    assert [row.line for row in lake.quarantined("inventory").collect()] == [
        "too,short"
    ]


def test_ingests_plain_file_with_crlf_line_endings(lake):
    LandingZone(lake, "inventory").folder.put_text(
        "inventory_2025-06-18.csv", "sku_id,x\r\ns,,,,4,,,SUP\r\n\r\n"
    )
    stock_counts = ingest_inventory_file(lake, AS_OF).collect()
    assert [(row.quantity_on_hand, row.supplier_code) for row in stock_counts] == [
        (4, "SUP")
    ]


def test_event_files_load_once_with_all_properties(spark, shop, lake):
    lines = [
        {"line_id": i, "file_name": "a.json", "line": line}
        for i, line in enumerate([VALID_EVENT, "{"])
    ]
    data_dir = shop(event_lines=lines)
    for _ in range(2):
        assert extract_events(spark, data_dir, lake_dir=lake.root.path).count() == 1
    assert collect_ledger_rows(lake) == [("success", 2, 1), ("success", 0, 0)]
    assert (
        spark.read.parquet(Bronze(lake).folder("events").path).first().props.browser
        == "Lumo"
    )


def test_reused_file_name_is_staged_and_loaded_only_if_content_is_new(
    spark, shop, lake
):
    for event_id, expected in (("e", ["e"]), ("f", ["e", "f"]), ("f", ["e", "f"])):
        lines = [
            {
                "line_id": 1,
                "file_name": "a.json",
                "line": VALID_EVENT.replace('"e"', f'"{event_id}"'),
            }
        ]
        events_df = extract_events(
            spark, shop(event_lines=lines), lake_dir=lake.root.path
        )
        assert sorted(row.event_id for row in events_df.collect()) == expected
    assert len(list_files(lake, "landing/events/**/*.txt")) == 2


def test_next_day_retry_after_archive_failure_does_not_duplicate_events(
    spark, lake, monkeypatch
):
    landing = LandingZone(lake, "events")
    landing.folder.put_text("a.json", VALID_EVENT)

    def fail_archive(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(LandingZone, "archive", fail_archive)
        ingest_event_files(lake, day("2025-06-17"))
    assert not landing.processed.exists()
    landing.folder.put_text("b.json", VALID_EVENT.replace('"e"', '"f"'))
    ingest_event_files(lake, AS_OF)
    bronze_df = spark.read.parquet(Bronze(lake).folder("events").path)
    assert collect_as_map(bronze_df, "event_id", "_run_date") == {
        "e": "2025-06-17",
        "f": "2025-06-18",
    }


def write_three_daily_partitions(lake):
    Bronze(lake).append(
        "orders",
        lake.spark.range(3),
        F.lit(day("2025-03-19")) + F.col("id").cast("int"),
    )


def test_retention_deletes_expired_partitions_without_rewriting_others(spark):
    lake = Lake(spark)
    write_three_daily_partitions(lake)
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in list_files(lake, "bronze/orders/*/*/day=2?/*/*.parquet")
    }
    assert (
        len(mtimes) == 2
        and expire_partitions(lake, AS_OF) == expire_partitions(lake, AS_OF) == []
    )
    assert {
        path: path.stat().st_mtime_ns
        for path in list_files(lake, "bronze/**/*.parquet")
    } == mtimes


def test_explicit_lake_dir_expires_partitions_on_request_without_deleting_files(
    spark, shop, lake
):
    write_three_daily_partitions(lake)
    for expire, rows_after in ((False, 1), (True, 0)):
        report_df = bronze_retention(
            spark, shop(), lake_dir=lake.root.path, expire=expire
        ).filter("expired")
        assert collect_as_map(report_df, "partition_path", "rows_after") == {
            "bronze/orders/year=2025/month=03/day=19": rows_after
        }
    assert [folder.name for folder in expire_partitions(lake, AS_OF)] == ["day=19"]
    assert (
        len(Bronze(lake).days("orders")) == 2
        and len(list_files(lake, "bronze/orders/*/*/day=*")) == 3
    )
