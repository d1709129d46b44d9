"""Tests for streaming jobs across restarts, redeliveries and different batch boundaries, using synthetic messages."""

import json
import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from awkward_shop import EdgeCaseShopGenerator
from helpers import (
    assert_matches_sql,
    at,
    collect_as_map,
    collect_rows,
    run_cases_concurrently,
    write_raw_tables,
)
from pyspark.errors import StreamingQueryException
from shop_rows import event, feed, order

from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources import kafka
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.change_feed import CUSTOMERS
from tillhouse.sources.lake import Lake
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.raw import raw_path, read_raw
from tillhouse.sources.tables import AppendOnlyTable, ChangelogTable
from tillhouse.streaming import cdc, ingest, purchases, replication, traffic
from tillhouse.streaming.replay import ARRIVAL_TIME_COLUMNS, replay

EVENTS, FEED = "web_events", "change_feed"

CONSUMERS = {
    "cdc_daily_revenue": (lambda lake, _: cdc.StreamingDailyRevenue(lake), [FEED]),
    "cdc_category_sales": (
        lambda lake, shop: cdc.StreamingCategorySales(lake, shop.table("stg_products")),
        [FEED],
    ),
    "cdc_replication_lag": (lambda lake, _: replication.ReplicationLag(lake), [FEED]),
    "stream_event_ingest": (lambda lake, _: ingest.EventIngest(lake), ["event_lines"]),
    "stream_funnel_by_channel": (lambda lake, _: traffic.ChannelFunnel(lake), [EVENTS]),
    "stream_trending_products": (
        lambda lake, _: traffic.TrendingProducts(lake),
        [EVENTS],
    ),
    "stream_user_visits": (lambda lake, _: traffic.UserVisits(lake), [EVENTS]),
    "stream_delivery_monitor": (
        lambda lake, _: traffic.DeliveryMonitor(lake),
        [EVENTS],
    ),
    "stream_abandoned_carts": (
        lambda lake, _: purchases.AbandonedCarts(lake),
        [EVENTS],
    ),
    "stream_purchase_matching": (
        lambda lake, _: purchases.PurchaseMatching(lake),
        [EVENTS, "raw_orders"],
    ),
}


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseShopGenerator(seed=2).tables()
    )


def stop_and_restart(spark, data_dir, name):
    """Fail a consumer after it writes its last micro-batch but before Spark commits it, then restart it."""
    lake, (job_factory, sources) = Lake(spark), CONSUMERS[name]
    job = job_factory(lake, Warehouse(spark, data_dir))
    original_process = job.process

    def fail_after_write(batch_df, batch_id):
        original_process(batch_df, batch_id)
        if batch_id == 1:
            raise OSError("stopped")

    job.process = fail_after_write
    with pytest.raises(StreamingQueryException, match="stopped"):
        replay(job, data_dir, *sources, waves=2)
    return replay(
        job_factory(lake, Warehouse(spark, data_dir)), data_dir, *sources
    ).toArrow()


@pytest.fixture(scope="module")
def restarts(request, spark, awkward):
    yield from run_cases_concurrently(
        request, lambda name: stop_and_restart(spark, awkward, name)
    )


@pytest.mark.parametrize("name", CONSUMERS)
def test_written_but_uncommitted_batch_is_applied_exactly_once(restarts, awkward, name):
    assert_matches_sql(restarts[(name,)].result(), name, awkward)


@pytest.fixture(scope="module")
def from_folders(request, spark, awkward, tmp_path_factory):
    """Run each consumer on multi-file source tables whose files mix early and late rows."""
    data_dir = str(tmp_path_factory.mktemp("folders"))
    for table in ARRIVAL_TIME_COLUMNS:
        rows = pq.read_table(raw_path(awkward, table))
        table_dir = Path(raw_path(data_dir, table))
        table_dir.mkdir()
        for part in range(2):
            pq.write_table(
                rows.take(list(range(part, len(rows), 2))),
                table_dir / f"{part}.parquet",
            )

    def run_consumer(name):
        job_factory, sources = CONSUMERS[name]
        return replay(
            job_factory(Lake(spark), Warehouse(spark, awkward)),
            data_dir,
            *sources,
            waves=2,
        ).toArrow()

    yield from run_cases_concurrently(request, run_consumer)


@pytest.mark.parametrize("name", CONSUMERS)
def test_result_is_independent_of_file_layout(from_folders, awkward, name):
    assert_matches_sql(from_folders[(name,)].result(), name, awkward)


def test_failure_between_table_writes_causes_no_data_loss(
    spark, lake, awkward, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangelogTable, "merge_sums", fail_write)
        replay(traffic.ChannelFunnel(lake), awkward, EVENTS)
    resumed = replay(traffic.ChannelFunnel(lake), awkward, EVENTS, waves=2)
    assert_matches_sql(resumed.toArrow(), "stream_funnel_by_channel", awkward)


def page_view(event_id, event_time, received_at):
    times = {
        "event_time": f"2025-06-01T{event_time}",
        "received_at": f"2025-06-01T{received_at}",
    }
    return {
        "event_id": event_id,
        "session_id": "s",
        "user_id": "u",
        "event_type": "page_view",
        **times,
    }


def test_rerun_processes_only_new_events(spark, shop, lake):
    # Most events share an arrival time, so the replay produces fewer micro-batches than requested.
    initial_events = [
        *(page_view(event_id, "10:00", "10:00") for event_id in "abcd"),
        page_view("e", "10:01", "10:01"),
    ]
    for events in (
        initial_events,
        initial_events,
        [*initial_events, page_view("f", "10:05", "10:06")],
    ):
        hourly_stats = traffic.stream_delivery_monitor(
            spark, shop(web_events=events), lake_dir=lake.root.path
        )
        assert [(row.messages, row.redeliveries) for row in hourly_stats.collect()] == [
            (len(events), 0)
        ]


@pytest.fixture(params=["one file", "folder"])
def growing(request, shop, tmp_path):
    """Provide a function that appends to a raw table, by rewriting or adding a file, and returns the data directory."""
    all_rows = []

    def append_rows(table, rows):
        all_rows.extend(rows)
        if request.param == "one file":
            return shop(**{table: all_rows})
        (table_dir := Path(raw_path(str(tmp_path), table))).mkdir(exist_ok=True)
        file = table_dir / f"{len(all_rows)}.parquet"
        pq.write_table(pq.read_table(raw_path(shop(**{table: rows}), table)), file)
        # Backdate the file, since a copied file may retain an old modification time.
        os.utime(file, (time.time() - 30 * 86_400 * len(all_rows),) * 2)
        return str(tmp_path)

    return append_rows


def test_resumed_ingest_processes_lines_with_equal_or_earlier_arrival_times(
    spark, lake, growing
):
    def make_line(line_id, event_id, landed_day):
        message = json.dumps(
            {"event_id": event_id, "timestamp": "2025-06-01T10:00:00Z"}
        )
        return {
            "line_id": line_id,
            "file_name": "a",
            "landed_at": f"2025-06-0{landed_day}",
            "line": message,
        }

    new_lines = [
        make_line(3, "same time", 5),
        make_line(4, "earlier", 1),
        make_line(5, "known", 6),
        make_line(6, "overtaken", 1),
    ]
    for lines in ([make_line(1, "known", 5), make_line(2, "overtaken", 5)], new_lines):
        events = replay(
            ingest.EventIngest(lake),
            growing("event_lines", lines),
            "event_lines",
            waves=1,
        )
    assert collect_as_map(events, "event_id", "line_id") == {
        "known": 1,
        "same time": 3,
        "earlier": 4,
        "overtaken": 6,
    }
    assert (
        spark.read.parquet(lake.folder("bronze.clickstream").path)
        .filter("event_id = 'known'")
        .count()
        == 1
    )


def test_resumed_cdc_processes_messages_with_old_arrival_times(spark, lake, growing):
    first, same_time, backdated = feed(
        "orders", *(("c", lsn, None, {"order_id": str(lsn)}) for lsn in (1, 2, 3))
    )
    for messages in ([first], [same_time, backdated | {"received_at": "2025-05-20"}]):
        data_dir = growing(FEED, messages)
        orders = cdc.cdc_apply_orders(spark, data_dir, lake_dir=lake.root.path)
        hourly_lag = replication.cdc_replication_lag(
            spark, data_dir, lake_dir=lake.root.path
        )
    assert collect_as_map(orders, "order_id", "lsn") == {"1": 1, "2": 2, "3": 3}
    assert collect_as_map(hourly_lag, "hour_start", "messages") == {
        at("2025-06-01"): 2,
        at("2025-05-20"): 1,
    }


@pytest.mark.parametrize(
    "make, table",
    [
        (ingest.EventIngest, "event_lines"),
        (lambda lake: cdc.CdcReplicator(lake, "mirror", CUSTOMERS), FEED),
    ],
)
def test_ingest_and_replication_batches_do_not_read_stored_data(
    lake, awkward, make, table, monkeypatch
):
    job = make(lake)
    job.result = lambda: None
    for cls, method in ((AppendOnlyTable, "read_parts"), (Bronze, "read")):
        monkeypatch.delattr(cls, method)
    replay(job, awkward, table, waves=2)


def test_stateful_stream_batches_keep_aqe_enabled(shop, lake):
    job = traffic.ChannelFunnel(lake)
    aqe_settings = []
    job.count = lambda batch: aqe_settings.append(
        batch.messages.sparkSession.conf.get("spark.sql.adaptive.enabled")
    )
    replay(job, shop(web_events=[page_view("a", "10:00", "10:00")]), EVENTS)
    assert aqe_settings == ["true"]


def test_category_sales_reflect_item_reassignment_and_category_change(
    spark, shop, lake
):
    item = {
        "item_id": "i",
        "order_id": "a",
        "product_id": "1",
        "quantity": 1,
        "unit_price": "5",
    }
    inserts = (
        ("c", lsn, None, {"order_id": order_id, "total_amount": "5"})
        for lsn, order_id in enumerate("ab")
    )
    initial_feed = feed("orders", *inserts) + feed("order_items", ("c", 2, None, item))
    updated_feed = initial_feed + feed(
        "order_items", ("u", 3, item, item | {"order_id": "b"})
    )
    for messages, category in (
        (initial_feed, "lamps"),
        (updated_feed, "lamps"),
        (updated_feed, "lights"),
    ):
        data_dir = shop(
            change_feed=messages,
            raw_products=[{"product_id": "1", "price": 5, "category": category}],
        )
        sales = cdc.cdc_category_sales(spark, data_dir, lake_dir=lake.root.path)
        assert collect_as_map(sales, "category", "revenue") == {category: 5}


def test_customer_orders_are_recomputed_only_on_segment_change(
    spark, shop, lake, monkeypatch
):
    def contributions_spy(job, affected_orders):
        recomputed_counts.append(affected_orders.count())
        return original_contributions(job, affected_orders)

    recomputed_counts = []
    original_contributions = cdc.StreamingCategorySales._contributions
    monkeypatch.setattr(cdc.StreamingCategorySales, "_contributions", contributions_spy)
    customer = {"customer_id": "c", "segment": "consumer"}
    item = {
        "item_id": "i",
        "order_id": "a",
        "product_id": "1",
        "quantity": 1,
        "unit_price": "5",
    }
    messages = feed(
        "orders",
        ("c", 1, None, {"order_id": "a", "customer_id": "c", "total_amount": "5"}),
    )
    messages += feed("order_items", ("c", 2, None, item))
    changes = [
        ("c", 3, None, customer),
        ("u", 4, customer, customer | {"city": "Ulm"}),
        ("d", 5, customer, None),
    ]
    for change, segment in zip(changes, ["consumer", "consumer", "unknown"]):
        messages += feed("customers", change)
        data_dir = shop(
            change_feed=messages,
            raw_products=[{"product_id": "1", "price": 5, "category": "lamps"}],
        )
        assert collect_as_map(
            cdc.cdc_category_sales(spark, data_dir, lake_dir=lake.root.path),
            "segment",
            "revenue",
        ) == {segment: 5}
    assert recomputed_counts == [1, 0, 1]


def test_revenue_is_retracted_when_change_omits_original_date(spark, shop):
    def make_order(order_id, year, total):
        return {
            "order_id": order_id,
            "created_at": f"{year}-03-01T12:00:00Z",
            "total_amount": str(total),
        }

    inserts = [
        ("c", lsn, None, make_order(key, 2019 + lsn, 10**lsn))
        for lsn, key in enumerate(["moved", "gone", "kept"])
    ]
    changes = feed(
        "orders",
        ("u", 4, None, make_order("moved", 2024, 7)),
        ("d", 5, {"order_id": "gone"}, None),
    )
    stale_changes = feed("orders", ("u", 3, None, make_order("gone", 2022, 3)))
    batches = enumerate([feed("orders", *inserts), changes * 2, stale_changes * 3], 1)
    messages = [
        message | {"received_at": f"2025-06-0{day}"}
        for day, batch in batches
        for message in batch
    ]
    revenue = cdc.cdc_daily_revenue(spark, shop(change_feed=messages))
    assert {row.date.year: row.total_revenue for row in revenue.collect()} == {
        2021: 100,
        2024: 7,
    }


def test_late_event_moves_session_to_earlier_date(spark, shop):
    late_event = event("s", "session_start", "2024-01-01T10:00") | {
        "received_at": "2025-06-02"
    }
    data_dir = shop(
        web_events=[event("s", "add_to_cart", "2025-06-01T10:00"), late_event]
    )
    funnel = traffic.stream_funnel_by_channel(spark, data_dir).collect()
    assert [(row.date.year, row.sessions, row.add_to_carts) for row in funnel] == [
        (2024, 1, 1)
    ]


def test_purchase_joins_order_across_distant_dates_in_either_arrival_order(spark, shop):
    events = [
        event(key, "purchase_complete", f"2025-06-0{day}", order_id=key)
        for day, key in enumerate("ab", 1)
    ]
    orders = [
        order(key, 5, created=f"202{day}-01-01", landed=f"2025-05-0{day}")
        for day, key in enumerate("ba", 1)
    ]
    matches = purchases.stream_purchase_matching(
        spark, shop(web_events=events, raw_orders=orders)
    )
    assert collect_as_map(matches, "order_id", "outcome") == {
        "a": "time_mismatch",
        "b": "time_mismatch",
    }


def test_multi_file_table_is_streamed_in_place(spark, lake, awkward, tmp_path):
    events = pq.read_table(raw_path(awkward, EVENTS))
    table_dir = Path(raw_path(str(tmp_path), EVENTS))
    table_dir.mkdir()
    job = traffic.DeliveryMonitor(lake)
    for new_parts in ([0, 1], [2]):
        for part in new_parts:
            pq.write_table(
                events.take(list(range(part, len(events), 3))),
                table_dir / f"{part}.parquet",
            )
        hourly_stats = replay(job, str(tmp_path), EVENTS)
    assert_matches_sql(hourly_stats.toArrow(), "stream_delivery_monitor", awkward)
    assert job.hours.versions() == [0, 1, 2] and not (job.folder / "replay").exists()


def test_out_of_order_update_does_not_restore_deleted_row(spark, shop, lake):
    def make_payload(op, lsn, key):
        image = {"customer_id": key, "city": f"city {lsn}"}
        return json.dumps(
            {
                "op": op,
                "source": {"lsn": lsn},
                "before" if op == "d" else "after": image,
            }
        )

    payloads = [make_payload("d", 5, "gone"), make_payload("d", 6, "back"), None, "{"]
    payloads += [make_payload("u", 4, "gone"), make_payload("c", 7, "back")]
    messages = [
        {
            "message_id": i,
            "topic": CUSTOMERS.name,
            "payload": payload,
            "received_at": f"2025-06-0{i + 1}",
        }
        for i, payload in enumerate(payloads)
    ]
    customers = cdc.cdc_apply_customers(
        spark, shop(change_feed=messages), lake_dir=lake.root.path
    )
    assert collect_as_map(customers, "customer_id", "city") == {"back": "city 7"}
    assert [row.payload for row in lake.quarantined("cdc_customers").collect()] == ["{"]


def test_late_event_merges_two_visits_and_is_reported_once(spark, shop, lake):
    late_event = page_view("bridge", "10:30", "18:00")
    data_dir = shop(
        web_events=[
            page_view("a", "10:00", "10:00"),
            page_view("b", "11:00", "11:10"),
            late_event,
            late_event,
        ]
    )
    visits = collect_rows(traffic.stream_user_visits(spark, data_dir))
    assert [(v["visit_start"], v["visit_end"], v["event_count"]) for v in visits] == [
        (at("2025-06-01T10:00"), at("2025-06-01T11:00"), 3)
    ]
    monitor = traffic.DeliveryMonitor(lake)
    replay(monitor, data_dir, EVENTS)
    assert collect_as_map(monitor.late_events.read(), "event_id", "user_id") == {
        "bridge": "u"
    }


def test_duplicate_or_stale_inventory_file_leaves_result_unchanged(spark, lake):
    job = ingest.InventoryUpsert(lake)
    landing = LandingZone(lake, "inventory_stream")
    latest_csv = "s,,,,1,,2025-06-10,\ns,,,,2,,2025-06-10,\nrejected\n"
    files = [
        ("a", "2025-06-16", latest_csv),
        ("a", "2025-06-17", "s,,,,3,,2025-06-09,\n"),
        ("b", "2025-06-16", latest_csv),
    ]
    for sender, file_date, text in files:
        (landing.folder / sender).put_text(f"inventory_{file_date}.csv", text)
        job.catch_up(landing.stream("*/inventory_*.csv"))
        assert collect_as_map(job.result(), "sku_id", "quantity_on_hand") == {"s": 2}
    assert {row.line for row in lake.quarantined(job.name).collect()} == {"rejected"}


def test_kafka_records_convert_to_raw_table_schemas(spark, small_shop):
    message = {
        "event_id": "e",
        "session_id": "s",
        "event_type": "page_view",
        "timestamp": "2025-06-01T10:00:00Z",
    }
    values = [json.dumps(message), "{", None]
    records = create_literal_df(
        spark,
        "key string, value string, topic string, partition int, offset bigint, timestamp timestamp",
        [
            {"value": value, "topic": "shop.public.orders", "offset": i}
            for i, value in enumerate(values)
        ],
    )
    records = records.withColumns(
        {name: records[name].cast("binary") for name in ("key", "value")}
    )
    converters = {
        "event_lines": kafka.as_event_lines,
        "web_events": lambda df: kafka.parse_web_events(df)[0],
        "change_feed": kafka.as_change_feed,
    }
    for table, convert in converters.items():
        assert convert(records).dtypes == read_raw(spark, small_shop, table).dtypes
    events, rejected = kafka.parse_web_events(records)
    assert [row.event_id for row in events.collect()] == ["e"]
    assert collect_as_map(rejected, "line", "reason") == {"{": "malformed"}
    assert {row.topic for row in kafka.as_change_feed(records).collect()} == {
        "cdc.orders"
    }
