"""Tests for the silver and gold models against hand-calculated results."""

from decimal import Decimal
from pathlib import Path

import pytest
from helpers import day, collect_as_map, collect_rows
from shop_rows import item, order

from tillhouse.models import builds
from tillhouse.models.catalog import product_catalog_load
from tillhouse.models.incremental import IncrementalDailyRevenue
from tillhouse.models.merged import IncrementalSilverTable
from tillhouse.models.stock_history import HISTORY_TABLE, inventory_health_backfill
from tillhouse.serving.inventory import inventory_health_list
from tillhouse.serving.products import top_products_list
from tillhouse.serving.revenue import (
    category_last_days,
    revenue_last_days,
    revenue_month_summary,
    revenue_trend,
)
from tillhouse.sources.raw import read_raw


def test_order_deduplication_uses_latest_version_without_fallback(spark, shop):
    orders = [
        order("spoilt", 10),
        order("spoilt", 0, updated="2025-06-02", landed="2025-06-02"),
        order("undated", 1, updated=None),
        order("undated", 2, updated="2025-06-09", landed="2025-06-09"),
        order("tied", 3),
        order("tied", 4, landed="2025-06-03"),
    ]
    cleaned_df = builds.stg_orders(spark, shop(raw_orders=orders))
    assert collect_as_map(cleaned_df, "order_id", "total_amount") == {
        "undated": 1,
        "tied": 4,
    }


def test_rolling_revenue_window_skips_days_without_orders(spark, shop):
    days = [1, 2, 3, 5, 8, 9, 10, 20]
    orders = [order(f"o{n}", 10 * n, created=f"2025-05-{n:02}") for n in days] + [
        order("no date", 1, created=None)
    ]
    rows_by_date = {
        row["date"]: row
        for row in collect_rows(
            builds.mart_daily_revenue(spark, shop(raw_orders=orders))
        )
    }
    assert rows_by_date[day("2025-05-01")]["revenue_growth_pct"] is None
    assert rows_by_date[day("2025-05-05")]["revenue_growth_pct"] == Decimal("66.67")
    assert rows_by_date[day("2025-05-20")]["revenue_7day_avg"] == Decimal("81.43")
    assert rows_by_date[None]["prev_day_revenue"] == 200


def test_days_of_stock_uses_average_over_days_with_sales(spark, shop):
    orders = [
        order("a", 1, "2025-06-01"),
        order("b", 1, "2025-06-10"),
        order("old", 1, "2025-05-18"),
    ]
    orders.append(order("off", 1, "2025-06-11", status="cancelled"))
    items = [item("1", "a", "p", 3, 1), item("2", "b", "p", 5, 1)]
    items += [item("3", "old", "p", 50, 1), item("4", "off", "p", 9, 1)]
    stock_levels = {
        "negative": (-4, 5),
        "low": (4, 5),
        "edge": (15, 5),
        "no reorder point": (1, 0),
    }
    inventory_rows = [
        {
            "sku_id": sku,
            "product_id": "p",
            "quantity_on_hand": quantity,
            "reorder_point": reorder_point,
            "line_id": i,
        }
        for i, (sku, (quantity, reorder_point)) in enumerate(stock_levels.items())
    ]
    data_dir = shop(
        raw_orders=orders, raw_order_items=items, raw_inventory=inventory_rows
    )
    mart_df = builds.mart_inventory_health(spark, data_dir)
    expected_flags = {
        "negative": "out_of_stock",
        "low": "low_stock",
        "edge": "healthy",
        "no reorder point": "overstock",
    }
    assert collect_as_map(mart_df, "sku_id", "status_flag") == expected_flags
    assert collect_as_map(mart_df, "sku_id", "days_of_stock")["edge"] == Decimal("3.8")
    later_mart_df = builds.mart_inventory_health(
        spark, data_dir, as_of=day("2025-07-05")
    )
    assert collect_as_map(later_mart_df, "sku_id", "days_of_stock")["edge"] == 3


def test_top_products_ranks_ties_equally_and_keeps_unknown_products(spark, shop):
    items = [
        item("1", "a", "x", 1, 10),
        item("2", "a", "y", 2, 5),
        item("3", "a", None, 3, 1),
    ]
    mart_df = builds.mart_top_products(
        spark, shop(raw_orders=[order("a", 23)], raw_order_items=items)
    )
    assert collect_as_map(mart_df, "product_id", "rank") == {"x": 1, "y": 1, None: 3}
    assert collect_as_map(mart_df, "product_id", "units_rank") == {
        "x": 3,
        "y": 2,
        None: 1,
    }


def test_flat_revenue_reports_zero_growth_not_null(spark, shop):
    data_dir = shop(
        raw_orders=[order("a", 5, "2024-12-31"), order("b", 5, "2025-01-31")]
    )
    summary = collect_rows(
        revenue_month_summary(spark, data_dir, as_of=day("2025-01-02"))
    )
    assert summary == [
        {
            "total_revenue_mtd": 5,
            "order_count_mtd": 1,
            "aov": 5.0,
            "revenue_growth_pct": 0,
        }
    ]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (revenue_last_days, {"days": 0}),
        (category_last_days, {"days": 366}),
        (inventory_health_list, {"limit": 501}),
        (top_products_list, {"limit": 51}),
    ],
)
def test_rejects_out_of_range_options(spark, small_shop, job, options):
    with pytest.raises(ValueError):
        job(spark, small_shop, **options)


def test_inventory_health_list_filters_by_status(spark, small_shop):
    rows = collect_rows(
        inventory_health_list(spark, small_shop, status="low_stock", limit=3)
    )
    assert sorted((row["row_no"], row["status_flag"]) for row in rows) == [
        (n, "low_stock") for n in (1, 2, 3)
    ]


def test_reports_read_materialized_marts_from_lake(spark, shop, lake):
    builds.mart_daily_revenue(
        spark, shop(raw_orders=[order("a", 7)]), lake_dir=lake.root.path
    )
    assert collect_as_map(
        revenue_trend(spark, shop(), lake_dir=lake.root.path), "row_no", "total_revenue"
    ) == {1: 7}


def test_top_products_match_with_and_without_materialized_mart(
    spark, small_shop, shop, lake
):
    builds.mart_top_products(spark, small_shop, lake_dir=lake.root.path)
    mart_rows = collect_rows(top_products_list(spark, shop(), lake_dir=lake.root.path))
    assert len(mart_rows) == 10 and mart_rows == collect_rows(
        top_products_list(spark, small_shop)
    )


def test_repeated_order_merge_writes_no_changes(spark, small_shop, lake):
    raw_df = read_raw(spark, small_shop, "raw_orders")
    orders = IncrementalSilverTable(lake, "stg_orders")
    revenue = IncrementalDailyRevenue(lake, orders)
    orders.merge(raw_df)
    second_commit = orders.merge(raw_df)
    revenue.refresh()
    revenue.refresh()
    assert revenue.mart.commits() == [0, second_commit]
    assert (
        orders.newest.changes(second_commit).isEmpty()
        and revenue.mart.changes(second_commit).isEmpty()
    )
    assert set(revenue.mart.read().collect()) == set(
        builds.mart_daily_revenue(spark, small_shop).collect()
    )


def test_catalog_load_is_idempotent(spark, shop, lake):
    payload = '[{"id": 1, "title": "new name", "price": 2}, {"id": 2, "title": "stool", "price": 3}, {"id": 3}]'
    data_dir = shop(
        raw_products=[
            {"product_id": "1", "title": "lamp", "ingested_at": "2025-06-01"}
        ],
        product_payloads=[
            {"payload_id": 1, "fetch_date": "2025-06-18", "payload": payload}
        ],
    )
    for _ in range(2):
        catalog_df = product_catalog_load(spark, data_dir, lake_dir=lake.root.path)
        assert collect_as_map(catalog_df, "product_id", "title") == {
            "1": "lamp",
            "2": "stool",
        }
    assert {row.reason for row in lake.quarantined("listings").collect()} == {
        "no title, no price"
    }


def test_single_date_backfill_overwrites_only_that_partition(spark, shop, lake):
    def make_inventory_rows(quantity):
        dates = ("2025-06-01", "2025-06-02")
        base_row = {"sku_id": "s", "quantity_on_hand": quantity}
        return [
            base_row | {"file_date": file_date, "line_id": i}
            for i, file_date in enumerate(dates)
        ]

    inventory_health_backfill(
        spark, shop(raw_inventory=make_inventory_rows(5)), lake_dir=lake.root.path
    )
    updated_dir = shop(raw_inventory=make_inventory_rows(8))
    result_df = inventory_health_backfill(
        spark, updated_dir, only=day("2025-06-02"), lake_dir=lake.root.path
    )
    assert collect_as_map(result_df, "as_of_date", "units_on_hand") == {
        day("2025-06-01"): 5,
        day("2025-06-02"): 8,
    }
    assert len(list(Path(lake.folder(HISTORY_TABLE).path).glob("as_of_date=*"))) == 2
