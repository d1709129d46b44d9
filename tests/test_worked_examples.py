"""Edge-case tests for analytics and merge jobs, with hand-calculated expected results."""

import pytest
from helpers import at, day, collect_as_map, collect_rows
from shop_rows import count, event, feed, item, order

from tillhouse.analytics.changes import (
    cdc_customer_history,
    cdc_gap_audit,
    cdc_order_status_flow,
)
from tillhouse.analytics.customers import customer_cohorts, customer_value_scores
from tillhouse.analytics.finance import revenue_bridge_monthly
from tillhouse.analytics.products import price_at_sale, product_abc_classes
from tillhouse.analytics.sessions import purchase_attribution, session_summary
from tillhouse.analytics.stock import reorder_suggestions
from tillhouse.ingest.orders import OrdersExtract
from tillhouse.ingest.recovery import extract_orders_catch_up
from tillhouse.models.builds import mart_funnel_daily
from tillhouse.models.incremental import daily_revenue_restatement, stg_orders_merge
from tillhouse.models.warehouse import Warehouse
from tillhouse.quality.audits import source_freshness


def values(df, *columns):
    return {tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))}


def test_funnel_depth_allows_tied_timestamps_but_not_out_of_order_steps(
    spark, shop, lake
):
    tied = [
        event("tied", step, "2025-06-01T10:00")
        for step in ("product_view", "page_view", "session_start")
    ]
    early = [
        event("early", "page_view", "2025-06-01T09:00", None),
        event("early", "session_start", "2025-06-01T10:00"),
    ]
    events = [
        *tied,
        *tied,
        *early,
        event("headless", "purchase_complete", "2025-06-01T10:00"),
    ]
    session_summary(spark, shop(web_events=events), lake_dir=lake.root.path)
    sessions = lake.read("gold.session_summary")
    actual = values(
        sessions, "session_id", "user_id", "event_count", "funnel_depth", "purchased"
    )
    assert actual == {
        ("tied", "u", 3, 3, False),
        ("early", "u", 2, 1, False),
        ("headless", "u", 1, 0, True),
    }


def test_attribution_window_includes_touch_exactly_168_hours_before_purchase(
    spark, shop
):
    events = [
        event(
            "a", "session_start", "2025-06-01T09:59:59.999999", traffic_source="too old"
        ),
        event("b", "session_start", "2025-06-01T10:00", traffic_source="mail"),
        event("c", "session_start", "2025-06-08T10:00", traffic_source="search"),
        event("c", "purchase_complete", "2025-06-08T10:00", order_value=30),
        event("d", "purchase_complete", "2025-06-08T10:00", None, order_value=5),
    ]
    attribution = values(purchase_attribution(spark, shop(web_events=events)))
    assert attribution == {
        ("mail", 1, 30, 0, 0),
        ("search", 0, 0, 1, 30),
        ("unknown", 1, 5, 1, 5),
    }


def test_price_at_sale_uses_version_effective_at_order_time(spark, shop):
    prices = {"2025-02-10": 10, "2025-05-10": 20, "2025-06-10": 0}
    versions = [
        {"product_id": "1", "price": price, "updated_at": valid_from}
        for valid_from, price in prices.items()
    ]
    times = [
        "2025-01-05",
        "2025-03-15",
        "2025-05-09T23:59:59",
        "2025-05-10",
        "2025-07-01",
    ]
    orders = [order(time, 8, time) for time in times]
    items = [item(time, time, "1", 1, 8) for time in times]
    monthly = price_at_sale(
        spark, shop(raw_products=versions, raw_orders=orders, raw_order_items=items)
    )
    actual = values(
        monthly.selectExpr(
            "month(order_month)", "priced_items", "list_revenue", "string(markdown_pct)"
        )
    )
    assert actual == {
        (1, 0, 0, None),
        (3, 1, 10, "20.00"),
        (5, 2, 30, "46.67"),
        (7, 0, 0, None),
    }


def test_customer_history_closes_version_on_delete_and_ignores_untracked_changes(
    spark, shop
):
    row_a, row_b = ({"customer_id": "c", "city": city} for city in "AB")
    changes = [
        ("c", 1, None, row_a),
        ("u", 2, row_a, row_a | {"email": "x"}),
        ("d", 3, row_a, None),
        ("c", 4, None, row_b),
    ]
    history = cdc_customer_history(
        spark, shop(change_feed=feed("customers", *reversed(changes)))
    )
    periods = history.selectExpr(
        "version_no", "city", "bigint(valid_from)", "bigint(valid_to)", "is_current"
    )
    assert values(periods) == {(1, "A", 1, 3, False), (2, "B", 4, None, True)}


def test_cdc_gaps_are_detected_and_wait_is_measured_from_status_entry(spark, shop):
    pending, packed, shipped = (
        {"order_id": "o", "status": status}
        for status in ("pending", "packed", "shipped")
    )
    changes = [
        ("c", 1, None, pending),
        ("u", 3, pending, pending),
        ("u", 7, packed, shipped),
        ("d", 9, shipped, None),
    ]
    data_dir = shop(
        change_feed=feed("orders", *changes, ("u", 12, None, {"order_id": "stray"}))
    )
    assert values(cdc_gap_audit(spark, data_dir), "lsn", "problem") == {
        (7, "missing_update"),
        (12, "missing_insert"),
    }
    transitions = values(
        cdc_order_status_flow(spark, data_dir),
        "from_status",
        "to_status",
        "max_wait_ms",
    )
    assert transitions == {("pending", "shipped", 6000), ("shipped", "(deleted)", 2000)}


def test_session_spanning_midnight_counts_on_start_date(spark, shop):
    events = [
        event("a", "product_view", "2025-06-01T23:59"),
        event("a", "purchase_complete", "2025-06-02T00:01"),
    ]
    funnel = mart_funnel_daily(
        spark, shop(web_events=[*events, event("b", "add_to_cart", "2025-06-02T00:00")])
    )
    rates = values(funnel, "date", "sessions", "cvr_pct", "cart_rate_pct")
    assert rates == {(day("2025-06-01"), 1, 100, 0), (day("2025-06-02"), 1, 0, None)}


def test_order_merge_restates_affected_dates_and_rolling_windows(spark, shop, lake):
    later = {"updated": "2025-06-12", "landed": "2025-06-12"}
    orders = [
        order("same", 1, "2025-05-01"),
        order("same", 9, "2025-05-01", "2025-05-01", "2025-06-12"),
    ]
    orders += [
        order("edited", 2, "2025-05-02"),
        order("edited", 3, "2025-05-02", **later),
    ]
    orders += [
        order("on the line", 4, "2025-05-03", landed="2025-06-11T03:00"),
        order("new", 6, "2025-05-05", **later),
    ]
    data_dir = shop(
        raw_orders=[
            *orders,
            order("void", 5, "2025-05-04"),
            order("void", 0, "2025-05-04", **later),
        ]
    )
    assert collect_as_map(
        stg_orders_merge(spark, data_dir, lake_dir=lake.root.path),
        "order_id",
        "change_type",
    ) == {
        "same": "unchanged",
        "edited": "updated",
        "on the line": "unchanged",
        "void": "deleted",
        "new": "inserted",
    }
    stg_orders = Warehouse(spark, None, lake.root.path).table("stg_orders")
    assert values(stg_orders, "total_amount") == {(1,), (3,), (4,), (6,)}
    daily_rows = daily_revenue_restatement(spark, data_dir).orderBy("date").collect()
    assert [row.change_type for row in daily_rows] == [
        "unchanged",
        "restated",
        "window_only",
        "removed",
        "added",
    ]


def test_catch_up_includes_row_landed_at_cutoff_and_misses_late_row_at_watermark(
    spark, shop, lake
):
    orders = [order("first", 1, updated="2025-06-16", landed="2025-06-17T03:00")]
    orders += [
        order(date, 1, updated=date, landed="2025-06-17T03:00:01")
        for date in ("2025-06-16", "2025-06-17")
    ]
    items = [item("i", "2025-06-17", "1", 1, 1)]
    data_dir = shop(
        raw_orders=orders, raw_order_items=items, raw_customers=[{"customer_id": "c"}]
    )
    runs = extract_orders_catch_up(spark, data_dir, days=2, lake_dir=lake.root.path)
    report = values(
        runs, "watermark_to", "orders_extracted", "items_extracted", "orders_missed"
    )
    assert report == {(at("2025-06-16"), 1, 0, 0), (at("2025-06-17"), 1, 1, 1)}
    assert values(OrdersExtract(lake).stored("orders"), "order_id") == {
        ("first",),
        ("2025-06-17",),
    }


def test_cohorts_use_calendar_months_and_tied_customers_get_equal_scores(spark, shop):
    purchases = [
        ("a", "2025-01-31", 10),
        ("a", "2025-02-01", 10),
        ("b", "2025-01-01", 5),
        ("c", "2025-01-01", 5),
    ]
    orders = [
        order(customer + date, total, date) | {"customer_id": customer}
        for customer, date, total in purchases
    ]
    data_dir = shop(
        raw_orders=[*orders, order("void", 99, "2024-12-01", status="cancelled")]
    )
    cohorts = customer_cohorts(spark, data_dir)
    cohorts = cohorts.selectExpr(
        "months_since", "cohort_size", "revenue", "string(retention_pct)"
    )
    assert values(cohorts) == {(0, 3, 20, "100.00"), (1, 3, 10, "33.33")}
    scores = values(
        customer_value_scores(spark, data_dir).drop(
            "recency_days", "order_count", "revenue"
        )
    )
    assert scores == {("a", 4, 4, 4), ("b", 1, 1, 1), ("c", 1, 1, 1)}


def test_next_abc_class_starts_at_preceding_share_of_exactly_80_or_95_percent(
    spark, shop
):
    items = [
        item(key, "o", key, 1, price)
        for key, price in {"a": 40, "b": 40, "c": 15, "d": 5}.items()
    ]
    classes = product_abc_classes(
        spark, shop(raw_orders=[order("o", 100)], raw_order_items=items)
    )
    shares = values(classes, "product_id", "cumulative_share_pct", "abc_class")
    assert shares == {("a", 80, "A"), ("b", 80, "A"), ("c", 95, "B"), ("d", 100, "C")}


@pytest.mark.parametrize(
    "updated, status",
    [
        ("15:00:00", "pass"),
        ("14:59:59", "warn"),
        ("02:00:00", "warn"),
        ("01:59:59", "error"),
    ],
)
def test_order_freshness_warns_after_12_hours_and_errors_after_25(
    spark, shop, updated, status
):
    freshness = source_freshness(
        spark, shop(raw_orders=[order("o", 1, updated=f"2025-06-17T{updated}")])
    )
    assert collect_as_map(freshness, "source_name", "status")["orders"] == status


def test_revenue_bridge_reconciles_booked_revenue_to_net_sales(spark, shop):
    amounts = {
        "subtotal": 100,
        "discount_amount": 10,
        "tax_amount": 7,
        "shipping_amount": 5,
    }
    orders = [order("a", 103) | amounts, order("b", 20, status="cancelled")]
    bridge = revenue_bridge_monthly(spark, shop(raw_orders=orders))
    assert values(bridge.drop("order_month", "currency")) == {
        (2, 123, 20, 7, 5, 1, 90, 10)
    }


def test_low_stock_sku_is_replenished_to_reorder_point_plus_share_of_two_week_demand(
    spark, shop
):
    sales = {
        "raw_orders": [order("o", 1)],
        "raw_order_items": [item("i", "o", "1", 3, 1)],
    }
    suggestions = reorder_suggestions(
        spark, shop(raw_inventory=[count("short", 4), count("full", 18)], **sales)
    )
    assert values(suggestions, "sku_id", "units_needed", "spare_elsewhere") == {
        ("short", 5 + 21 - 4, 18 - 15)
    }
