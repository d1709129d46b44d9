"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import re

import pytest

from tillhouse.models.warehouse import Warehouse
from tillhouse.monitoring.reports import quality_last_day, recent_runs
from tillhouse.quality.checks import evaluate_checks
from tillhouse.quality.suites import SILVER_TESTS
from tillhouse.quality.violations import inventory_contract_violations
from tillhouse.serving.products import top_products_list
from tillhouse.sources.event_json import GOOD, parse_events
from tillhouse.sources.raw import read_raw


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_daily_revenue_prunes_unused_columns(spark, small_shop, plan_of):
    plan = plan_of(Warehouse(spark, small_shop).table("mart_daily_revenue"))
    assert get_scanned_columns(plan) == [
        {
            "order_id",
            "status",
            "total_amount",
            "created_at",
            "updated_at",
            "ingested_at",
        }
    ]


def test_time_filter_is_pushed_down_to_scan(spark, small_shop, plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(checked_at",
        plan_of(quality_last_day(spark, small_shop)),
    )


@pytest.mark.parametrize("job", [recent_runs, quality_last_day, top_products_list])
def test_top_n_queries_avoid_global_sort(spark, small_shop, plan_of, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, small_shop))


def test_quality_checks_scan_each_table_once(spark, small_shop, plan_of):
    plan = plan_of(evaluate_checks(SILVER_TESTS, Warehouse(spark, small_shop).table))
    assert len(get_scanned_columns(plan)) == len(SILVER_TESTS)


def test_marts_with_shared_sales_do_not_rescan_order_items(spark, small_shop, plan_of):
    warehouse = Warehouse(spark, small_shop, share_sales=True)
    for mart in ("mart_category_performance", "mart_inventory_health"):
        assert not any(
            "item_id" in columns
            for columns in get_scanned_columns(plan_of(warehouse.table(mart)))
        )


def test_filtering_parsed_lines_does_not_parse_them_again(spark, small_shop, plan_of):
    assert (
        plan_of(inventory_contract_violations(spark, small_shop)).count("from_csv(")
        == 1
    )
    events_df = parse_events(read_raw(spark, small_shop, "event_lines"))
    assert (
        plan_of(events_df.filter(events_df.verdict == GOOD).select("event_id")).count(
            "from_json("
        )
        == 1
    )
