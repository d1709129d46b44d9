"""Tests for the daily run's quality gate and resume logic, the full refresh, the incremental run and the CLI."""

from pathlib import Path

import pytest
from helpers import day, collect_as_map, collect_rows

from tillhouse.__main__ import main
from tillhouse.clock import AS_OF
from tillhouse.jobs import all_commands
from tillhouse.models.warehouse import SilverNotValidatedError, Warehouse
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.monitoring.reports import run_alerts
from tillhouse.plans import steps
from tillhouse.plans.daily import DailyRun, StageFailedError, daily_run
from tillhouse.plans.incremental import incremental_run
from tillhouse.plans.refresh import full_refresh_run
from tillhouse.quality.log import QualityLog
from tillhouse.quality.suites import GatePolicy
from tillhouse.serving.revenue import revenue_trend


def test_run_blocked_by_quality_gate_skips_gold_and_can_resume(spark, shop, lake):
    data_dir = shop(raw_orders=[{"order_id": "a", "status": "lost", "total_amount": 1}])
    with pytest.raises(
        SystemExit, match=r"silver_tests failed.*accepted_values\(stg_orders.status\)"
    ):
        main(["daily_run", data_dir, "--lake-dir", lake.root.path])
    assert lake.holds("silver.stg_orders") and not (lake.root / "gold").exists()
    assert (
        "silver_tests failed"
        in run_alerts(spark, data_dir, lake_dir=lake.root.path).first().last_error
    )
    with pytest.raises(SilverNotValidatedError):
        revenue_trend(spark, data_dir, lake_dir=lake.root.path)

    stages_df = daily_run(
        spark, data_dir, gate=GatePolicy.WARN, lake_dir=lake.root.path
    )
    assert collect_as_map(stages_df.filter("attempt = 2"), "stage", "status") == {
        "silver_tests": "warned",
        "gold": "success",
        "gold_tests": "warned",
        "revenue_expectation_suite": "warned",
    }
    assert lake.read("gold.mart_daily_revenue").first().total_revenue == 1
    assert RunLedger(lake).runs().filter("source_name != 'daily_run'").count() == 3
    assert run_alerts(spark, data_dir, lake_dir=lake.root.path).isEmpty()
    assert Warehouse(spark, data_dir, lake.root.path).table("stg_orders").count() == 1
    assert QualityLog(lake).read().count() == 18 + 18 + 11 + 7


def test_failed_extract_skips_silver_but_not_other_extracts(
    spark, shop, lake, monkeypatch
):
    def raise_service_error(_):
        raise OSError("catalog service is down")

    monkeypatch.setattr(steps, "take_products", raise_service_error)
    data_dir = shop()
    with pytest.raises(StageFailedError, match="extract_products"):
        daily_run(spark, data_dir, lake_dir=lake.root.path)
    stages = {
        row["stage"]: row
        for row in collect_rows(
            DailyRun(spark, data_dir, AS_OF, lake.root.path).stages()
        )
    }
    assert stages["extract_products"]["error_message"] == "catalog service is down"
    assert [
        stages[name]["status"]
        for name in ("extract_orders", "extract_inventory", "silver")
    ] == [
        "success",
        "success",
        "skipped",
    ]


def test_full_refresh_is_idempotent(spark, small_shop, lake):
    first, second = (
        set(full_refresh_run(spark, small_shop, lake_dir=lake.root.path).collect())
        for _ in range(2)
    )
    assert first == second and len(first) == 12
    assert (
        spark.table("gold.mart_top_products").select("_run_at").distinct().count() == 1
    )
    assert (
        RunLedger(lake)
        .runs()
        .filter("source_name = 'manual_trigger' AND status = 'success'")
        .count()
        == 2
    )


def test_incremental_runs_apply_order_updates_across_days(spark, shop, lake):
    def make_order(order_id, total, updated_at):
        timestamps = {
            "created_at": "2025-06-10",
            "updated_at": updated_at,
            "ingested_at": updated_at,
        }
        return {
            "order_id": order_id,
            "customer_id": "c",
            "status": "shipped",
            "total_amount": total,
            **timestamps,
        }

    initial = [make_order("a", 5, "2025-06-16"), make_order("b", 7, "2025-06-16")]
    updated = [
        *initial,
        make_order("a", 0, "2025-06-17T12:00"),
        make_order("c", 1, "2025-06-17T12:00"),
    ]
    for run_date, orders, expected in (
        ("2025-06-17", initial, 12),
        ("2025-06-18", updated, 8),
        ("2025-06-18", updated, 8),
    ):
        data_dir = shop(raw_orders=orders, raw_customers=[{"customer_id": "c"}])
        mart_df = incremental_run(
            spark, data_dir, run_date=day(run_date), lake_dir=lake.root.path
        )
        assert collect_as_map(mart_df, "date", "total_revenue") == {
            day("2025-06-10"): expected
        }


def test_cli_passes_typed_options(spark, small_shop, tmp_path):
    output_dir = str(tmp_path / "out")
    main(
        [
            "revenue_last_days",
            small_shop,
            "--days",
            "365",
            "--as-of",
            "2026-06-10",
            "--output",
            output_dir,
        ]
    )
    assert (
        str(min(row.date for row in spark.read.parquet(output_dir).collect()))
        >= "2025-06-10"
    )


def test_cli_exits_with_error_when_blocking_checks_fail(spark, shop):
    with pytest.raises(
        SystemExit, match=r"source_tests: 1 failing: not_null\(inventory.sku_id\)"
    ):
        main(["source_tests", shop(raw_inventory=[{"line_id": 1}]), "--gate", "block"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_commands() if f"`{name}`" not in readme] == []


def test_every_job_has_docstring():
    assert [name for name, job in all_commands().items() if not job.__doc__] == []
