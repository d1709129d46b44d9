"""Tests for the run ledger and the watermark store."""

from datetime import timedelta

import pytest
from helpers import at, collect_as_map, collect_rows

from tillhouse.clock import AS_OF, NOW
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.monitoring.reports import data_freshness, recent_runs, run_alerts
from tillhouse.monitoring.watermarks import Watermarks, watermark_upsert
from tillhouse.sources.lake import Lake


def test_ledger_persists_across_restarts(spark, lake):
    ledger = RunLedger(lake)
    with ledger.run("orders", AS_OF) as run:
        run.rows_extracted, run.rows_written = 5, 4
    with pytest.raises(KeyError), ledger.run("products", AS_OF):
        raise KeyError("x" * 3000)
    ledger.trigger(AS_OF)

    runs = {
        row["source_name"]: row
        for row in collect_rows(RunLedger(Lake(spark, lake.root.path)).runs())
    }
    assert {
        name: (r["status"], r["rows_extracted"], r["rows_written"])
        for name, r in runs.items()
    } == {
        "orders": ("success", 5, 4),
        "products": ("failed", 0, 0),
        "manual_trigger": ("running", 0, 0),
    }
    assert len(runs["products"]["error_message"]) == 2000
    assert (
        runs["orders"]["started_at"] <= runs["orders"]["finished_at"]
        and runs["orders"]["run_date"] == AS_OF
    )


def test_missing_watermark_defaults_to_90_day_lookback_and_is_not_persisted(lake):
    assert Watermarks(lake).get("orders", NOW) == NOW - timedelta(days=90)
    assert Watermarks(lake).read().isEmpty()


def test_update_overwrites_watermark_even_with_earlier_timestamp(
    spread_spark, tmp_path
):
    watermarks = Watermarks(Lake(spread_spark, str(tmp_path)))
    watermarks.update("events", NOW)
    for timestamp in (at("2025-03-15T12:00:00.000001"), at("2025-01-15T12:00")):
        watermarks.update("orders", timestamp)
        assert watermarks.get("orders", NOW) == timestamp
    assert collect_as_map(watermarks.read(), "source_name", "last_watermark") == {
        "orders": timestamp,
        "events": NOW,
    }


def test_watermark_upsert_is_idempotent(spark, small_shop, lake):
    first, second = (
        set(watermark_upsert(spark, small_shop, lake_dir=lake.root.path).collect())
        for _ in range(2)
    )
    assert first == second


def test_reports_read_ledger_and_watermarks_from_lake(spark, small_shop, lake):
    for _ in range(3):
        RunLedger(lake).trigger(AS_OF)
    Watermarks(lake).update("orders", NOW)
    assert recent_runs(spark, small_shop, limit=2, lake_dir=lake.root.path).count() == 2
    freshness_df = data_freshness(spark, small_shop, lake_dir=lake.root.path)
    assert collect_as_map(freshness_df, "source_name", "status") == {"orders": "green"}


def test_alert_stays_active_until_next_successful_run(spark, small_shop, lake):
    ledger = RunLedger(lake)
    for error in ("first", "x" * 600):
        ledger.fail(ledger.start("orders", AS_OF), error)
    alerts = collect_rows(run_alerts(spark, small_shop, lake_dir=lake.root.path))
    assert [(row["alert"], row["runs"], row["last_error"]) for row in alerts] == [
        ("failing", 2, "x" * 500)
    ]
    ledger.complete(ledger.start("orders", AS_OF))
    assert run_alerts(spark, small_shop, lake_dir=lake.root.path).isEmpty()
