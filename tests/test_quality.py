"""Tests for data contracts, declarative checks, the quality gate and quarantine. Invalid rows are synthetic."""

from decimal import Decimal

import pytest
from helpers import collect_as_map, collect_rows

from tillhouse.operators.frames import create_literal_df
from tillhouse.quality import checks, contracts, suites
from tillhouse.quality.audits import event_file_audit, silver_row_accounting
from tillhouse.quality.log import QualityLog

VALID_ROWS = {
    contracts.ORDERS: {
        "order_id": "o1",
        "customer_id": "c1",
        "status": "pending",
        "total_amount": "0",
        "created_at": "2025-01-01T00:00:00Z",
    },
    contracts.PRODUCTS: {
        "product_id": "1",
        "title": "",
        "price": "0.01",
        "category": None,
    },
    contracts.INVENTORY: {
        "sku_id": "s",
        "product_id": "1",
        "warehouse_id": "w",
        "quantity_on_hand": "-3",
        "reorder_point": "0",
    },
}


def make_string_df(spark, *rows):
    return create_literal_df(
        spark, ", ".join(f"{name} string" for name in rows[0]), rows
    )


def collect_violations(contract, df):
    return sorted(
        (row.column_name, row.check_name) for row in contract.violations(df).collect()
    )


@pytest.mark.parametrize(
    ("contract", "fault", "expected"),
    [
        (contracts.ORDERS, {}, []),
        (contracts.ORDERS, {"order_id": None}, [("order_id", "not_null")]),
        (contracts.ORDERS, {"customer_id": None}, [("customer_id", "not_null")]),
        (contracts.ORDERS, {"total_amount": "-0.01"}, [("total_amount", "min_value")]),
        (
            contracts.ORDERS,
            {"status": "returned", "created_at": "soon"},
            [("created_at", "type"), ("status", "accepted_values")],
        ),
        (contracts.PRODUCTS, {}, []),
        (contracts.PRODUCTS, {"price": "0"}, [("price", "min_value")]),
        (contracts.PRODUCTS, {"title": None}, [("title", "not_null")]),
        (contracts.INVENTORY, {}, []),
        (contracts.INVENTORY, {"sku_id": None}, [("sku_id", "not_null")]),
        (
            contracts.INVENTORY,
            {"quantity_on_hand": "2.5"},
            [("quantity_on_hand", "type")],
        ),
    ],
)
def test_contract_reports_each_rule_violation(spark, contract, fault, expected):
    assert (
        collect_violations(
            contract, make_string_df(spark, VALID_ROWS[contract] | fault)
        )
        == expected
    )


def test_every_row_with_duplicate_key_is_a_violation(spark):
    row = VALID_ROWS[contracts.ORDERS]
    assert (
        collect_violations(
            contracts.ORDERS, make_string_df(spark, row, row, row | {"order_id": "o2"})
        )
        == [("order_id", "unique")] * 2
    )


def test_missing_column_is_a_violation(spark):
    df = make_string_df(spark, VALID_ROWS[contracts.ORDERS]).drop("order_id")
    violations = collect_rows(contracts.ORDERS.violations(df, identify=["order_id"]))
    actual = [
        (row["order_id"], row["column_name"], row["check_name"]) for row in violations
    ]
    assert actual == [(None, "order_id", "column_present")]


def test_valid_batch_is_coerced_and_logs_nothing(spark, lake):
    df = make_string_df(spark, VALID_ROWS[contracts.PRODUCTS])
    validated_df = contracts.validate(df, contracts.PRODUCTS, QualityLog(lake), "run")
    assert validated_df.first().price == Decimal("0.01")
    assert not lake.folder("data_quality.quality_results").exists()


def test_invalid_batch_is_logged_and_returned_unchanged(spark, lake):
    df = make_string_df(
        spark, VALID_ROWS[contracts.PRODUCTS] | {"price": "x" * 600, "title": None}
    )
    assert contracts.validate(df, contracts.PRODUCTS, QualityLog(lake), "run") is df
    entries = collect_rows(QualityLog(lake).read())
    assert {entry["details"] for entry in entries} == {None, "x" * 500}
    assert len({entry["result_id"] for entry in entries}) == 2
    assert all(
        entry["run_id"] == "run" and entry["checked_at"] and entry["failing_rows"] == 1
        for entry in entries
    )


def test_unwritable_quality_log_warns_without_raising(spark, lake, caplog):
    lake.root.put_text("data_quality", "a file where the log's folder should be")
    df = make_string_df(spark, VALID_ROWS[contracts.PRODUCTS] | {"title": None})
    assert contracts.validate(df, contracts.PRODUCTS, QualityLog(lake), "run") is df
    assert "could not validate products" in caplog.text


def test_checks_count_failing_rows_and_values(spark):
    tables = {
        "child": create_literal_df(
            spark, "id int", [{"id": n} for n in (1, 1, 1, 2, 2, 9, None, None)]
        ),
        "parent": create_literal_df(
            spark, "id int", [{"id": n} for n in (1, 1, 9, 7, None)]
        ),
    }
    child_checks = (
        checks.not_null("id")
        + checks.unique("id")
        + checks.accepted_values("id", [2, 9])
    )
    child_checks += (
        checks.between("id", 1, 2)
        + checks.relationships("id", "parent")
        + checks.row_count(1, 7)
    )
    results = collect_rows(checks.evaluate_checks({"child": child_checks}, tables.get))
    assert {
        row["check_name"]: (row["failing_rows"], row["failing_values"])
        for row in results
    } == {
        "not_null": (2, 1),
        "unique": (5, 2),
        "accepted_values": (3, 1),
        "between": (1, 1),
        "relationships": (2, 1),
        "row_count": (None, None),
    }
    assert {(row["total_rows"], row["passed"]) for row in results} == {(8, False)}


def test_each_layer_declares_expected_number_of_checks():
    layer_suites = (suites.SOURCE_TESTS, suites.SILVER_TESTS, suites.GOLD_TESTS)
    assert [sum(map(len, suite.values())) for suite in layer_suites] == [15, 18, 11]


def test_blocking_gate_raises_after_logging_all_results(spark, shop, lake):
    data_dir = shop(raw_inventory=[{"line_id": 1, "sku_id": None}])
    with pytest.raises(
        suites.ChecksFailedError, match=r"not_null\(stg_inventory.sku_id\)"
    ):
        suites.silver_tests(
            spark, data_dir, gate=suites.GatePolicy.BLOCK, lake_dir=lake.root.path
        )
    assert QualityLog(lake).read().count() == 18


def test_bad_event_lines_are_quarantined_unchanged(spark, shop, lake):
    lines = [
        " {oops ",
        "",
        '{"timestamp": "later"}',
        '{"timestamp": "2025-06-17T00:00:00Z"}',
    ]
    data_dir = shop(
        event_lines=[
            {"line_id": i, "file_name": "f", "line": line}
            for i, line in enumerate(lines)
        ]
    )
    event_file_audit(spark, data_dir, lake_dir=lake.root.path)
    quarantined = (
        lake.quarantined("event_audit")
        .select("file_name", "line_id", "line", "reason")
        .collect()
    )
    assert sorted(map(tuple, quarantined)) == [
        ("f", 0, lines[0], "malformed"),
        ("f", 2, lines[2], "bad_time"),
    ]


def test_invalid_rows_are_quarantined_with_violated_rules(spark, shop, lake):
    items = [
        {"item_id": "free", "quantity": 1, "unit_price": 0},
        {"item_id": "void", "quantity": 0, "unit_price": -1},
    ]
    silver_row_accounting(spark, shop(raw_order_items=items), lake_dir=lake.root.path)
    violated_rules = collect_as_map(
        lake.quarantined("stg_order_items"), "item_id", "broken_rules"
    )
    assert violated_rules == {
        "free": ["unit_price > 0"],
        "void": ["quantity > 0", "unit_price > 0"],
    }
