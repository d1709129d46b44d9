"""Generate a small shop dataset with as many key and timestamp collisions as possible.

All data is synthetic, including the malformed lines and messages. Keys are drawn from small ranges
and timestamps from a coarse grid, so ties, nulls and exact boundary values are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from helpers import at

from tillhouse.sources.schemas import FUNNEL_STEPS, ORDER_STATUSES, STOCK_COUNT

NOW = at("2025-06-18T03:00")
ONE_MICROSECOND = timedelta(microseconds=1)

# Ids that sort differently as text, as numbers and by UTF-16 code unit.
PRODUCTS = [
    "1",
    "2",
    "10",
    "9",
    "3",
    "4",
    "5",
    "6",
    "7",
    "8",
    "11",
    "12",
    "Ａ",
    "\U0001f33f",
]
CATEGORIES = [None, "toys", "Toys", "toys ", "café", "café"]
STATUSES = [
    *ORDER_STATUSES,
    "delivered",
    "shipped",
    "Delivered",
    "cancelled ",
    "returned",
]
AMOUNTS = ["0.01", "0.05", "10.00", "10.01", "10.00", "33.33", "99.95", "2000000.00"]
INVALID_AMOUNTS = [None, "0.00", "-5.00"]
SOURCES = [
    "orders",
    "Orders",
    "products",
    "manual_trigger",
    *(f"feed{n}" for n in range(25)),
]


class EdgeCaseShopGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random.random() < null_rate else value

    def amount(self):
        return (
            self.pick(*INVALID_AMOUNTS)
            if self.random.random() < 0.1
            else self.pick(*AMOUNTS)
        )

    def moment(self) -> datetime:
        days = self.pick(
            -1, 0, 0, 1, 2, 3, 4, 5, 6, 7, 7, 8, 14, 17, 18, 30, 31, 48, 49, 90, 91, 96
        )
        return (
            NOW
            - timedelta(days=days, hours=self.pick(0, 0, 3, 12, 25))
            + self.pick(-1, 0, 0, 1) * ONE_MICROSECOND
        )

    def key(self, prefix: str, cardinality: int) -> str:
        """Return one of `cardinality` keys, skewed so that the first accounts for about a third of all draws."""
        return f"{prefix}{0 if self.random.random() < 0.3 else self.random.randrange(cardinality)}"

    def with_copies(self, rows: list[dict], *key_columns: str) -> list[dict]:
        """Turn rows that match on `key_columns` into exact duplicates, add more duplicates and shuffle."""
        first_by_key: dict[tuple, dict] = {}
        rows = [
            first_by_key.setdefault(tuple(row[name] for name in key_columns), row)
            for row in rows
        ]
        rows += self.random.sample(rows, len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def customer(self, number: int) -> dict:
        return {
            "customer_id": f"c{number}",
            "email": f"buyer{number % 17}@shop.example",
            "first_name": "Ana",
            "last_name": "Ode",
            "city": self.pick(None, "Avel"),
            "country": self.pick(None, "Norn", " Norn", "unknown"),
            "segment": self.pick(None, "consumer", "corporate"),
            "created_at": self.maybe(self.moment()),
            "updated_at": self.maybe(self.moment()),
        }

    def product(self) -> dict:
        return {
            "product_id": self.pick(*PRODUCTS[:5], *PRODUCTS[6:]),
            "title": self.pick("lamp", "stool", ""),
            "category": self.pick(*CATEGORIES),
            "price": self.amount(),
            "rating": self.maybe("4.50", 0.5),
            "rating_count": self.maybe(3, 0.5),
            "created_at": self.maybe(self.moment()),
            "updated_at": self.maybe(self.moment()),
            "ingested_at": self.moment(),
        }

    def order(self, order_id: str) -> dict:
        amount_columns = (
            "subtotal",
            "discount_amount",
            "tax_amount",
            "shipping_amount",
            "total_amount",
        )
        return {
            "order_id": order_id,
            "customer_id": self.maybe(self.key("c", 25)),
            "status": self.pick(*STATUSES),
            "currency": self.maybe("USD"),
            **{name: self.amount() for name in amount_columns},
            "created_at": self.maybe(self.moment()),
            "updated_at": self.maybe(self.moment()),
        }

    def item(self, item_id: str) -> dict:
        return {
            "item_id": item_id,
            "order_id": self.maybe(self.key("o", 70), 0.03),
            "product_id": self.maybe(self.pick(*PRODUCTS), 0.05),
            "quantity": self.pick(-1, 0, 1, 1, 1, 2, 2, 3, 5, 8),
            "unit_price": self.amount() or "1.00",
            "created_at": self.maybe(self.moment()),
        }

    def stock_count(self) -> dict:
        return {
            "sku_id": self.maybe(self.key(self.pick("SKU-", "sku-"), 25), 0.05),
            "product_name": self.maybe(self.pick("lamp", "stool")),
            "product_id": self.maybe(self.pick(*PRODUCTS, "77")),
            "warehouse_id": self.maybe(self.pick("WH-1", "WH-2")),
            "quantity_on_hand": self.maybe(
                self.pick(-3, 0, 1, 9, 10, 30, 31, 2_000_000_000)
            ),
            "reorder_point": self.maybe(self.pick(0, 10, 10, 1_000_000_000)),
            "last_count_date": self.maybe(date(2025, 6, self.pick(1, 2, 3)), 0.3),
            "supplier_code": self.maybe(self.pick("S1", "S2", "S3")),
        }

    def inventory_line(self) -> str:
        fields = [
            "" if value is None else str(value) for value in self.stock_count().values()
        ]
        fields[1] = self.pick(
            fields[1],
            '"lamp, tall"',
            '"14"" wide"',
            " pad ",
            '""',
            "#1 back\\slash",
            "a" * 700,
        )
        dirty_number = self.pick(
            "12.5",
            " 7",
            "+7",
            "007",
            "-",
            "many",
            '"1,200"',
            "2147483648",
            '"8"',
            "x" * 600,
        )
        if self.random.random() < 0.3:
            fields[self.pick(4, 5)] = dirty_number
        if self.random.random() < 0.1:
            fields[6] = self.pick("2025-02-30", "2025-6-1", "01/06/2025", "2025-06-01 ")
        edge_cases = [
            "",
            "  ",
            ",".join(STOCK_COUNT),
            "sku_id,only",
            ",".join(fields[:7]),
            ",".join([*fields, ""]),
            ",,,,,,,",
        ]
        return (
            self.pick(*edge_cases) if self.random.random() < 0.15 else ",".join(fields)
        )

    def payload(self) -> str | None:
        is_fallback = self.random.random() < 0.5

        def make_product() -> dict:
            fields = {
                "id": self.random.randrange(30),
                "title": self.pick("lamp", "", "\U0001f33f" * 600),
                "price": self.pick(0, -1, 5, 9.99, 9.99),
                "category": self.pick("toys", "c" * 150),
                "description": self.pick("short", "d" * 2500),
                (
                    "thumbnail" if is_fallback else "image"
                ): "https://img.shop.example/1.jpg",
                "rating": (
                    4.2
                    if is_fallback
                    else self.pick({"rate": 3.9, "count": 7}, {"rate": 1}, {}, 3.8, [1])
                ),
                "stock": 12,
            }
            return {
                name: self.maybe(value)
                for name, value in fields.items()
                if self.random.random() > 0.1
            }

        products = [make_product() for _ in range(self.random.randrange(5))]
        text = json.dumps(
            {"products": products} if is_fallback else products,
            indent=self.pick(None, 1),
        )
        edge_cases = [
            None,
            "",
            "<html>busy</html>",
            '{"message": "slow down"}',
            '{"products": 3}',
            "7",
            text[:-1],
            text + "]",
        ]
        return self.pick(*edge_cases) if self.random.random() < 0.2 else text

    def event(self, event_id: str) -> dict:
        session_id = self.key("s", 40)
        start = NOW - timedelta(
            days=self.pick(0, 0, 7, 7, 20, 30), hours=3 + int(session_id[1:]) % 3
        )
        event_time = (
            start
            + timedelta(minutes=30 * self.random.randrange(-2, 4))
            + self.pick(-1, 0, 0, 0, 1) * ONE_MICROSECOND
        )
        delay = self.pick(
            timedelta(minutes=10),
            timedelta(minutes=10) + ONE_MICROSECOND,
            -ONE_MICROSECOND,
            ONE_MICROSECOND,
            timedelta(days=25),
        )
        props = {
            "device_type": self.maybe(self.pick("mobile", "desktop")),
            "traffic_source": self.maybe(self.pick("ads", "mail", "Mail", "unknown")),
            "time_on_page_seconds": self.maybe(self.pick(-1, 0, 40)),
            "quantity": self.maybe(2),
            "order_id": self.maybe(self.key("o", 70)),
            "order_value": self.amount(),
        }
        return {
            "event_id": event_id,
            "session_id": session_id,
            "user_id": self.maybe(
                self.pick("", "1", "10", "9")
                if session_id == "s0"
                else f"{session_id[1:]}{self.pick(0, 0, '')}"
            ),
            "event_type": self.pick(
                *FUNNEL_STEPS, "product_view", "product_view", "Page_View", "search"
            ),
            "product_id": self.maybe(self.pick(*PRODUCTS)),
            "page_url": self.maybe(f"/p?{self.random.randrange(70)}"),
            "event_time": event_time,
            "props": self.maybe(props),
            "received_at": event_time + delay,
        }

    def event_line(self) -> str:
        event = self.event(self.maybe(self.key("e", 80)))
        timestamp = self.pick(
            *[event["event_time"].isoformat()] * 6,
            "2025-06-17T23:30:00-02:00",
            "2025-06-17T00:00:00Z",
            "2025-06-17T00:00:00",
            "2025-02-30T00:00:00Z",
            "2025-06-17",
            1750000000,
            None,
        )
        properties = self.pick(
            *[event["props"]] * 4,
            {"quantity": "some", "cart_value": 1e30, "order_value": 5},
            [],
            3,
        )
        fields = {
            name: event[name]
            for name in ("event_id", "session_id", "user_id", "event_type", "page_url")
        }
        text = json.dumps(
            fields
            | {"timestamp": timestamp, "properties": properties, "extra": {"a": [1]}}
        )
        edge_cases = [
            "",
            " \t",
            text[:-1],
            text + text,
            f"[{text}]",
            f"{text},{text}",
            text + " x",
        ]
        edge_cases += ["null", "42", "{'a': 1}", "{}"]
        return (
            self.pick(*edge_cases)
            if self.random.random() < 0.2
            else self.pick(text, f"  {text}\t")
        )

    def change_messages(self) -> list[dict]:
        row_factories = {
            "orders": ("order_id", lambda: self.order(self.key("o", 20))),
            "order_items": (
                "item_id",
                lambda: self.item(self.key("i", 60)) | {"order_id": self.key("o", 20)},
            ),
            "customers": ("customer_id", lambda: self.customer(int(self.key("", 12)))),
        }
        last_image, messages = {}, []
        for position in range(500):
            table = self.pick(*row_factories)
            primary_key, make_row = row_factories[table]
            row = make_row()
            before = last_image.get((table, row[primary_key]))
            if before and self.random.random() < 0.4:
                row = before | {"updated_at": self.moment()}
            last_image[table, row[primary_key]] = row = row | (
                {"status": None} if position % 29 == 0 else {}
            )
            op = self.pick("r", "c", "u", "u", "u", "u", "u", "d", "t")
            if before:
                before = {
                    name: value
                    for name, value in reversed(before.items())
                    if value is not None
                }
            envelope = {
                "before": before or (row if op == "d" else None),
                "after": None if op == "d" else row,
                "source": {
                    "table": table,
                    "lsn": self.maybe(2**40 + position // 4, 0.03),
                },
                "op": op,
                "ts_ms": self.maybe(
                    1_750_000_000_000 + self.random.randrange(10**6), 0.05
                ),
            }
            text = json.dumps(envelope, default=datetime.isoformat)
            payload = (
                self.pick(None, text[:-3], "[]")
                if self.random.random() < 0.08
                else text
            )
            messages += [
                {"topic": f"cdc.{table}", "message_key": "{}", "payload": payload}
            ] * self.pick(1, 1, 1, 2)
        self.random.shuffle(messages)
        return [
            message | {"message_id": i, "received_at": self.moment()}
            for i, message in enumerate(messages)
        ]

    def log_entry(self, log_id: int) -> dict:
        return {
            "log_id": log_id,
            "run_id": self.key("r", 90),
            "source_name": self.pick(*SOURCES),
            "run_date": date(2025, 6, self.pick(16, 17)),
            "entry_type": self.pick(
                "start", "start", "complete", "fail", "watermark", "Start"
            ),
            "logged_at": self.moment() - timedelta(milliseconds=self.pick(0, 0, 500)),
            "rows_extracted": self.maybe(self.random.randrange(9)),
            "rows_written": self.maybe(self.random.randrange(9)),
            "error_message": self.maybe(self.pick("timed out", "\U0001f33f" * 2100)),
            "new_watermark": self.maybe(
                self.moment() + timedelta(minutes=self.pick(0, 3, -57))
            ),
        }

    def quality_result(self, number: int) -> dict:
        return {
            "result_id": f"q{number}",
            "run_id": self.maybe(self.key("r", 100)),
            "check_name": self.pick("not_null", "unique"),
            "table_name": self.pick("orders", "events"),
            "column_name": self.maybe("order_id"),
            "check_result": self.pick("pass", "warn", "fail", "Fail"),
            "failing_rows": self.maybe(self.pick(1, 2_000_000_000)),
            "checked_at": self.maybe(self.moment()),
        }

    def tables(self) -> dict[str, list[dict]]:
        def add_ingested_at(row: dict) -> dict:
            return row | {"ingested_at": self.moment()}

        def pick_file_date() -> date:
            return self.pick(
                date(2025, 5, 18),
                date(2025, 6, 10),
                date(2025, 6, 17),
                date(2025, 6, 18),
            )

        items = [
            add_ingested_at(self.item(self.key("i", 900)))
            | {"line_total": self.amount() or "3.00"}
            for _ in range(900)
        ]
        earlier = NOW - timedelta(hours=2)
        landed_at_by_file = {
            "a.json": earlier,
            "_b c:d/e": earlier,
            "f.json": NOW - ONE_MICROSECOND,
            "g": NOW,
        }
        event_files = [self.pick(*landed_at_by_file) for _ in range(300)]
        return {
            "raw_customers": [self.customer(number) for number in range(20)],
            "raw_products": self.with_copies(
                [self.product() for _ in range(50)], "product_id", "ingested_at"
            ),
            "raw_orders": self.with_copies(
                [add_ingested_at(self.order(self.key("o", 65))) for _ in range(260)],
                "order_id",
                "ingested_at",
            ),
            "raw_order_items": self.with_copies(items, "item_id", "ingested_at"),
            "raw_inventory": [
                self.stock_count() | {"line_id": i, "file_date": pick_file_date()}
                for i in range(200)
            ],
            "inventory_lines": [
                {
                    "line_id": -i,
                    "file_date": pick_file_date(),
                    "line": self.inventory_line(),
                }
                for i in range(300)
            ],
            "product_payloads": [
                {
                    "payload_id": i,
                    "fetch_date": date(2025, 6, self.pick(16, 17, 18)),
                    "payload": self.payload(),
                }
                for i in range(70)
            ],
            "web_events": self.with_copies(
                [self.event(f"e{self.random.randrange(5000)}") for _ in range(700)],
                "event_id",
            ),
            "event_lines": [
                {
                    "line_id": i,
                    "file_name": name,
                    "landed_at": landed_at_by_file[name],
                    "line": self.event_line(),
                }
                for i, name in enumerate(event_files)
            ],
            "change_feed": self.change_messages(),
            "run_log": [self.log_entry(log_id) for log_id in range(400)],
            "quality_results": [self.quality_result(number) for number in range(400)],
        }
