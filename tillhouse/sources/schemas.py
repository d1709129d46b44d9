"""Schema definitions for the raw inputs."""

from collections.abc import Mapping

ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled")

# Clickstream event types, in purchase funnel order.
FUNNEL_STEPS = (
    "session_start",
    "page_view",
    "product_view",
    "add_to_cart",
    "checkout_start",
    "purchase_complete",
)

CUSTOMER = {
    "customer_id": "string",
    "email": "string",
    "first_name": "string",
    "last_name": "string",
    "city": "string",
    "country": "string",
    "segment": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

PRODUCT = {
    "product_id": "string",
    "title": "string",
    "category": "string",
    "price": "decimal(10,2)",
    "description": "string",
    "image_url": "string",
    "rating": "decimal(3,2)",
    "rating_count": "int",
}

ORDER = {
    "order_id": "string",
    "customer_id": "string",
    "status": "string",
    "currency": "string",
    "subtotal": "decimal(12,2)",
    "discount_amount": "decimal(12,2)",
    "tax_amount": "decimal(12,2)",
    "shipping_amount": "decimal(12,2)",
    "total_amount": "decimal(12,2)",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}

ORDER_ITEM = {
    "item_id": "string",
    "order_id": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "decimal(10,2)",
    "line_total": "decimal(12,2)",
    "created_at": "timestamp",
}

STOCK_COUNT = {
    "sku_id": "string",
    "product_name": "string",
    "product_id": "string",
    "warehouse_id": "string",
    "quantity_on_hand": "int",
    "reorder_point": "int",
    "last_count_date": "date",
    "supplier_code": "string",
}

EVENT = {
    "event_id": "string",
    "session_id": "string",
    "user_id": "string",
    "event_type": "string",
    "product_id": "string",
    "page_url": "string",
}

EVENT_PROPERTIES = {
    "device_type": "string",
    "traffic_source": "string",
    "browser": "string",
    "os": "string",
    "page_title": "string",
    "time_on_page_seconds": "int",
    "product_id": "string",
    "quantity": "int",
    "cart_value": "decimal(12,2)",
    "num_items": "int",
    "order_id": "string",
    "order_value": "decimal(12,2)",
    "payment_method": "string",
}

RUN_LOG_ENTRY = {
    "log_id": "bigint",
    "run_id": "string",
    "source_name": "string",
    "run_date": "date",
    "entry_type": "string",
    "logged_at": "timestamp",
    "rows_extracted": "bigint",
    "rows_written": "bigint",
    "error_message": "string",
    "new_watermark": "timestamp",
}

QUALITY_RESULT = {
    "result_id": "string",
    "run_id": "string",
    "check_name": "string",
    "table_name": "string",
    "column_name": "string",
    "check_result": "string",
    "failing_rows": "int",
    "total_rows": "int",
    "details": "string",
    "checked_at": "timestamp",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


WEB_EVENT = EVENT | {
    "event_time": "timestamp",
    "props": f"struct<{to_ddl(EVENT_PROPERTIES)}>",
}

RAW_TABLES = {
    "raw_customers": CUSTOMER,
    "raw_products": PRODUCT
    | {
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "ingested_at": "timestamp",
    },
    "raw_orders": ORDER | {"ingested_at": "timestamp"},
    "raw_order_items": ORDER_ITEM | {"ingested_at": "timestamp"},
    "raw_inventory": {"line_id": "bigint"} | STOCK_COUNT | {"file_date": "date"},
    "inventory_lines": {"line_id": "bigint", "file_date": "date", "line": "string"},
    "product_payloads": {
        "payload_id": "bigint",
        "fetch_date": "date",
        "payload": "string",
    },
    "web_events": WEB_EVENT | {"received_at": "timestamp"},
    "event_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "line": "string",
    },
    "change_feed": {
        "message_id": "bigint",
        "topic": "string",
        "message_key": "string",
        "payload": "string",
        "received_at": "timestamp",
    },
    "run_log": RUN_LOG_ENTRY,
    "quality_results": QUALITY_RESULT,
}
