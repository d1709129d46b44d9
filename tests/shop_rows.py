"""Builders for synthetic raw rows that contain only the fields the tests need."""

import json


def order(
    order_id,
    total,
    created="2025-06-01",
    updated="2025-06-01",
    landed="2025-06-01",
    status="delivered",
):
    timestamps = {"created_at": created, "updated_at": updated, "ingested_at": landed}
    return {
        "order_id": order_id,
        "customer_id": "c",
        "status": status,
        "total_amount": total,
        **timestamps,
    }


def item(item_id, order_id, product_id, quantity, price):
    sale = {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": price,
        "line_total": quantity * price,
    }
    return {
        "item_id": item_id,
        "order_id": order_id,
        "ingested_at": "2025-06-01",
        **sale,
    }


def count(sku_id, quantity, reorder_point=5, count_date="2025-06-01", product_id="1"):
    stock = {
        "quantity_on_hand": quantity,
        "reorder_point": reorder_point,
        "last_count_date": count_date,
    }
    return {
        "line_id": 1,
        "sku_id": sku_id,
        "product_id": product_id,
        "file_date": "2025-06-01",
        **stock,
    }


def event(session_id, event_type, event_time, user_id="u", **props):
    ids = {
        "event_id": f"{session_id} {event_type} {event_time}",
        "session_id": session_id,
        "user_id": user_id,
    }
    return ids | {
        "event_type": event_type,
        "event_time": event_time,
        "received_at": event_time,
        "props": props,
    }


def feed(topic, *changes):
    """Build CDC messages from (op, lsn, before, after) tuples, using `lsn` as the commit time in epoch seconds."""
    payloads = (
        json.dumps(
            {
                "op": op,
                "source": {"lsn": lsn},
                "ts_ms": 1000 * lsn,
                "before": before,
                "after": after,
            }
        )
        for op, lsn, before, after in changes
    )
    envelope = {
        "topic": f"cdc.{topic}",
        "message_key": "{}",
        "received_at": "2025-06-01",
    }
    return [
        envelope | {"message_id": lsn, "payload": payload}
        for (_, lsn, *_), payload in zip(changes, payloads)
    ]
