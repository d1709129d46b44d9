"""Parse CDC messages from the shop database. Each topic carries {before, after, source: {lsn}, op, ts_ms}."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_text, string_struct_type, with_json
from tillhouse.operators.picks import first_per_key
from tillhouse.sources.schemas import CUSTOMER, ORDER, ORDER_ITEM

SNAPSHOT = "r"
INSERT = "c"
UPDATE = "u"
DELETE = "d"


@dataclass(frozen=True)
class Topic:
    """A CDC topic with the name, primary key and columns of its source table."""

    name: str
    table: str
    key: str
    columns: Mapping[str, str]

    def row(self) -> list[Column]:
        """Return the after image as typed columns. For deletes, only the key is populated."""
        return [
            (
                F.col("row_key").alias(name)
                if name == self.key
                else parse_text(after(name), data_type).alias(name)
            )
            for name, data_type in self.columns.items()
        ]


ORDERS = Topic("cdc.orders", "orders", "order_id", ORDER)
CUSTOMERS = Topic("cdc.customers", "customers", "customer_id", CUSTOMER)
# line_total is a generated column, so the database omits it from the CDC feed.
_CDC_ORDER_ITEM_COLUMNS = {
    name: data_type for name, data_type in ORDER_ITEM.items() if name != "line_total"
}
ORDER_ITEMS = Topic(
    "cdc.order_items", "order_items", "item_id", _CDC_ORDER_ITEM_COLUMNS
)
TOPICS = (ORDERS, ORDER_ITEMS, CUSTOMERS)


def after(field: str) -> Column:
    """Return a field of the after image as a string column."""
    return F.col("after")[field]


def parse_messages(messages_df: DataFrame, *topics: Topic) -> DataFrame:
    """Parse messages from `topics`, adding op, lsn, ts_ms, row_key and the before/after images as string maps.

    `is_change` is false if a message lacks a known op, an LSN or a row key.
    """
    filtered_df = messages_df.filter(
        F.col("topic").isin([topic.name for topic in topics])
    )
    parsed_df = with_json(
        filtered_df,
        "body",
        F.col("payload"),
        string_struct_type("before", "after", "source", "op", "ts_ms"),
    )
    op = F.col("body.op")
    parsed_df = parsed_df.select(
        *messages_df.columns,
        op.alias("op"),
        parse_text(
            F.from_json("body.source", string_struct_type("lsn"))["lsn"], "bigint"
        ).alias("lsn"),
        parse_text(F.col("body.ts_ms"), "bigint").alias("ts_ms"),
        F.from_json("body.before", "map<string,string>").alias("before"),
        F.when(op != DELETE, F.from_json("body.after", "map<string,string>")).alias(
            "after"
        ),
    )
    row_image = F.when(F.col("op") == DELETE, F.col("before")).otherwise(F.col("after"))
    key_field = F.coalesce(
        *(F.when(F.col("topic") == topic.name, topic.key) for topic in topics)
    )
    is_valid = (
        F.col("op").isin(SNAPSHOT, INSERT, UPDATE, DELETE)
        & F.col("lsn").isNotNull()
        & F.col("row_key").isNotNull()
    )
    # The inline() generator prevents downstream filters from parsing the images again.
    change = F.struct(
        "op", "lsn", "ts_ms", "before", "after", row_image[key_field].alias("row_key")
    )
    changes_df = parsed_df.select(*messages_df.columns, F.inline(F.array(change)))
    return changes_df.withColumn("is_change", is_valid.eqNullSafe(True))


def get_malformed_messages(parsed_df: DataFrame) -> DataFrame:
    """Return messages that are not valid changes, excluding the tombstone (null payload) that follows each delete."""
    malformed_df = parsed_df.filter(~F.col("is_change") & F.col("payload").isNotNull())
    return malformed_df.select(
        "message_id",
        "topic",
        "message_key",
        "payload",
        F.lit("unreadable").alias("reason"),
    )


def build_change_log(
    messages_df: DataFrame, *topics: Topic, **columns: Column
) -> DataFrame:
    """Return topic, row_key, lsn, op and `columns` for each change, deduplicating redelivered messages."""
    changes_df = parse_messages(messages_df, *topics).filter("is_change")
    projected_df = changes_df.select(
        "topic",
        "row_key",
        "lsn",
        "op",
        "message_id",
        *(column.alias(name) for name, column in columns.items()),
    )
    return first_per_key(
        projected_df, ["topic", "row_key", "lsn"], [F.desc("message_id")]
    ).drop("message_id")


def build_current_snapshot(messages_df: DataFrame, topic: Topic) -> DataFrame:
    """Rebuild the current state of the topic's table, with the `lsn` of each row's latest change."""
    changes_df = (
        parse_messages(messages_df, topic)
        .filter("is_change")
        .select(*topic.row(), "lsn", "message_id", "op")
    )
    latest_df = first_per_key(
        changes_df, [topic.key], [F.desc("lsn"), F.desc("message_id")]
    )
    return latest_df.filter(F.col("op") != DELETE).select(*topic.columns, "lsn")
