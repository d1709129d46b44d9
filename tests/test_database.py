"""Test JDBC reads partitioned by key range. The shop database is mocked with Spark and its URL is fake."""

import random
from uuid import UUID

import pytest
from pyspark.sql import DataFrameReader

from tillhouse.clock import AS_OF
from tillhouse.ingest.orders import OrdersExtract, Shop
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.database import build_key_range_predicates
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import read_raw


@pytest.mark.parametrize("count", [1, 2, 7])
def test_key_ranges_are_disjoint_exhaustive_and_balanced(spark, count):
    rng = random.Random(6)
    keys = [UUID(int=rng.getrandbits(128)) for _ in range(1400)] + [
        UUID(int=2**127),
        None,
        "",
        "no uuid",
    ]
    df = create_literal_df(spark, "id string", [{"id": key} for key in keys])
    matches = df.selectExpr(
        *(
            f"if({predicate}, 1, 0)"
            for predicate in build_key_range_predicates("id", count)
        )
    ).collect()
    assert {sum(row) for row in matches} == {1}
    assert [sum(flags) for flags in zip(*matches)] == pytest.approx(
        [len(keys) / count] * count, rel=0.25
    )


def test_jdbc_extract_pushes_down_filters_and_matches_file_extract(
    spark, small_shop, monkeypatch
):
    fetched_dfs = {}

    def fake_jdbc(_reader, _url, table, predicates, properties):
        assert properties == {"user": "reader"}
        source_df = read_raw(
            spark, small_shop, table.replace("source_data.", "raw_")
        ).drop("ingested_at")
        where_clause = " OR ".join(f"({predicate})" for predicate in predicates)
        fetched_dfs[table] = source_df.filter(
            where_clause.replace("source_data.orders", "orders_in_database")
        )
        return fetched_dfs[table]

    read_raw(spark, small_shop, "raw_orders").createOrReplaceTempView(
        "orders_in_database"
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    sources = (
        Shop.from_database(spark, "jdbc:example://shop", user="reader"),
        Shop.from_folder(spark, small_shop),
    )
    jdbc_result, file_result = (
        OrdersExtract(Lake(spark)).run(source, AS_OF) for source in sources
    )
    assert jdbc_result == file_result and file_result.orders and file_result.items
    assert fetched_dfs["source_data.order_items"].count() == file_result.items
