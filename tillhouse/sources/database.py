"""Parallel JDBC reads from the shop database."""

from collections.abc import Mapping
from itertools import pairwise
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import conform_to_schema

CONNECTIONS = 16


def build_key_range_predicates(key: str, num_partitions: int) -> list[str]:
    """Build predicates that split a UUID key into `num_partitions` equal ranges. Every row matches exactly one."""
    if num_partitions == 1:
        return ["1 = 1"]
    bounds = [UUID(int=i * 2**128 // num_partitions) for i in range(1, num_partitions)]
    inner_predicates = (
        f"{key} >= '{low}' AND {key} < '{high}'" for low, high in pairwise(bounds)
    )
    return [
        f"{key} < '{bounds[0]}' OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= '{bounds[-1]}'",
    ]


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    schema: str,
    *,
    where: str | None = None,
    connections: int = CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in `schema` from a table with a UUID primary key.

    Spark's built-in JDBC partitioning needs a numeric, date or timestamp column, so each task reads a
    key range instead. Downstream filters, such as the watermark, are pushed down to the database.
    Joins are not, so they must be expressed in `where`, a predicate in the database's SQL dialect.
    """
    predicates = [
        f"({key_range}) AND {where}" if where else key_range
        for key_range in build_key_range_predicates(key, connections)
    ]
    df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
    return conform_to_schema(df, schema)
