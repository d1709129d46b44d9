"""Helpers for creating, casting and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types."""
    casts = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) `{field.name}`"
        for field in to_struct_type(schema)
    )
    return df.selectExpr(*casts)


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a small DataFrame, such as static definitions or a run report, without using Python workers."""
    records = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), ArrayType(to_struct_type(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(to_struct_type(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
