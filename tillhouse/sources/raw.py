"""Readers for the raw tables, each stored as a Parquet file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import RAW_TABLES, to_ddl


def raw_path(data_dir: str, table: str) -> str:
    """Return the path to a raw table."""
    return f"{data_dir}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(RAW_TABLES[table])).parquet(
        raw_path(data_dir, table)
    )


def read_raw_with_file_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a raw table with the schema inferred from its files, so checks can detect missing columns."""
    return spark.read.parquet(raw_path(data_dir, table))
