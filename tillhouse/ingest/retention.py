"""Retention policy for daily bronze partitions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.clock import AS_OF
from tillhouse.functions.decimals import zero_if_null
from tillhouse.ingest.intake import landed, ingest_raw_tables
from tillhouse.operators.frames import create_empty_df, stack
from tillhouse.session import checkpoint
from tillhouse.sources.bronze import Bronze, partition_date
from tillhouse.sources.files import Folder
from tillhouse.sources.lake import Lake

RETENTION_DAYS = 90


def expire_partitions(
    lake: Lake, as_of: date, keep_days: int = RETENTION_DAYS
) -> list[Folder]:
    """Expire partitions older than the retention period in the bronze sources created by this library.

    Jobs no longer read expired partitions. Their directories are deleted only if this process created
    the lake; otherwise they are returned for cleanup by the lake's owner or a storage lifecycle rule.
    """
    bronze = Bronze(lake)
    for source in bronze.sources():
        bronze.expire(source, as_of - timedelta(keep_days))
    return lake.discard(
        folder for source in bronze.sources() for folder in bronze.retired(source)
    )


def count_rows_per_partition(bronze: Bronze, count_col: str) -> DataFrame:
    """Count stored rows by `source_name` and `partition_date`, returning the count in `count_col`."""

    def count_source_rows(source: str) -> DataFrame:
        source_df = bronze.read(source, StructType())
        counts_df = source_df.groupBy(partition_date().alias("partition_date")).agg(
            F.count("*").alias(count_col)
        )
        return counts_df.withColumn("source_name", F.lit(source))

    empty_df = create_empty_df(
        bronze.lake.spark,
        f"source_name string, partition_date date, {count_col} bigint",
    )
    return stack(empty_df, *map(count_source_rows, bronze.sources()))


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    keep_days: int = RETENTION_DAYS,
    lake_dir: str | None = None,
    expire: bool = False,
) -> DataFrame:
    """Ingest raw history into a temporary bronze layer, apply retention and report row counts per partition.

    With `lake_dir`, report on that lake's bronze layer instead, and expire old partitions only if `expire` is set.
    """
    lake = Lake(spark, lake_dir)
    bronze = Bronze(lake)
    if not lake_dir:
        ingest_raw_tables(
            lake,
            landed(spark, data_dir, "orders", "order_items", "products", "events"),
            as_of,
        )
    before_df = checkpoint(count_rows_per_partition(bronze, "rows_before"))
    if expire or not lake_dir:
        expire_partitions(lake, as_of, keep_days)
    after_df = count_rows_per_partition(bronze, "rows_after")

    date_col = F.col("partition_date")
    path = F.format_string(
        "bronze/%s/%s",
        "source_name",
        F.date_format(date_col, "'year='yyyy'/month='MM'/day='dd"),
    )
    return before_df.join(after_df, ["source_name", "partition_date"], "left").select(
        "source_name",
        "partition_date",
        path.alias("partition_path"),
        "rows_before",
        zero_if_null("rows_after").alias("rows_after"),
        (date_col < as_of - timedelta(keep_days)).alias("expired"),
    )
