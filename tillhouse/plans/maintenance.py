"""Lake maintenance: apply retention and compaction to bronze, while silver retains the full history."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.clock import AS_OF, scheduled_time
from tillhouse.functions.decimals import zero_if_null
from tillhouse.ingest.intake import landed, ingest_raw_tables
from tillhouse.ingest.retention import (
    RETENTION_DAYS,
    expire_partitions,
    count_rows_per_partition,
)
from tillhouse.models.merged import (
    BRONZE_FEEDS,
    IncrementalSilverTable,
    sync_silver_tables,
)
from tillhouse.monitoring.ledger import RunLedger
from tillhouse.operators.frames import create_literal_df, stack
from tillhouse.session import checkpoint, run_concurrently
from tillhouse.sources.bronze import Bronze
from tillhouse.sources.lake import Lake

_COUNT_COLUMNS = (
    "days_expired",
    "rows_expired",
    "days_kept",
    "rows_kept",
    "silver_rows",
    "silver_only_rows",
)


def run_maintenance(lake: Lake, as_of: date, retention_days: int | None) -> DataFrame:
    """Sync silver, expire bronze partitions unless `retention_days` is None, compact, and return counts per source."""
    bronze = Bronze(lake)
    sources = bronze.sources()
    silver_tables = [
        name for name, feed in BRONZE_FEEDS.items() if feed.model.source in sources
    ]
    sync_silver_tables(lake, *silver_tables)

    count_dfs = []
    if retention_days is not None:
        expired_partitions = count_rows_per_partition(bronze, "rows_expired").filter(
            F.col("partition_date") < as_of - timedelta(retention_days)
        )
        count_dfs.append(
            checkpoint(expired_partitions.withColumn("days_expired", F.lit(1)))
        )
        expire_partitions(lake, as_of, retention_days)
    # An interrupted run rewrites its load on retry, so compaction must leave that load in place.
    incomplete_run_dates = RunLedger(lake).unsettled_dates()
    run_concurrently(
        lake.spark,
        *(partial(bronze.compact, source, incomplete_run_dates) for source in sources),
    )
    lake.discard(folder for source in sources for folder in bronze.retired(source))

    count_dfs.append(
        count_rows_per_partition(bronze, "rows_kept").withColumn("days_kept", F.lit(1))
    )
    count_dfs += [_flag_silver_only_rows(lake, name) for name in silver_tables]
    schema = ", ".join(
        ["source_name string", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    )
    report = stack(
        create_literal_df(
            lake.spark, schema, ({"source_name": source} for source in sources)
        ),
        *count_dfs,
    )
    return checkpoint(
        report.groupBy("source_name").agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        )
    )


def _flag_silver_only_rows(lake: Lake, table_name: str) -> DataFrame:
    """Return 0/1 flags per key: `silver_rows` if it is in silver, and `silver_only_rows` if it is only in silver."""
    source = BRONZE_FEEDS[table_name].model.source
    key = BRONZE_FEEDS[table_name].model.key
    silver_keys = (
        IncrementalSilverTable(lake, table_name)
        .read()
        .select(key, F.lit(1).alias("in_silver"))
    )
    bronze_keys = (
        Bronze(lake)
        .read(source, StructType([silver_keys.schema[key]]))
        .select(key, F.lit(0).alias("in_silver"))
    )
    flag_exprs = F.max("in_silver").alias("silver_rows"), F.min("in_silver").alias(
        "silver_only_rows"
    )
    return (
        silver_keys.union(bronze_keys)
        .groupBy(key)
        .agg(*flag_exprs)
        .drop(key)
        .withColumn("source_name", F.lit(source))
    )


def maintain_lake(
    spark: SparkSession,
    lake_dir: str,
    *,
    as_of: date = AS_OF,
    expire: bool = False,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Merge bronze into silver, compact bronze partitions with multiple loads and, if `expire` is set, expire old ones.

    The job is idempotent, and an interruption neither loses nor duplicates data. It only touches sources
    created by this library and deletes no files; `retired_folders` lists what is safe to delete.
    """
    return run_maintenance(Lake(spark, lake_dir), as_of, keep_days if expire else None)


def retired_folders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the folders that are no longer read: expired partitions, compacted loads and old table versions.

    Call this only while no job is writing, as an in-progress version is not current yet and would also be listed.
    """
    lake = Lake(spark, lake_dir)
    bronze = Bronze(lake)
    tables = (path.removesuffix("/_current") for path in lake.root.find("*/*/_current"))
    folder_groups = [
        *map(bronze.retired, bronze.sources()),
        *map(lake.old_versions, tables),
    ]
    return create_literal_df(
        spark,
        "path string",
        ({"path": folder.path} for group in folder_groups for folder in group),
    )


def lake_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new lake month by month up to the reporting date, run maintenance each time, and return the reports."""
    lake, reports = Lake(spark), []
    for as_of in (
        AS_OF.replace(month=AS_OF.month - months_back) for months_back in (2, 1, 0)
    ):
        cutoff_time = scheduled_time(as_of) if as_of < AS_OF else None
        added_counts = ingest_raw_tables(
            lake,
            landed(
                spark, data_dir, "orders", "order_items", "products", by=cutoff_time
            ),
            as_of,
        )
        ingest_stats = (
            {"as_of_date": as_of, "source_name": source, "rows_added": row_count}
            for source, row_count in added_counts.items()
        )
        ingest_stats = create_literal_df(
            spark,
            "as_of_date date, source_name string, rows_added bigint",
            ingest_stats,
        )
        report = ingest_stats.join(
            run_maintenance(lake, as_of, RETENTION_DAYS), "source_name"
        )
        reports.append(report.select(*ingest_stats.columns, *_COUNT_COLUMNS))
    return stack(*reports)
