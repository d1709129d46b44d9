"""Point-in-time inventory health for each historical file date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.models import gold, silver
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.picks import first_per_key
from tillhouse.sources.schemas import STOCK_COUNT

HISTORY_TABLE = "gold.inventory_health_history"


def _explode_as_of_dates(calendar: Column, start: Column, end: Column) -> Column:
    """Explode the `calendar` dates from `start` to `end` inclusive into as_of_date rows. A null `end` is unbounded."""
    dates_in_range = F.filter(
        calendar, lambda day: day.between(start, F.coalesce(end, day))
    )
    return F.explode(dates_in_range).alias("as_of_date")


def _build_count_intervals(counts: DataFrame) -> DataFrame:
    """Return the effective stock count per SKU and file, valid from file_date through `stands_until`."""
    version_cols = silver.INVENTORY.version_columns()
    # Deduplicate to one row per SKU and file, which bounds the window partition size below.
    deduplicated_df = first_per_key(
        counts, ["sku_id", "file_date"], [col.desc() for col in version_cols]
    )
    sku_window = Window.partitionBy("sku_id").orderBy("file_date")
    return deduplicated_df.select(
        F.max_by(F.struct(*STOCK_COUNT), F.struct(*version_cols))
        .over(sku_window)
        .alias("count"),
        "file_date",
        (F.lead("file_date").over(sku_window) - 1).alias("stands_until"),
    ).select("count.*", "file_date", "stands_until")


def _compute_sales_rates(sales: DataFrame, calendar: Column) -> DataFrame:
    """Build a `rates` map of as-of date to sales rate per product, omitting dates with no sales in their window."""
    order_date = F.col("order_date")
    window_days = gold.SALES_RATE_DAYS
    sales_in_range = sales.filter(
        order_date.between(F.array_min(calendar) - window_days, F.array_max(calendar))
    )
    # Repartition while there is only one row per product and day, so the exploded rows need no further shuffle.
    return (
        gold.aggregate_sales(sales_in_range, "product_id", "order_date")
        .repartition("product_id")
        .select(
            "product_id",
            "units",
            _explode_as_of_dates(calendar, order_date, order_date + window_days),
        )
        .groupBy("product_id", "as_of_date")
        .agg(gold.avg_daily_units_sold())
        .groupBy("product_id")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("as_of_date", "avg_daily_units_sold"))
            ).alias("rates")
        )
    )


def build_stock_history(
    counts: DataFrame, sales: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Compute each SKU's inventory health on each of `dates`, using the stock counts and sales up to that date.

    All dates are computed in one pass. Counts are exploded to their effective dates only
    after the join, so the history, which is much larger than its inputs, is never shuffled.
    """
    calendar = F.array_remove(
        F.split(F.lit(",".join(map(date.isoformat, dates))), ","), ""
    ).cast("array<date>")
    counts_with_rates = lookup_join(
        silver.clean_stock_counts(_build_count_intervals(counts)),
        _compute_sales_rates(sales, calendar),
        "product_id",
        "left",
    )
    daily_counts = counts_with_rates.select(
        "*", _explode_as_of_dates(calendar, F.col("file_date"), F.col("stands_until"))
    )
    sales_rate = F.try_element_at("rates", "as_of_date").alias("avg_daily_units_sold")
    return gold.with_stock_status(
        daily_counts.select(
            *STOCK_COUNT, "had_negative_quantity", sales_rate, "as_of_date"
        )
    )


def inventory_health_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    only: date | None = None,
    lake_dir: str | None = None
) -> DataFrame:
    """Backfill the stock status of every SKU for each inventory file date, and summarize it per warehouse.

    The history is partitioned by date. If `only` is set, just that partition is computed and overwritten.
    """
    warehouse = Warehouse(spark, data_dir, lake_dir)
    counts = warehouse.table("raw_inventory")
    # Safe to collect: there is one file per day, so the list of dates stays small.
    dates = (
        [only]
        if only
        else sorted(
            row.file_date for row in counts.select("file_date").distinct().collect()
        )
    )
    history = build_stock_history(counts, warehouse.product_sales(), dates)

    path = warehouse.lake.folder(HISTORY_TABLE).path
    history.write.partitionBy("as_of_date").mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)

    stored_history = spark.read.schema(history.schema).parquet(path)
    return stored_history.groupBy("as_of_date", "warehouse_id").agg(
        F.count("*").alias("sku_count"),
        F.sum("quantity_on_hand").alias("units_on_hand"),
        *(
            F.count_if(F.col("status_flag") == status).alias(status)
            for status in gold.STOCK_STATUSES
        ),
        F.min(F.when(F.col("quantity_on_hand") > 0, F.col("days_of_stock"))).alias(
            "min_days_of_stock"
        ),
    )
