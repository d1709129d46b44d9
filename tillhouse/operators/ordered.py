"""Skew-tolerant running totals, lags, ranks and as-of joins.

A window function processes a whole group in one task. These operators range-partition rows evenly
by (key, order) instead, spreading a hot key over many partitions. Each partition is processed
independently, and one summary row per partition carries the result across partition boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.decimals import zero_if_null
from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.picks import SortOrder
from tillhouse.session import checkpoint


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    *,
    sums: Mapping[str, Column] | None = None,
    lasts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    Each entry in `sums` adds a running total, which is 0 in a key's first row. Each entry in `lasts` adds
    the last non-null value. Avoid large ties in `order_by`, as tied rows are never split across partitions.
    """
    sums, lasts = sums or {}, lasts or {}
    agg_names = [*sums, *lasts]

    def aggregate(name: str, source_col: str) -> Column:
        return (
            F.sum(source_col) if name in sums else F.last(source_col, ignorenulls=True)
        )

    def merge_partials(name: str, later_col: str, earlier_col: str) -> Column:
        return (
            zero_if_null(later_col) + zero_if_null(earlier_col)
            if name in sums
            else F.coalesce(later_col, earlier_col)
        )

    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    preceding_window = partition_window.rowsBetween(Window.unboundedPreceding, -1)
    partitioned = checkpoint(
        df.withColumns(
            {f"_own_{name}": value for name, value in {**sums, **lasts}.items()}
        )
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .withColumns(
            {
                name: aggregate(name, f"_own_{name}").over(preceding_window)
                for name in agg_names
            }
        )
        .withColumn("_closes", F.lead("_slice").over(partition_window).isNull())
    )

    # Only a partition's last key can continue into the next, so `carryover` has one row per partition.
    key_struct = F.struct(F.lit(0), *keys)
    summary = F.struct(
        key_struct.alias("_key"),
        *(merge_partials(name, f"_own_{name}", name).alias(name) for name in agg_names),
    )
    cumulative_window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover = (
        partitioned.filter("_closes")
        .groupBy("_slice")
        .agg(F.max_by(summary, key_struct).alias("summary"))
        .select("_slice", "summary.*")
        .coalesce(1)
        .select(
            F.lead("_slice").over(Window.orderBy("_slice")).alias("_next_slice"),
            "_key",
            *(
                aggregate(name, name).over(cumulative_window).alias(f"_carried_{name}")
                for name in agg_names
            ),
        )
    )
    join_condition = (F.col("_slice") == F.col("_next_slice")) & (
        key_struct == F.col("_key")
    )
    return partitioned.join(F.broadcast(carryover), join_condition, "left").select(
        *df.columns,
        *(
            merge_partials(name, name, f"_carried_{name}").alias(name)
            for name in agg_names
        ),
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *columns: str
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the key's preceding row, or null for its first row."""
    return with_running_aggregates(
        df, keys, order_by, lasts={"previous": F.struct(*columns)}
    )


def with_row_number(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Prepend `row_no`, a consecutive 1-based row number following `order_by`, using one distributed sort."""
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    # IDs are consecutive within a partition. `offsets` has one row per partition, which bounds the broadcast size.
    cumulative_count = F.sum("rows").over(Window.orderBy("_slice"))
    offsets = (
        partitioned.groupBy("_slice")
        .agg(F.count("*").alias("rows"), F.max("_place").alias("last_place"))
        .coalesce(1)
        .select("_slice", (cumulative_count - F.col("last_place")).alias("_shift"))
    )
    row_no = (F.col("_place") + F.col("_shift")).alias("row_no")
    return partitioned.join(F.broadcast(offsets), "_slice").select(row_no, *df.columns)


def with_count_above(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add a column named after each measure that counts the rows with a strictly greater value.

    Measures must be non-null numbers with at most two decimal places. `df` is scanned once per
    measure plus once more, so it should be stored or checkpointed.
    """
    values = {name: measure.cast("decimal(38,2)") for name, measure in measures.items()}
    measure_structs = F.array(
        *(
            F.struct(F.lit(name).alias("measure"), v.alias("_value"))
            for name, v in values.items()
        )
    )
    value_counts = (
        df.select(F.inline(measure_structs)).groupBy("measure", "_value").count()
    )
    value_counts = with_running_aggregates(
        value_counts, ["measure"], [F.desc("_value")], sums={"above": F.col("count")}
    )
    for name, value in values.items():
        counts_above = value_counts.filter(F.col("measure") == name).select(
            "_value", F.col("above").alias(name)
        )
        df = lookup_join(df.withColumn("_value", value), counts_above, "_value").drop(
            "_value"
        )
    return df


def as_of_interval_join(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Compute `as_of_join` for a large `df` and few versions without sorting `df`. `time_col` must be a timestamp.

    Each version is valid until the next one, and is joined on its key and every time bucket that its interval
    overlaps. A bucket starts at each month in which any version starts, so there is at most one per calendar month.
    """
    intervals = with_previous_row(versions, keys, [F.desc(time_col)], time_col)
    months = (
        intervals.select(F.unix_micros(F.date_trunc("month", time_col)))
        .distinct()
        .collect()
    )
    bucket_starts = F.lit([month for (month,) in months]).cast("array<bigint>")

    def get_bucket(timestamp: Column) -> Column:
        return F.size(
            F.filter(
                bucket_starts,
                lambda start: timestamp.isNull() | (start <= F.unix_micros(timestamp)),
            )
        )

    valid_to = F.col(f"previous.{time_col}")
    bucketed_versions = intervals.select(
        *(F.col(key).alias(f"_{key}") for key in keys),
        F.explode(F.sequence(get_bucket(F.col(time_col)), get_bucket(valid_to))).alias(
            "_stretch"
        ),
        F.struct(*(name for name in versions.columns if name not in keys)).alias(
            "version"
        ),
        valid_to.alias("_until"),
    )
    in_interval = (F.col(f"version.{time_col}") <= F.col(time_col)) & (
        F.col("_until").isNull() | (F.col(time_col) < F.col("_until"))
    )
    key_conditions = [
        *(F.col(key) == F.col(f"_{key}") for key in keys),
        F.col("_own_stretch") == F.col("_stretch"),
    ]
    bucketed_df = df.withColumn("_own_stretch", get_bucket(F.col(time_col)))
    return bucketed_df.join(
        bucketed_versions, [*key_conditions, in_interval], "left"
    ).select(*df.columns, "version")


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
) -> DataFrame:
    """Add `version` to each row of `df`: the latest version of its key at or before the row's `time_col`.

    `version` is a struct of the non-key columns of `versions`, or null if there is no match.
    `versions` must be unique per key and `time_col`. `tie_break` orders rows of `df` with the same time.
    """
    payload = F.struct(*(name for name in versions.columns if name not in keys))
    timeline = stack(
        df.withColumn("_is_probe", F.lit(True)),
        versions.select(
            *keys, time_col, payload.alias("_version"), F.lit(False).alias("_is_probe")
        ),
    )
    forward_filled = with_running_aggregates(
        timeline,
        keys,
        [time_col, "_is_probe", tie_break],
        lasts={"version": F.col("_version")},
    )
    return forward_filled.filter("_is_probe").select(*df.columns, "version")
