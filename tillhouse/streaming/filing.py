"""Day-based data skipping, to look up a batch's keys without a full table scan.

Keys such as order IDs are random, so clustering by key does not enable file skipping. Activity for a
key spans only a few days, however, so each row is assigned a partition day. Spark's state store tracks
each key's partition days, and a batch reads only the days of its own keys, however old they are.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import DAY, period
from tillhouse.operators.frames import stack

# A row's partition day, in days since the Unix epoch.
PARTITION_DAY_COLUMN = "filed_on"
_KEY_DAYS_COLUMN = "_key_days"


def with_partition_day(
    stream_df: DataFrame, key: Column, *timestamp_cols: Column | str
) -> DataFrame:
    """Add `PARTITION_DAY_COLUMN` from the first non-null timestamp, plus index rows listing each key's days.

    Use with an update-mode stream whose batches are passed to `split_rows_and_partition_days`. State per key is
    bounded by the number of distinct days, and rows are pre-aggregated before the shuffle. Null keys are not tracked.
    """
    df = stream_df.withColumn(
        PARTITION_DAY_COLUMN,
        F.coalesce(period(F.coalesce(*timestamp_cols), DAY), F.lit(0)),
    )
    key_days_df = (
        df.filter(key.isNotNull())
        .groupBy(key.alias("key"))
        .agg(F.collect_set(PARTITION_DAY_COLUMN).alias(_KEY_DAYS_COLUMN))
    )
    return stack(df, key_days_df.drop("key"))


def split_rows_and_partition_days(batch_df: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return a batch's data rows and all partition days recorded for their keys in this or any earlier batch.

    This fully consumes the batch, which Spark requires in order to commit its state.
    """
    days = (
        batch_df.select(F.explode(_KEY_DAYS_COLUMN).alias("day"))
        .agg(F.collect_set("day"))
        .first()[0]
    )
    return (
        batch_df.filter(F.col(_KEY_DAYS_COLUMN).isNull()).drop(_KEY_DAYS_COLUMN),
        days,
    )


def isin_numbers(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate on `column`. Unlike `isin`, this takes one JVM call regardless of the number of values."""
    return (
        F.expr(f"`{column}` IN ({', '.join(f'{value}L' for value in values)})")
        if values
        else F.lit(False)
    )
