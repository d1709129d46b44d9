"""Join helpers for inputs with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `fact_df` to a `lookup_df` that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Deduplicating on the join
    key just beforehand breaks the first condition and grouping by it afterwards breaks the
    second, leaving the hot key in one task. Adding the key's hash to the join keys gives the
    join its own partitioning. Spark still broadcasts `lookup_df` if it is small enough.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys)
    joined = fact_df.withColumn("_route", key_hash).join(
        lookup_df.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`, using null-safe equality.

    If `keys_df` is stored or cached, Spark knows its size and can broadcast a small one to avoid shuffling `df`.
    """
    distinct_keys = keys_df.distinct().toDF(
        *(f"_wanted_{name}" for name in keys_df.columns)
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns
    ]
    return df.join(distinct_keys, join_conditions, "left_semi")


def join_old_and_new(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two versions of a table on `key` (null-safe), returning `key` and the structs `old` and `new`.

    A struct is null if the key is missing from that version.
    """
    left = old_df.select(
        F.col(key).alias("_old_key"), F.struct(*old_df.columns).alias("old")
    )
    right = new_df.select(
        F.col(key).alias("_new_key"), F.struct(*new_df.columns).alias("new")
    )
    joined = left.join(right, F.col("_old_key").eqNullSafe(F.col("_new_key")), "full")
    return joined.select(F.coalesce("_old_key", "_new_key").alias(key), "old", "new")
