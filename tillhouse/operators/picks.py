"""Top-N selection per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_col: str = "row_no",
) -> DataFrame:
    """Return the first `limit` rows per key, with their 1-based row number in `rank_col`.

    Spark applies the limit to each input partition before the shuffle, so the task for a hot key
    receives at most `limit` of its rows from each partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_df = df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null is treated as a regular key value."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def top(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows with `row_no` prepended. Only these rows go through the single-partition window."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(limit).select(row_number.alias("row_no"), "*")
