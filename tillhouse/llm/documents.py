"""Text handling and document key helpers shared by all corpus operators."""

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.operators.picks import first_per_key
from tillhouse.session import checkpoint

# Maximum row count for broadcasting a table of IDs or hashes.
BROADCAST_ROWS = 500_000


def text_or_empty(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII input uses `lower`, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def map_text_batches(
    func: Callable[[Iterator[bytes]], Iterable], result_type: str, column: str = "text"
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a batch of UTF-8 texts and returns one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(text.as_py() for text in texts)), arrow_type)

    return compute(text_or_empty(column).cast("binary"))


def document_key(*extra_cols: str) -> Column:
    """Build a non-null document key: a struct of `doc_id` and a hash of the text and `extra_cols`.

    Duplicate rows share a key, while different texts get distinct keys even if their IDs are equal or null.
    """
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_cols).alias("content_hash")
    ).alias("document")


def join_document_rows(
    decisions_df: DataFrame, docs_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each decision to one source row on the `document` key, adding the source columns as a `row` struct.

    Texts are shuffled once, with duplicate rows dropped before the shuffle. Nesting the columns of
    `docs_df` in `row` avoids name collisions with `decisions_df`.
    """
    keyed_df = docs_df.select(document_key(*extra_cols), F.struct("*").alias("row"))
    deduplicated_df = first_per_key(
        keyed_df, ["document"], [F.to_json(F.col("row").dropFields("text"))]
    )
    return deduplicated_df.join(decisions_df, "document")


def broadcast_if_small(narrow_df: DataFrame) -> DataFrame:
    """Checkpoint and count `narrow_df`. Add a broadcast hint up to `BROADCAST_ROWS` rows; larger inputs shuffle."""
    checkpointed_df = checkpoint(narrow_df)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= BROADCAST_ROWS
        else checkpointed_df
    )
