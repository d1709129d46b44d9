"""Exact text deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id.
Adjacent ids are then paired and assigned new ids in the same way, level by level, until each text
has a single id. Ids are assigned by comparing contents, so different texts can never collide.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.documents import (
    ascii_lower,
    document_key,
    text_or_empty,
    join_document_rows,
)
from tillhouse.operators.frames import create_literal_df, stack
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

BLOCK_BYTES = 4096
# Keys with this many rows or fewer are not worth salting, regardless of their share of the data.
_MIN_HOT_KEY_ROWS = 64

Normaliser = Callable[[Column], Column]


def find_duplicate_groups(
    docs: DataFrame, normalise: Normaliser = ascii_lower, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each document in `docs` (doc_id, text) to a group of exact duplicates.

    Returns doc_id, document, `identity`, `keep_id`, `group_size` and `kept`. Documents share an
    identity if their texts are equal after `normalise`. Exactly one per group is kept: the one with
    the largest id. No Python runs on the executors, and the texts are shuffled once.

    Null text is treated as empty, and texts of any length are compared in full. Duplicate rows count
    as one document. Null ids sort first. Other columns are ignored, and empty input returns no rows.
    """
    identities_df = compute_text_identities(docs, normalise, block_bytes)
    groups_df = identities_df.groupBy("identity").agg(
        F.max("document").alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup_join(identities_df, groups_df, "identity").select(
        "document.doc_id",
        "document",
        "identity",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
    )


def drop_duplicates(
    docs: DataFrame, normalise: Normaliser = ascii_lower, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the row that `find_duplicate_groups` keeps for each group, with all its columns."""
    kept_keys_df = (
        find_duplicate_groups(docs, normalise, block_bytes)
        .filter("kept")
        .select("document")
    )
    return join_document_rows(kept_keys_df, docs).select("row.*")


def compute_text_identities(
    docs: DataFrame, normalise: Normaliser = ascii_lower, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each `document` with its `identity`: the level at which it reduced to one content id, and that id.

    Identities are only comparable within a single call.
    """
    cells_df = _split_into_blocks(docs, normalise, block_bytes)
    identity_dfs = []
    hot_keys = None
    while True:
        # A pair is no more frequent than its parts, so skip skew detection once a level has no hot keys.
        hot_keys = _find_hot_keys(cells_df) if hot_keys is None or hot_keys else []
        content_ids_df = _assign_content_ids(cells_df, hot_keys)
        identity = F.struct(F.lit(len(identity_dfs)).alias("level"), "name")
        identity_dfs.append(
            content_ids_df.filter("last = 0").select(
                "document", identity.alias("identity")
            )
        )
        pending_df = content_ids_df.filter("last > 0")
        if pending_df.isEmpty():
            return checkpoint(stack(*identity_dfs).distinct())
        cells_df = _pair_adjacent_cells(pending_df)


def _split_into_blocks(
    docs: DataFrame, normalise: Normaliser, block_bytes: int
) -> DataFrame:
    """Build the first-level cells: one row per block, with its `content` and its index `place` from 0 to `last`."""
    texts_df = docs.select(
        document_key(), normalise(text_or_empty()).cast("binary").alias("bytes")
    )
    texts_df = texts_df.withColumn(
        "last",
        F.floor(F.greatest(F.length("bytes") - 1, F.lit(0)) / block_bytes).cast("int"),
    )
    blocks = F.transform(
        F.sequence(F.lit(0), "last"),
        lambda i: F.substring("bytes", i * block_bytes + 1, block_bytes),
    )
    return texts_df.select(
        "document", "last", F.posexplode(blocks).alias("place", "content")
    )


def _pair_adjacent_cells(content_ids_df: DataFrame) -> DataFrame:
    """Build the next level's cells by pairing adjacent content ids. A trailing unpaired id is padded with null."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    parent_cols = (
        F.shiftright(column, 1).alias(column) for column in ("last", "place")
    )
    return content_ids_df.groupBy("document", *parent_cols).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("content")
    )


def _find_hot_keys(cells_df: DataFrame) -> list[dict]:
    """Return the content hashes that would fill over half a task, each with its salt bucket count (`shards`).

    There are fewer than two hot keys per shuffle partition. The hashes only affect partitioning,
    never which cells share a content id.
    """
    num_partitions = int(cells_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = checkpoint(
        cells_df.groupBy(F.xxhash64("content").alias("hash")).count()
    )
    threshold = max(
        (counts_df.agg(F.sum("count")).first()[0] or 0) / (2 * num_partitions),
        _MIN_HOT_KEY_ROWS,
    )
    hot_keys_df = counts_df.filter(F.col("count") > threshold).select(
        "hash", F.ceil(F.col("count") / threshold).alias("shards")
    )
    return [row.asDict() for row in hot_keys_df.collect()]


def _assign_content_ids(cells_df: DataFrame, hot_keys: list[dict]) -> DataFrame:
    """Replace each cell's content with an id (`name`): the sort position of that content's first occurrence."""
    if not hot_keys:
        return checkpoint(
            _sort_into_runs(cells_df, "content").select(
                "document", "last", "place", "name"
            )
        )

    hot_keys_df = F.broadcast(
        create_literal_df(cells_df.sparkSession, "hash bigint, shards bigint", hot_keys)
    )
    salted_df = cells_df.join(
        hot_keys_df, F.xxhash64("content") == F.col("hash"), "left"
    )
    salted_df = salted_df.withColumn(
        "shard", F.pmod(F.xxhash64("document", "place"), F.col("shards"))
    )
    # Keep the content on the first cell of each salt bucket so ids can be reconciled across buckets.
    bucket_content = F.when(
        F.col("shard").isNotNull() & (F.col("rank") == F.col("name")), F.col("content")
    ).alias("witness")
    content_ids_df = checkpoint(
        _sort_into_runs(salted_df, "content", "shard").select(
            "document", "last", "place", "name", bucket_content
        )
    )
    canonical_id = F.min("name").over(Window.partitionBy("witness"))
    id_mapping_df = content_ids_df.filter("witness IS NOT NULL").select(
        "name", canonical_id.alias("agreed")
    )
    remapped_df = content_ids_df.join(F.broadcast(id_mapping_df), "name", "left")
    return remapped_df.select(
        "document", "last", "place", F.coalesce("agreed", "name").alias("name")
    )


def _sort_into_runs(cells_df: DataFrame, *keys: str) -> DataFrame:
    """Sort rows into runs of equal `keys` and assign each run an id.

    A run never spans tasks, so a retried task reassigns the id for the entire run.
    """
    ranked_df = (
        cells_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    return ranked_df.withColumn("name", F.min("rank").over(Window.partitionBy(*keys)))
