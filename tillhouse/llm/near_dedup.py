"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its segments. The
Manhattan distance between two points never exceeds the Hamming distance between their fingerprints,
so a grid-based range join finds every matching pair, and an exact comparison removes false positives.
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.documents import (
    broadcast_if_small,
    document_key,
    map_text_batches,
    join_document_rows,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_BITS, _HASH_SEED = 64, 42
_VOTE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, document, `fingerprint`, `group` and `component_id` for each row of `docs` (doc_id, text).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `group` is the
    smallest fingerprint and `component_id` the smallest doc_id in the row's connected component.

    Texts are processed in full. Null, empty and blank texts have fingerprint 0 and are matched as usual.
    Duplicate rows are preserved. Null ids are ignored when choosing `component_id`, which is null
    only if every id in the group is null. Other columns are ignored, and empty input returns no rows.
    """
    simhash = map_text_batches(
        lambda texts: map(fingerprint, texts, repeat(shingle_words)), "bigint"
    )
    fingerprints_df = checkpoint(
        docs.select(document_key(), simhash.alias("fingerprint"))
    )
    # Deduplicate fingerprints so that any number of copies becomes a single graph node.
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("first_id")
        )
    )
    roots_df = connected_components(
        find_spanning_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "group", F.coalesce("root", "fingerprint")
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_df = lookup_join(
        fingerprints_df,
        lookup_join(members_df, component_ids_df, "group"),
        "fingerprint",
    )
    return labelled_df.select(
        "document.doc_id", "document", "fingerprint", "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return exactly one row per `find_near_duplicate_groups` group, with all its columns, choosing the smallest id."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    eligible_df = groups_df.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return join_document_rows(
        eligible_df.groupBy("group").agg(F.min("document").alias("document")), docs
    ).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace and A-Z is lowercased. A text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    votes = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(votes > len(hashes) // 2).view(np.int64)[0])


def segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a point by replacing each segment with its unary-encoded popcount.

    With unary encoding, the Manhattan distance between two points equals their Hamming distance.
    """

    def encode_segment(offset: int) -> Column:
        popcount = F.bit_count(
            F.shiftrightunsigned(bits, offset).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), popcount) - 1, offset
        )

    return reduce(
        lambda acc, segment: acc.bitwiseOR(segment),
        map(encode_segment, range(0, _BITS, segment_bits)),
    )


def build_covering_grids(radius: int, segment_bits: int) -> list[int]:
    """Build grids such that any two points within `radius` share a cell in at least one of them.

    Each grid is a bitmask of the axes it splits into unit cells.

    Popcounts concentrate around their mean, so a single grid with cells as wide as the radius would
    make almost every pair a candidate. Instead, each axis gets a code of radius + 1 bits, and grid g
    splits the axes whose code shares an odd number of bits with g. Points within the radius differ on
    at most `radius` axes, and some g is orthogonal to all of their codes (Pagh, "CoveringLSH", 2016).
    """
    codes = range(1, 2 ** (radius + 1))
    axes = list(
        zip(
            range(0, _BITS, segment_bits),
            cycle(random.Random(0).sample(codes, len(codes))),
        )
    )
    segment_mask = 2**segment_bits - 1
    return [
        sum(
            segment_mask << offset
            for offset, code in axes
            if (code & grid).bit_count() % 2
        )
        for grid in codes
    ]


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    block_rows: int = 1024,
) -> DataFrame:
    """Return edges (a, b) over distinct `fingerprint` values that give the same components as all matching pairs.

    Cells with more than `block_rows` points are hashed into blocks, and each pair of blocks is compared
    in its own tile. Tasks return spanning forests to avoid materialising every pair in a dense cluster.
    """
    if not 0 <= max_distance <= 8 or segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError(
            "max_distance must be 0 to 8, and segment_bits a power of two up to 16"
        )
    masks = (
        np.array(build_covering_grids(max_distance, segment_bits), np.uint64)
        .view(np.int64)
        .tolist()
    )
    points_df = fingerprints_df.select(
        "fingerprint",
        segment_popcounts(F.col("fingerprint"), segment_bits).alias("point"),
    )
    bucketed_df = points_df.select(
        "*",
        F.explode(F.array(*(F.lit(mask).cast("bigint") for mask in set(masks)))).alias(
            "grid"
        ),
    )
    bucketed_df = bucketed_df.withColumn(
        "cell", F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    )

    hot_cells_df = (
        bucketed_df.groupBy("cell")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    bucketed_df = bucketed_df.join(
        broadcast_if_small(hot_cells_df), "cell", "left"
    ).fillna(1, "blocks")
    own_block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_block = F.col("other")
    tile_id = F.xxhash64(
        "cell", F.least(own_block, other_block), F.greatest(own_block, other_block)
    )
    tiled_df = bucketed_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiled_df = (
        tiled_df.select(tile_id.alias("tile"), "point", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(
        partial(_link_tiles, radius=max_distance), "a bigint, b bigint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for each batch's complete tiles, buffering the last tile as it may continue in the next batch."""
    buffered_rows = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack(
            [buffered_rows, [column.to_numpy() for column in batch.columns]]
        )
        complete_rows, buffered_rows = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield _build_spanning_forest(*complete_rows, radius)
    yield _build_spanning_forest(*buffered_rows, radius)


def _build_spanning_forest(
    tile_ids: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Build a spanning forest from all pairs within each tile, filtered by Manhattan and then Hamming distance."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    parent = np.arange(len(nodes))
    rows = np.arange(len(tile_ids))
    offset = 1
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        candidates = rows[
            np.bitwise_count((points[rows] ^ points[rows + offset]).view(np.uint64))
            <= radius
        ]
        matches = candidates[
            np.bitwise_count(
                (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                    np.uint64
                )
            )
            <= radius
        ]
        _union_sets(parent, node_indices[matches], node_indices[matches + offset])
        offset += 1
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"a": nodes[non_roots], "b": nodes[_find_roots(parent, non_roots)]}
    )


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parent[nodes] != (grandparents := parent[parent[nodes]])).any():
        parent[nodes] = grandparents
    return grandparents


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        parent[np.maximum(left, right)] = np.minimum(left, right)
