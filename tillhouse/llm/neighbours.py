"""Approximate nearest neighbour search by cosine similarity over learned partitions.

Each vector is stored in its most probable partition. A query probes several of its most probable
partitions and ranks their vectors exactly. The probe count is tuned empirically: a bounded trial
against brute-force search finds the smallest count that reaches the target recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.routing import Router, train_router
from tillhouse.operators.picks import top_n_per_key
from tillhouse.session import checkpoint

MAX_SAMPLE_ROWS = 8192
MAX_TRIAL_QUERIES = 256
_SAMPLE_ROWS_PER_PARTITION = 16
# Number of scores held in memory at a time.
_SCORES_PER_BLOCK = 2**21
# Matrix products have rounding error, so candidates within this tolerance of the k-th best are rescored.
_ROUNDING_TOLERANCE = 1e-12
_HITS_SCHEMA = "query_id bigint, vec_id bigint, partition int, score double"


@dataclass(frozen=True)
class VectorIndex:
    """All valid `rows` (vec_id, embedding, partition), the `router` that partitioned them and each partition's size."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(
    vectors: DataFrame, max_sample_rows: int = MAX_SAMPLE_ROWS
) -> VectorIndex:
    """Index `vectors` (vec_id, embedding) using a router trained on at most `max_sample_rows` rows.

    Rows are dropped if their id is null or their vector is null, empty, zero or contains a null or
    non-finite value. Vectors that do not have the most common dimension are also dropped, since their
    cosine similarity to the rest is undefined. Duplicate ids keep their greatest vector. Other columns
    are ignored, and empty input produces an index that returns no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    dim_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts_df.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_df = _deduplicate_vectors(valid_df, dim)

    # Deduplicate embeddings before building the graph, or copies would be each other's only neighbours.
    distinct_df = valid_df.select("embedding").distinct()
    sample = (
        distinct_df.orderBy(F.xxhash64("embedding"))
        .limit(max_sample_rows)
        .toArrow()["embedding"]
    )
    num_partitions = max(
        1, min(math.isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_PARTITION)
    )
    router = train_router(_to_unit_vectors(sample, dim), num_partitions)

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_unit_vectors(embeddings, dim)).argmax(axis=1), pa.int32()
        )

    indexed_df = checkpoint(
        valid_df.withColumn("partition", assign_partition("embedding"))
    )
    sizes = dict(indexed_df.groupBy("partition").count().collect())
    return VectorIndex(
        indexed_df,
        router,
        np.array([sizes.get(partition, 0) for partition in range(num_partitions)]),
    )


def save_index(index: VectorIndex, path: str) -> None:
    """Write `index` to a new directory at `path`, sorted by partition so searches can skip unprobed partitions.

    The router is written last, so a partially written index cannot be loaded.
    """
    index.rows.orderBy("partition", "vec_id").write.parquet(f"{path}/rows")
    router_columns = {
        "weights": list(index.router.weights.T),
        "bias": index.router.biases,
    }
    router_table = pa.table(
        {"partition": range(len(index.sizes)), "size": index.sizes, **router_columns}
    )
    index.rows.sparkSession.createDataFrame(router_table).coalesce(1).write.parquet(
        f"{path}/router"
    )


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by `save_index`. Only the router (one row per partition) is read eagerly."""
    router_table = spark.read.parquet(f"{path}/router").toArrow().sort_by("partition")
    router = Router(
        np.column_stack(router_table["weights"].to_numpy()),
        router_table["bias"].to_numpy(),
    )
    return VectorIndex(
        spark.read.parquet(f"{path}/rows"), router, router_table["size"].to_numpy()
    )


def tune_probe_count(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    max_trials: int = MAX_TRIAL_QUERIES,
) -> tuple[int, float]:
    """Return the smallest probe count that reaches `target_recall`, and the recall it achieves.

    Ground truth comes from a brute-force search for up to `max_trials` of the `queries`, sampled by id hash.
    """
    dim = len(index.router.weights)
    trial_queries = (
        _deduplicate_vectors(_filter_valid_vectors(queries), dim)
        .orderBy(F.xxhash64("vec_id"))
        .limit(max_trials)
        .toArrow()
    )

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_k_nearest(
                trial_queries, pa.table(batch), k, dim
            ).to_batches()

    ground_truth = (
        _top_k_hits(index.rows.mapInArrow(search_brute_force, _HITS_SCHEMA), k)
        .select("query_id", "partition")
        .collect()
    )
    if not ground_truth:
        return 1, 1.0
    partition_ranks = np.argsort(
        index.router.ranked(_to_unit_vectors(trial_queries["embedding"], dim)), axis=1
    )
    partition_ranks = dict(zip(trial_queries["vec_id"].to_pylist(), partition_ranks))
    required_probes = np.sort(
        [
            partition_ranks[query_id][partition] + 1
            for query_id, partition in ground_truth
        ]
    )
    probes = int(required_probes[math.ceil(target_recall * len(required_probes)) - 1])
    return probes, float(np.mean(required_probes <= probes))


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, tile_rows: int = 8192
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each row in `queries` (vec_id, embedding).

    Returns query_id, rank, vec_id and score. The score is the double-precision cosine similarity,
    ties are broken by smallest id, and a query never matches its own id. Each query probes `probes`
    partitions, or more if they hold too few rows to return `k` results. Queries are validated by
    the same rules as in `build_index`.

    A partition's rows and the queries that probe it are each hashed into blocks of about `tile_rows`,
    and a task ranks one query block against one row block, so either side may be large or skewed.
    Unprobed partitions are filtered out at the scan.
    """
    router = index.router
    sizes = index.sizes
    dim = len(index.router.weights)

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        ranked = router.ranked(_to_unit_vectors(embeddings, dim))
        probe_counts = np.maximum(
            (np.cumsum(sizes[ranked], axis=1) <= k).sum(axis=1) + 1, probes
        )
        return pa.array(
            [row[:count] for row, count in zip(ranked.astype(np.int32), probe_counts)],
            pa.list_(pa.int32()),
        )

    routed_df = checkpoint(
        _deduplicate_vectors(_filter_valid_vectors(queries), dim).withColumn(
            "visits", route_queries("embedding")
        )
    )
    probes_df = routed_df.select(
        "vec_id", "embedding", F.explode("visits").alias("partition")
    )
    query_counts = dict(probes_df.groupBy("partition").count().collect())

    def count_blocks(row_counts: Iterable[int]) -> Column:
        return F.get(
            F.lit([max(1, math.ceil(count / tile_rows)) for count in row_counts]),
            "partition",
        )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn(salt_col, F.pmod(F.hash("vec_id"), block_counts[salt_col]))
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), block_counts[replica_col] - 1))
        )

    def rank_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _find_k_nearest(tile_queries, tile_candidates, k, dim)

    block_counts = {
        "query_block": count_blocks(query_counts.get(i, 0) for i in range(len(sizes))),
        "row_block": count_blocks(sizes),
    }
    query_tiles = assign_tiles(probes_df, "query_block", "row_block").groupBy(
        "partition", *block_counts
    )
    candidates_df = index.rows.filter(F.col("partition").isin(list(query_counts)))
    candidate_tiles = assign_tiles(candidates_df, "row_block", "query_block").groupBy(
        "partition", *block_counts
    )
    hits_df = _top_k_hits(
        query_tiles.cogroup(candidate_tiles).applyInArrow(rank_tile, _HITS_SCHEMA), k
    )
    return hits_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_vectors(valid_df: DataFrame, dim: int) -> DataFrame:
    return (
        valid_df.filter(F.size("embedding") == dim)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    return top_n_per_key(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to doubles, scaling each by a power of two to prevent overflow and preserve cosine similarity."""
    values = (
        pa.chunked_array(embeddings)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dim)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = _to_scaled_matrix(embeddings, dim)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_k_nearest(queries: pa.Table, rows: pa.Table, k: int, dim: int) -> pa.Table:
    """Find each query's `k` nearest `rows` by shortlisting with a matrix product and then rescoring each pair."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors = _to_scaled_matrix(queries["embedding"], dim)
    row_vectors = _to_scaled_matrix(rows["embedding"], dim)
    query_norms = np.linalg.norm(query_vectors, axis=1)
    row_norms = np.linalg.norm(row_vectors, axis=1)
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    block_size = max(1, _SCORES_PER_BLOCK // max(len(row_vectors), 1))
    kth = min(k, len(row_vectors))
    for start in range(0, len(query_vectors) if len(row_vectors) else 0, block_size):
        block = slice(start, start + block_size)
        is_not_self = query_ids[block, None] != row_ids
        approx_scores = np.where(
            is_not_self,
            query_vectors[block]
            @ row_vectors.T
            / np.outer(query_norms[block], row_norms),
            -np.inf,
        )
        shortlists = is_not_self & (
            approx_scores
            >= np.partition(approx_scores, -kth, axis=1)[:, [-kth]]
            - _ROUNDING_TOLERANCE
        )
        for query_idx, candidates in enumerate(map(np.flatnonzero, shortlists), start):
            scores = (row_vectors[candidates] * query_vectors[query_idx]).sum(
                axis=1
            ) / (row_norms[candidates] * query_norms[query_idx])
            top_k = np.lexsort((row_ids[candidates], -scores))[:k]
            hits.append(
                (
                    query_ids[query_idx].repeat(len(top_k)),
                    candidates[top_k],
                    scores[top_k],
                )
            )
    hit_query_ids, hit_indices, scores = map(np.concatenate, zip(*hits))
    partitions = rows["partition"].to_numpy()[hit_indices]
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": row_ids[hit_indices],
            "partition": partitions,
            "score": scores,
        }
    )
