"""Iterative graph algorithms built on joins and aggregations, with checkpoints to truncate lineage."""

import math
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import stack
from tillhouse.operators.joins import lookup_join
from tillhouse.session import cached, checkpoint

_STEPS_PER_CHECKPOINT = 5
# A node's outgoing edges are sharded when their count exceeds this limit.
EDGES_PER_SHARD = 100_000
# Each iteration runs one task per edge partition. Task size grows from the min to the max once all cores are in use.
_EDGES_PER_TASK = (100_000, 500_000)
# Start extrapolating once the max relative score change exceeds this fraction of its value at the previous checkpoint.
_SLOW_CONVERGENCE_THRESHOLD = 0.2


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), map each `node` to its `root`, the smallest node in its connected component.

    Roots and isolated nodes are omitted. The large-star and small-star operations of
    Kiveris et al. (2014) collapse a chain of any length in a logarithmic number of iterations,
    without collecting a node's neighbours in a single task.
    """

    def drop_self_loops_and_duplicates(links: DataFrame) -> DataFrame:
        return links.filter(F.col("node") != F.col("root")).distinct()

    def get_min_roots(links: DataFrame, key_alias: str) -> DataFrame:
        return links.groupBy(F.col("node").alias(key_alias)).agg(
            F.min("root").alias("least")
        )

    def is_star_forest(links: DataFrame) -> bool:
        endpoints = links.select(
            F.explode(F.create_map(F.lit(True), "node", F.lit(False), "root")).alias(
                "leaf", "id"
            )
        )
        role_count = F.count_if("leaf") + F.bool_or(~F.col("leaf")).cast("int")
        return (
            endpoints.groupBy("id")
            .agg(role_count.alias("roles"))
            .filter("roles > 1")
            .isEmpty()
        )

    links = checkpoint(
        drop_self_loops_and_duplicates(
            edges.select(
                F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
            )
        )
    )
    while not is_star_forest(links):
        large_star = lookup_join(links, get_min_roots(links, "root"), "root", "left")
        large_star = large_star.select(
            "node", F.coalesce("least", "root").alias("root")
        )
        small_star = lookup_join(large_star, get_min_roots(large_star, "node"), "node")
        small_star = small_star.select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("least").alias("root"),
        )
        links = checkpoint(drop_self_loops_and_duplicates(small_star))
    return links


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute each node's PageRank `score`, scaled to mean 1, from `nodes` (node) and `edges` (source, target, weight).

    The random walk follows a weighted edge with probability `damping` and otherwise teleports to
    a random node; dangling nodes always teleport. Iteration stops when no score's relative change
    in one iteration exceeds `tolerance`.

    Solving score = teleport + damping * inflow gives the same scores, up to scale, for any positive
    `teleport`. Iterations can therefore run in batches without a global sum, adjusting `teleport` between batches.

    Rank sinks (nodes that link only to each other) converge slowly and occur in most large graphs. Once convergence
    slows, iteration resumes from the combination of recent iterates that minimizes the residual (reduced rank
    extrapolation). The fixed point is the same, and convergence is only checked on a regular power iteration.
    """
    shard_count = F.ceil(F.count("*") / EDGES_PER_SHARD).alias("shards")
    source_totals = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"), shard_count
    )
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), source_totals, "node"
    ).selectExpr(
        "node",
        "target",
        "weight / total AS share",
        "pmod(hash(target), shards) AS shard",
    )
    # Zero-weight self-loops keep every node, with its previous score and shard count, in each iteration's output.
    self_loops = nodes.join(source_totals, "node", "left").selectExpr(
        "node",
        "node AS target",
        "0d AS share",
        "0L AS shard",
        "coalesce(shards, 1) AS shards",
    )
    links = checkpoint(stack(transitions, self_loops))
    # Partition the edges once so that each iteration shuffles only the scores.
    with cached(
        links.repartition(_choose_partition_count(links), "node", "shard")
    ) as links:
        # Materialize the cache; Spark does not use its partitioning until then.
        links.count()
        return _iterate_until_converged(links, damping, tolerance)


def _choose_partition_count(links: DataFrame) -> int:
    edge_count = links.count()
    max_partitions, min_partitions = (
        math.ceil(edge_count / task_size) for task_size in _EDGES_PER_TASK
    )
    return max(
        min(links.sparkSession.sparkContext.defaultParallelism, max_partitions),
        min_partitions,
        1,
    )


def _run_power_iterations(
    links: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run a batch of power iterations. `score_0` is the input score and `score_n` is the score after iteration n."""
    scores = scores.withColumnRenamed("score", "score_0")
    for step in range(_STEPS_PER_CHECKPOINT):
        prev_score_cols = [f"score_{n}" for n in range(step + 1)]
        sharded_scores = scores.selectExpr(
            "node", *prev_score_cols, "explode(sequence(0, shards - 1)) AS shard"
        )
        scores = (
            links.join(sharded_scores.hint("shuffle_hash"), ["node", "shard"])
            .groupBy(F.col("target").alias("node"))
            .agg(
                *(
                    F.expr(f"max(if(shards IS NULL, NULL, {name})) AS {name}")
                    for name in prev_score_cols
                ),
                (
                    teleport
                    + damping * F.sum(F.col("share") * F.col(prev_score_cols[-1]))
                ).alias(f"score_{step + 1}"),
                F.max("shards").alias("shards"),
            )
        )
    return checkpoint(scores)


def _solve_extrapolation_weights(products: list[float]) -> list[float]:
    """Given the inner products of the score deltas, solve for weights that sum to 1 and minimize the residual."""
    gram = np.reshape(products, (_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT))
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-12 * np.eye(len(gram)), np.ones(len(gram))
    )
    return (weights / weights.sum()).tolist()


def _iterate_until_converged(
    links: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    scores = links.filter("shards IS NOT NULL").select(
        "node", F.lit(1.0).alias("score"), "shards"
    )
    teleport = 1 - damping
    iterates = [F.col(f"score_{step}") for step in range(_STEPS_PER_CHECKPOINT + 1)]
    deltas = [current - previous for previous, current in pairwise(iterates)]
    metrics = (
        F.avg(iterates[-1]),
        F.avg(deltas[-1]),
        F.sum(F.abs(deltas[-1])),
        F.max(F.abs(deltas[-1] / iterates[-2])),
    )
    inner_products = F.array(
        *(F.sum(left * right) for left in deltas for right in deltas)
    )
    converging_slowly = False
    prev_max_rel_delta = math.inf
    residual_bound = math.inf
    while True:
        iterates_df = _run_power_iterations(links, scores, teleport, damping)
        mean_score, mean_delta, l1_residual, max_rel_delta = iterates_df.agg(
            *metrics
        ).first()
        if mean_score is None or max_rel_delta <= tolerance:
            return iterates_df.select(
                "node", (iterates[-1] / (mean_score or 1.0)).alias("score")
            )
        converging_slowly = (
            converging_slowly
            or max_rel_delta > _SLOW_CONVERGENCE_THRESHOLD * prev_max_rel_delta
        )
        score = iterates[-1]
        if not converging_slowly:
            # Adjust the teleport term to exactly offset the score mass lost in the last iteration.
            teleport -= mean_delta
        else:
            if l1_residual <= residual_bound:
                weights = _solve_extrapolation_weights(
                    iterates_df.agg(inner_products).first()[0]
                )
                score = F.greatest(
                    sum(
                        weight * iterate
                        for weight, iterate in zip(weights, iterates[1:])
                    ),
                    F.lit(teleport),
                )
            # A power iteration scales the L1 residual by at most `damping`. Pause extrapolation while above that bound.
            residual_bound = (
                min(residual_bound, l1_residual) * damping**_STEPS_PER_CHECKPOINT
            )
        scores = iterates_df.select("node", score.alias("score"), "shards")
        prev_max_rel_delta = max_rel_delta
