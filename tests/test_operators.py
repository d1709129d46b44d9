"""Tests for the generic operators against brute-force reference results on skewed input."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from helpers import collect_as_map, collect_rows
from pyspark.sql import functions as F

from tillhouse.operators import graph
from tillhouse.operators.cooccurrence import (
    find_frequent_itemsets,
    generate_item_pairs,
    find_top_cooccurring_items,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.graph import connected_components, page_rank
from tillhouse.operators.joins import lookup_join, null_safe_semi_join
from tillhouse.operators.ordered import (
    as_of_join,
    with_row_number,
    with_count_above,
    with_running_aggregates,
)
from tillhouse.operators.picks import first_per_key


def make_df(spark, schema, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(
        spark, schema, [dict(zip(column_names, values)) for values in rows]
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates_carry_across_partitions(spread_spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 12 + ["a", "z", None]),
            i,
            rng.choice([None] * 30 + [1, 2, 5]),
        )
        for i in range(400)
    ]
    result_df = with_running_aggregates(
        make_df(spread_spark, "key string, position int, value int", rows),
        ["key"],
        [F.desc("position")],
        sums={"total": F.col("value")},
        lasts={"nearest": F.col("value")},
    )
    expected, preceding = {}, defaultdict(list)
    for key, position, value in reversed(rows):
        expected[position] = (
            sum(preceding[key]),
            preceding[key][-1] if preceding[key] else None,
        )
        preceding[key] += [value] if value else []
    assert {
        row["position"]: (row["total"], row["nearest"])
        for row in collect_rows(result_df)
    } == expected


def test_row_numbers_are_consecutive_and_ordered(spread_spark):
    rows = collect_rows(
        with_row_number(spread_spark.range(300), [F.col("id") % 2, F.desc("id")])
    )
    assert [row["row_no"] for row in rows] == list(range(1, 301))
    assert [row["id"] for row in rows] == sorted(range(300), key=lambda n: (n % 2, -n))


def test_count_above_excludes_ties(spread_spark):
    values = [7] * 60 + [n % 23 for n in range(100)]
    df = make_df(spread_spark, "id int, value int", enumerate(values))
    rows = collect_rows(
        with_count_above(df, {"above": F.col("value"), "below": -F.col("value")})
    )
    assert len(rows) == len(values)
    for row in rows:
        assert row["above"] == sum(value > row["value"] for value in values)
        assert row["below"] == sum(value < row["value"] for value in values)


def test_as_of_join_matches_latest_version_at_or_before_timestamp(spread_spark):
    versions = [
        ("hot", 10, "x"),
        ("hot", 90, None),
        ("hot", 95, "y"),
        ("cold", 50, "z"),
    ]
    counts = {"hot": 300, "cold": 60, "new": 3}
    probes = [
        (key, n % 100, f"{key}{n}")
        for key, count in counts.items()
        for n in range(count)
    ]
    joined_df = as_of_join(
        make_df(spread_spark, "key string, at int, id string", probes),
        make_df(spread_spark, "key string, at int, label string", versions),
        ["key"],
        "at",
        tie_break="id",
    )

    def get_latest_version(key, as_of):
        matches = [
            {"at": ts, "label": label}
            for version_key, ts, label in versions
            if version_key == key and ts <= as_of
        ]
        return matches[-1] if matches else None

    assert collect_as_map(joined_df, "id", "version") == {
        probe_id: get_latest_version(key, as_of) for key, as_of, probe_id in probes
    }


def test_first_per_key_reduces_hot_keys_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    assert (
        "Partial"
        in get_executed_plan(first_per_key(df, ["key"], ["id"])).partition("Exchange")[
            2
        ]
    )


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spread_spark):
    session = spread_spark.newSession()
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "40",
    }.items():
        session.conf.set(setting, value)
    facts_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = (
        session.range(2000)
        .groupBy((F.col("id") % 1000).alias("key"))
        .agg(F.max("id").alias("value"))
    )

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("value")))

    plain_join_df = sum_by_key(facts_df.join(lookup_df, "key"))
    skew_join_df = sum_by_key(lookup_join(facts_df, lookup_df, "key"))
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert sorted(skew_join_df.collect()) == sorted(plain_join_df.collect())


def test_null_safe_semi_join_is_exact_with_and_without_broadcast(spark, spread_spark):
    left = [(key, part) for key in ("a", "b", None) for part in (1, 2, None)] * 2
    right = [("a", 1), ("a", 1), (None, 2), ("b", None), (None, None), ("c", 1)]
    for session in (spark, spread_spark):
        actual = null_safe_semi_join(
            *(make_df(session, "key string, part int", rows) for rows in (left, right))
        ).collect()
        assert Counter(map(tuple, actual)) == Counter(
            row for row in left if row in right
        )


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 2000), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 200)),
        (7, 8),
        (8, 9),
        (9, 7),
        (3, 3),
    ]
    roots = collect_as_map(
        connected_components(make_df(spark, "a int, b int", edges)), "node", "root"
    )
    components = [chain, [500, *range(100, 200)], [7, 8, 9]]
    assert roots == {
        node: min(component)
        for component in components
        for node in component
        if node != min(component)
    }


@pytest.mark.parametrize(
    "edges",
    [
        [
            (a, b, 1 + (a * b) % 3)
            for a in range(9)
            for b in range(12)
            if a != b and (a + 2 * b) % 5 < 2
        ],
        [(0, 1, 1), (1, 0, 1), (2, 0, 4)],
        [(n, 0, 1) for n in range(1, 13)],
        [],
    ],
    ids=["mixed", "two-cycle", "dead-end hub", "no edges"],
)
def test_page_rank_matches_linear_system_solution(spark, edges, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_SHARD", 2)
    num_nodes = 13
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[source, target] = weight
    out_weights = weights.sum(axis=1, keepdims=True)
    damped_transitions = 0.85 * np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.eye(num_nodes) - damped_transitions.T, np.full(num_nodes, 0.15)
    )

    nodes_df = spark.range(num_nodes).toDF("node")
    scores = collect_as_map(
        page_rank(
            nodes_df, make_df(spark, "source bigint, target bigint, weight int", edges)
        ),
        "node",
        "score",
    )
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=2e-6
    )


def test_closed_cycle_does_not_slow_page_rank_convergence(spark, monkeypatch):
    checkpoint_spy = Mock(wraps=graph.checkpoint)
    monkeypatch.setattr(graph, "checkpoint", checkpoint_spy)
    edges_df = make_df(
        spark,
        "source bigint, target bigint, weight int",
        [(0, 1, 1), (1, 0, 1), (2, 0, 1)],
    )
    scores = collect_as_map(
        page_rank(spark.range(3).toDF("node"), edges_df), "node", "score"
    )
    assert scores == pytest.approx({0: 54 / 37, 1: 1029 / 740, 2: 0.15}, rel=1e-6)
    assert checkpoint_spy.call_count <= 5


def test_page_rank_derives_task_count_from_graph_size(spark):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.shuffle.partitions", "100")
    edges_df = make_df(
        session, "source bigint, target bigint, weight int", [(0, 1, 1), (1, 0, 1)]
    )
    sc.setLocalProperty("spark.jobGroup.id", "small graph")
    try:
        page_rank(session.range(2, numPartitions=1).toDF("node"), edges_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup("small graph")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < 10
    )


@pytest.fixture(scope="module")
def groups():
    """Return small and large item groups, duplicates of a large group, and two that contain most or all items."""
    rng = random.Random(4)
    sizes = [rng.randint(1, 4) for _ in range(60)] + [
        rng.randint(5, 9) for _ in range(15)
    ]
    sampled_groups = [rng.sample(range(24), size) for size in sizes]
    return [
        *sampled_groups,
        sampled_groups[-1],
        sampled_groups[-1],
        list(range(60)),
        list(range(3, 50)),
    ]


def make_membership_df(spark, groups):
    memberships = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    return make_df(spark, "group int, item int", memberships)


@pytest.mark.parametrize("narrow", [4, 128])
def test_top_cooccurring_items_are_exact_for_any_group_size(spark, groups, narrow):
    pair_counts = Counter(
        (a, b) for items in groups for a in items for b in items if a != b
    )
    expected = set()
    for item in range(60):
        top_items = sorted(
            (-count, b)
            for (a, b), count in pair_counts.items()
            if a == item and count >= 2
        )[:5]
        expected |= {
            (item, other_item, -count, rank)
            for rank, (count, other_item) in enumerate(top_items, start=1)
        }
    top_items = find_top_cooccurring_items(
        make_membership_df(spark, groups), 2, 5, narrow
    )
    actual = top_items.select("item", "partner", "shared", "row_no").collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("narrow", [4, 128])
def test_frequent_itemsets_are_exact_for_any_group_size(spark, groups, narrow):
    pruned_groups = [sorted(item for item in items if item < 24) for items in groups]
    counts = Counter(
        subset
        for items in pruned_groups
        for size in (2, 3, 4)
        for subset in combinations(items, size)
    )
    actual = find_frequent_itemsets(
        make_membership_df(spark, groups), 4, 4, narrow
    ).collect()
    assert sorted((tuple(row["items"]), row.shared) for row in actual) == sorted(
        c for c in counts.items() if c[1] >= 4
    )


def test_item_pairs_prunes_pairs_unique_to_one_large_group(spark):
    large_group_df = spark.range(50_000).select(
        F.lit(0).alias("group"), F.col("id").cast("int").alias("item")
    )
    pairs_df = generate_item_pairs(
        large_group_df.union(make_membership_df(spark, [[], [5, 6]])), min_groups=2
    )
    assert sorted(map(tuple, pairs_df.collect())) == [(0, 5, 6), (1, 5, 6)]
