"""Test approximate nearest-neighbour search against brute force."""

import math
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from helpers import get_data_dir
from pyspark.errors import AnalysisException

from tillhouse.llm.neighbours import (
    build_index,
    load_index,
    tune_probe_count,
    save_index,
    search,
)
from tillhouse.llm.queries import nearest_neighbours
from tillhouse.llm.routing import partition_graph, build_knn_graph


def table(spark, rows):
    vectors_df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    )
    return vectors_df.selectExpr(
        "*", "'mine' AS partition", "'mine' AS score", "'mine' AS rank"
    )


def make_clustered_vectors(n_rows, n_clusters):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(n_clusters, 16))[
        np.arange(n_rows) % n_clusters
    ] + rng.normal(0, 0.15, (n_rows, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(vectors, query_id):
    return (
        (vectors * vectors[query_id]).sum(axis=1)
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors[query_id])
    )


def brute_force_neighbours(vectors, query_id):
    return [
        int(vec_id)
        for vec_id in np.argsort(-cosine_similarities(vectors, query_id), kind="stable")
        if vec_id != query_id
    ][:5]


def group_by_query(result):
    neighbours = defaultdict(list)
    for row in sorted(result):
        assert row.rank == len(neighbours[row.query_id]) + 1
        neighbours[row.query_id].append(row.vec_id)
    return neighbours


def test_recall_on_sample_data_is_at_least_90_percent(spark):
    embeddings = pq.read_table(f"{get_data_dir('sf0.1')}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    result = nearest_neighbours(spark, get_data_dir("sf0.1")).collect()
    neighbours = group_by_query(result)
    assert sorted(neighbours) == list(range(0, len(vectors), 50)) and len(
        result
    ) == 5 * len(neighbours)
    recall = np.mean(
        [
            vec_id in neighbours[query_id]
            for query_id in neighbours
            for vec_id in brute_force_neighbours(vectors, query_id)
        ]
    )
    assert recall >= 0.9 and recall == pytest.approx(result[0].trial_recall)
    assert all(
        row.score
        == pytest.approx(
            cosine_similarities(vectors, row.query_id)[row.vec_id], abs=1e-14
        )
        for row in result
    )


def test_clustered_data_needs_few_probes_including_out_of_sample_rows_and_queries(
    spark,
):
    vectors = make_clustered_vectors(3000, 20)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df, max_sample_rows=800)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    n_probes, _ = tune_probe_count(index, queries_df, 5, max_trials=100)
    assert index.sizes.sum() == 3000 and n_probes <= len(index.sizes) / 8
    neighbours = group_by_query(search(index, queries_df, 5, n_probes).collect())
    assert (
        np.mean(
            [
                vec_id in neighbours[query_id]
                for query_id in range(0, 3000, 7)
                for vec_id in brute_force_neighbours(vectors, query_id)
            ]
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_small_tiles_and_duplicate_vectors(
    spread_spark,
):
    vectors = make_clustered_vectors(450, 5)
    vectors[::3] = vectors[0]
    vectors_df = table(spread_spark, enumerate(vectors.tolist()))
    index = build_index(vectors_df)
    neighbours = group_by_query(
        search(
            index,
            vectors_df.filter("vec_id % 5 = 0"),
            5,
            len(index.sizes),
            tile_rows=40,
        ).collect()
    )
    assert neighbours == {
        query_id: brute_force_neighbours(vectors, query_id)
        for query_id in range(0, 450, 5)
    }


def test_saved_index_returns_same_results_and_scans_only_probed_partitions(
    spark, tmp_path, capsys
):
    vectors_df = table(spark, enumerate(make_clustered_vectors(600, 6).tolist()))
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id < 2")
    save_index(index, str(tmp_path))
    result_df = search(load_index(spark, str(tmp_path)), queries_df, 5, 2)
    result_df.explain("formatted")
    assert (
        len(
            re.search(
                r"PushedFilters: .*In\(partition, \[(.*?)\]", capsys.readouterr().out
            )[1].split(",")
        )
        == 4
    )
    assert sorted(result_df.collect()) == sorted(
        search(index, queries_df, 5, 2).collect()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        save_index(index, str(tmp_path))


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e200, 1e200]),
        (3, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    result = search(build_index(vectors_df), vectors_df, 5, 1).collect()
    assert group_by_query(result) == {1: [2, 3], 2: [1, 3], 3: [2, 1]}
    assert [row.score for row in sorted(result)[:2]] == pytest.approx(
        [math.sqrt(0.5), -1]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows, tmp_path):
    index = build_index(table(spark, rows))
    assert tune_probe_count(index, table(spark, rows), 5) == (1, 1.0)
    assert search(index, table(spark, rows), 5, 1).collect() == []
    save_index(index, str(tmp_path))
    assert (
        search(load_index(spark, str(tmp_path)), table(spark, rows), 5, 1).collect()
        == []
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(make_clustered_vectors(600, 6))
    partition_ids = partition_graph(neighbours, 6)
    assert np.bincount(partition_ids).tolist() == [100] * 6
    assert np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.05
