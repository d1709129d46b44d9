"""Test exact and near deduplication against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from helpers import get_data_dir
from odd_corpus import (
    EDGE_CASE_ROWS,
    assert_job_matches_sql,
    documents,
    make_documents_table,
    ascii_lower,
    sort_rows,
    generate_random_text,
    collect_sorted_tuples,
    write_tables,
)
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.exact_dedup import find_duplicate_groups
from tillhouse.llm.near_dedup import (
    build_covering_grids,
    segment_popcounts,
    find_spanning_edges,
)
from tillhouse.llm.queries import exact_duplicates, near_duplicates


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, radius):
    return [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if ((left ^ right) % 2**64).bit_count() <= radius
    ]


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles)
    votes = (
        sum(count for value, count in hashes.items() if value >> bit & 1)
        for bit in range(64)
    )
    return sum(1 << bit for bit, count in enumerate(votes) if 2 * count > len(shingles))


@pytest.mark.parametrize("block_bytes, longest", [(3, 40), (65_536, 400_000)])
def test_duplicate_groups_match_grouping_by_lowercased_text(
    spread_spark, block_bytes, longest
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(["a", "A", "abc", "é", "É"], k=rng.randint(0, 5)))
        for _ in range(400)
    ]
    texts += ["a" * length for length in range(14)] + ["a hot text"] * 300
    texts += ["x" * longest + suffix for suffix in ("a", "A", "b", "")]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    ids_by_text = defaultdict(list)
    for doc_id, text in set(rows):
        ids_by_text[ascii_lower(text)].append(doc_id)
    keep_ids = {
        text: max(ids, key=lambda doc_id: -1 if doc_id is None else doc_id)
        for text, ids in ids_by_text.items()
    }
    expected = [
        (member_id, keep_ids[text], len(ids), member_id == keep_ids[text])
        for text, ids in ids_by_text.items()
        for member_id in ids
    ]
    groups = find_duplicate_groups(
        documents(spread_spark, rows), block_bytes=block_bytes
    )
    assert collect_sorted_tuples(
        groups.select("doc_id", "keep_id", "group_size", "kept")
    ) == sort_rows(expected)


def test_exact_duplicates_match_reference_sql(spark):
    assert_job_matches_sql(spark, exact_duplicates, get_data_dir("sf0.01"), "documents")


def test_near_duplicates_match_all_pairs_comparison(spread_spark, tmp_path):
    rng = random.Random(6)
    texts = ["one", "One  two\x0bthree", "x y z " * 100_000, "É\x1fé"]
    for _ in range(8):
        words = generate_random_text(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    rows = (
        list(enumerate(rng.sample(texts, len(texts)) + texts[-1:] * 50))
        + EDGE_CASE_ROWS
    )
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = reference_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints, 4)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    expected = sort_rows(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )
    assert (
        collect_sorted_tuples(
            near_duplicates(
                spread_spark,
                write_tables(tmp_path, documents=make_documents_table(rows)),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "radius, segment_bits, block_rows", [(4, 2, 8), (3, 8, 1024), (0, 4, 8)]
)
def test_tiling_preserves_connected_components_in_dense_clusters(
    spark, radius, segment_bits, block_rows
):
    rng, fingerprints = random.Random(7), set()
    sparse_clusters = [(rng.getrandbits(64), 6, range(64)) for _ in range(80)]
    for centre, n_members, bits in [(0, 200, range(44, 64)), *sparse_clusters]:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 5)))
            for _ in range(n_members)
        }
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    fingerprints_df = session.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(
        fingerprints_df, radius, segment_bits, block_rows
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, radius)
    )


def test_segment_popcounts_packs_bit_count_of_each_segment(spark):
    popcounts = segment_popcounts(F.lit(0xA0F8 - 2**63), 4)
    assert spark.range(1).select(F.hex(popcounts)).first()[0] == "10000000000030F1"


def test_any_four_axes_are_masked_out_by_at_least_one_grid():
    grids = build_covering_grids(4, 2)
    for axes in combinations([3 << offset for offset in range(0, 64, 2)], 4):
        assert any(not grid & sum(axes) for grid in grids)


@pytest.mark.parametrize("job", [exact_duplicates, near_duplicates])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert (
        job(spark, write_tables(tmp_path, documents=make_documents_table([]))).collect()
        == []
    )
