"""Test source mixing: per-source targets, sampled word counts and curriculum training positions."""

import random
from collections import Counter

import pytest
from odd_corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_documents_table,
    collect_sorted_tuples,
    write_tables,
)

from tillhouse.llm.mixing import Schedule, allocate_budget, mix_sources, plan_mix
from tillhouse.llm.queries import drifting_curriculum, source_mix


def reference_mix_targets(weights, limits, budget):
    capped = set()
    while True:
        remaining_budget, uncapped_weight = budget - sum(
            limits[name] for name in capped
        ), sum(weights[name] for name in weights.keys() - capped)
        targets = {
            name: (
                limits[name]
                if name in capped
                else remaining_budget * weights[name] / uncapped_weight
            )
            for name in weights
        }
        if not (
            over_limit := {name for name in weights if targets[name] > limits[name]}
        ):
            return targets
        capped |= over_limit


def test_budget_allocation_matches_iterative_redistribution():
    rng = random.Random(8)
    for _ in range(200):
        weights = {name: rng.randint(1, 3) for name in "abcdef"}
        limits = {name: rng.choice([0, 10, 100, 1000]) for name in weights}
        budget = sum(limits.values()) * rng.choice([0.2, 0.75, 1.5])
        assert allocate_budget(weights, limits, budget) == pytest.approx(
            reference_mix_targets(weights, limits, budget)
        )


def test_sampled_words_are_within_half_a_document_of_source_target(
    spread_spark, tmp_path
):
    rng = random.Random(9)
    weights = {"B": 3, "a10": 1, "a2": 2, "\uff5e": 3, "😀": 1, None: 2}
    sources = rng.choices(list(weights), [1, 12, 4, 6, 3, 3], k=900)
    rows = [
        (n, "a\u00a0b\x0b" * rng.randint(0, 60), source)
        for n, source in enumerate(sources)
    ]
    sizes = {
        name: sum(len(text) // 4 for _, text, source in rows if source == name)
        for name in weights
    }
    targets = reference_mix_targets(
        weights,
        {name: 2 * size for name, size in sizes.items()},
        1.5 * sum(sizes.values()),
    )

    report = source_mix(
        spread_spark, write_tables(tmp_path, documents=make_documents_table(rows))
    ).collect()
    sampled_words = Counter()
    assert sorted(row.doc_id for row in report) == list(range(900))
    for row in report:
        _, text, source = rows[row.doc_id]
        assert (row.size, row.source_size) == (len(text) // 4, sizes[source])
        assert row.target == pytest.approx(targets[source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[name] - targets[name]) <= 30 for name in weights)


def test_positions_follow_source_schedules(spread_spark):
    schedules = {
        "up": Schedule((0, 2)),
        "down": Schedule((2, 0)),
        "ends": Schedule((3, 0, 0, 3)),
    }
    cdf_by_source = {
        "up": lambda t: t**2,
        "down": lambda t: 1 - (1 - t) ** 2,
        "ends": lambda t: (
            0.5 - 4.5 * (1 / 3 - t) ** 2 if t < 0.5 else 0.5 + 4.5 * (t - 2 / 3) ** 2
        ),
    }
    docs = documents(
        spread_spark, [(n, "word", [*schedules, "unlisted"][n % 4]) for n in range(200)]
    )
    plan = plan_mix(docs, lambda _: schedules).collect()
    for source, cdf in cdf_by_source.items():
        positions = sorted(
            position
            for row in plan
            if row.source == source
            for position in row.positions
        )
        assert [100 * cdf(position) for position in positions] == pytest.approx(
            [n + 0.5 for n in range(100)]
        )
    expected_order = [
        doc_id
        for _, doc_id in sorted(
            (pos, row.doc_id) for row in plan for pos in row.positions
        )
    ]
    assert len(expected_order) == 300
    assert [
        row.doc_id for row in mix_sources(docs, lambda _: schedules).collect()
    ] == expected_order


def test_plan_for_edge_case_rows_is_independent_of_partitioning(spark, spread_spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "long " * 300_000, "big"),
        (2, "", "wordless"),
        *((n, "tied", "big") for n in range(3, 30)),
    ]
    plan = collect_sorted_tuples(plan_mix(documents(spark, rows), drifting_curriculum))
    assert plan == collect_sorted_tuples(
        plan_mix(
            documents(spread_spark, rows[::-1]).repartition(7), drifting_curriculum
        )
    )
    assert len(plan) == len(set(rows))
    assert all(not positions for *_, size, _, _, positions in plan if size == 0)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), drifting_curriculum).collect() == []


@pytest.mark.parametrize("weights", [(1,), (1, -1), (1, float("nan"))])
def test_schedule_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="schedule"):
        Schedule(weights)
