"""Tests for recommendations against a brute-force reference, with long co-occurrence lists and purchase histories."""

import random
from collections import Counter, defaultdict
from itertools import permutations

from tillhouse.learning import recommendations
from tillhouse.operators.frames import create_literal_df, stack


def reference_recommendations(orders, limit):
    purchases = defaultdict(set)
    for customer, basket in orders:
        purchases[customer].update(basket)
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    order_counts = Counter(product for _, basket in orders for product in basket)
    pair_counts = Counter(
        pair for _, basket in orders for pair in permutations(basket, 2)
    )
    for customer, products in purchases.items():
        scores = {
            candidate: max(
                (
                    pair_counts[item, candidate] / order_counts[item]
                    for item in products
                    if pair_counts[item, candidate] >= 2
                ),
                default=0.0,
            )
            for candidate in buyer_counts.keys() - products
        }
        top_n = sorted(
            scores,
            key=lambda candidate: (
                -scores[candidate],
                -buyer_counts[candidate],
                candidate,
            ),
        )[:limit]
        yield from (
            (customer, rank, candidate, scores[candidate])
            for rank, candidate in enumerate(top_n, start=1)
        )


def test_recommendations_are_exact_with_bounded_candidates_per_purchase(
    spark, monkeypatch
):
    rng = random.Random(5)
    products = [f"p{n}" for n in range(100)]
    unpaired_products = [f"q{n}" for n in range(60)]
    orders = [("wholesaler", products)] * 2
    orders += [
        (f"regular {n}", [product])
        for n in range(80)
        for product in rng.sample(products, 40)
    ]
    orders += [
        ("collector", [product]) for product in products[3:] + unpaired_products[5:]
    ]
    orders += [("newcomer", [product]) for product in unpaired_products[:5]]
    sales = [
        {"customer_id": customer, "order_id": str(order_id), "product_id": product}
        for order_id, (customer, basket) in enumerate(orders)
        for product in basket
    ]
    candidate_counts = []

    def stack_spy(*dfs):
        candidate_counts.append(stack(*dfs).count())
        return stack(*dfs)

    monkeypatch.setattr(recommendations, "stack", stack_spy)
    sales_df = create_literal_df(
        spark, "customer_id string, order_id string, product_id string", sales
    )
    actual = recommendations.recommend(sales_df, 10).collect()
    assert sorted(map(tuple, actual)) == sorted(reference_recommendations(orders, 10))
    assert len(sales) < sum(candidate_counts) < 15 * len(sales)
