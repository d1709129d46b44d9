"""Test jobs with approximate results: sketches against exact values, and models against held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from awkward_shop import EdgeCaseShopGenerator
from helpers import (
    get_data_dir,
    day,
    collect_as_map,
    collect_rows,
    get_reference_rows,
    write_raw_tables,
)
from pyspark.sql import functions as F

from tillhouse import sql
from tillhouse.analytics.sessions import product_browse_rank
from tillhouse.analytics.visitors import (
    SUMMARY_TABLE,
    approx_active_visitors,
    estimate_visitors_between,
)
from tillhouse.jobs import discover_jobs
from tillhouse.learning import propensity
from tillhouse.learning.clusters import CENTRES_TABLE, FEATURES, customer_clusters
from tillhouse.learning.forecast import product_demand_forecast
from tillhouse.sources.raw import read_raw


@pytest.fixture(scope="module")
def large():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseShopGenerator(seed=3).tables()
    )


@pytest.fixture(params=["large", "awkward"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job", [name for name in discover_jobs() if not sql.has_query(name)]
)
def test_empty_input_returns_no_rows(spark, shop, job):
    assert discover_jobs()[job](spark, shop()).collect() == []


def test_visitor_estimates_are_within_five_percent(spark, data, lake):
    events = get_reference_rows("distinct_events", data)

    def count_distinct_visitors(start_date, end_date):
        return len(
            {e["user_id"] for e in events if start_date <= e["event_date"] <= end_date}
            - {None}
        )

    estimates_df = approx_active_visitors(spark, data, lake_dir=lake.root.path)
    assert collect_as_map(estimates_df, "date", "event_count") == Counter(
        event["event_date"] for event in events
    )
    for row in collect_rows(estimates_df):
        for days in (1, 7, 30):
            expected = count_distinct_visitors(
                row["date"] - timedelta(days - 1), row["date"]
            )
            assert row[f"visitors_{days}d"] == pytest.approx(expected, rel=0.05)
    start_date = day("2025-05-03")
    end_date = day("2025-06-12")
    estimate = estimate_visitors_between(lake.read(SUMMARY_TABLE), start_date, end_date)
    assert estimate == pytest.approx(
        count_distinct_visitors(start_date, end_date), rel=0.05
    )


def test_browse_rank_matches_closed_form_pagerank(spark, data):
    views = [
        e
        for e in get_reference_rows("distinct_events", data)
        if e["event_type"] == "product_view" and e["product_id"]
    ]
    views.sort(
        key=lambda view: (view["session_id"], view["event_time"], view["event_id"])
    )
    index = {
        product: i for i, product in enumerate({view["product_id"] for view in views})
    }
    adjacency = np.zeros((len(index), len(index)))
    for src, dst in zip(views, views[1:]):
        if (
            src["session_id"] == dst["session_id"]
            and src["product_id"] != dst["product_id"]
        ):
            adjacency[index[src["product_id"]], index[dst["product_id"]]] += 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    damped_transitions = 0.85 * np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(index)
    )
    expected = np.linalg.solve(
        np.eye(len(index)) - damped_transitions.T, np.full(len(index), 0.15)
    )

    rows = collect_rows(product_browse_rank(spark, data))
    assert len(rows) == len(index)
    for row in rows:
        i = index[row["product_id"]]
        assert (row["moves_in"], row["moves_out"]) == (
            adjacency[:, i].sum(),
            adjacency[i].sum(),
        )
        assert row["score"] == pytest.approx(expected[i], rel=1e-6)


def test_clusters_are_compact_and_reproducible_from_stored_centres(spark, large, lake):
    rows = collect_rows(customer_clusters(spark, large, lake_dir=lake.root.path))
    labels = np.array([row["cluster_id"] for row in rows])
    log_features = np.log1p([[float(row[name]) for name in FEATURES] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    means = np.array([points[labels == cluster].mean(axis=0) for cluster in range(5)])
    assert (
        np.mean(((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == labels)
        >= 0.98
    )
    assert ((points - means[labels]) ** 2).sum() <= 0.35 * (points**2).sum()

    centre_rows = sorted(
        collect_rows(lake.read(CENTRES_TABLE)), key=lambda row: row["cluster_id"]
    )
    rescaled = (log_features - centre_rows[0]["means"]) / centre_rows[0]["deviations"]
    centres = np.array([row["centre"] for row in centre_rows])
    assert (
        ((rescaled[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_identical_customers_share_a_cluster(spark, shop):
    order = {"status": "shipped", "total_amount": 5, "created_at": "2025-07-01"}
    data_dir = shop(
        raw_orders=[order | {"order_id": name, "customer_id": name} for name in "abc"]
    )
    assert {
        (row.recency_days, row.cluster_id)
        for row in customer_clusters(spark, data_dir).collect()
    } == {(0, 0)}


def test_forecast_beats_naive_two_week_baseline(spark, large):
    rows = collect_rows(product_demand_forecast(spark, large))
    actual, recent, forecast = (
        np.array([row[f"{n}_units"] for row in rows])
        for n in ("actual", "recent", "forecast")
    )
    assert abs(forecast - actual).mean() <= 0.9 * abs(recent - actual).mean()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.3)


def test_propensity_auc_and_calibration_on_held_out_sessions(spark, large):
    rows = collect_rows(propensity.purchase_propensity(spark, large))
    purchased = np.array([row["purchased"] for row in rows])
    probs = np.array([row["probability"] for row in rows])
    margins = probs[purchased][:, None] - probs[~purchased]
    assert np.mean(margins > 0) + np.mean(margins == 0) / 2 >= 0.72
    assert probs.mean() == pytest.approx(purchased.mean(), abs=0.04)


def test_propensity_features_use_only_pre_cart_events(spark, awkward):
    events = get_reference_rows("distinct_events", awkward)
    buying_events = [e for e in events if e["event_type"] in propensity.BUYING_STEPS]
    pre_cart_event_ids = [
        e["event_id"]
        for e in events
        if all(
            e["event_time"] < b["event_time"]
            for b in buying_events
            if b["session_id"] == e["session_id"]
        )
    ]
    raw_df = read_raw(spark, awkward, "web_events")
    full_features, pre_cart_features = (
        {
            row.session_id: row.features
            for row in propensity.build_session_features(df).collect()
        }
        for df in (raw_df, raw_df.filter(F.col("event_id").isin(pre_cart_event_ids)))
    )
    assert pre_cart_features and pre_cart_features == {
        session: full_features[session] for session in pre_cart_features
    }


def test_propensity_handles_training_data_without_purchases(spark, shop):
    times = {"old": "2025-06-01", "new": "2025-06-10"}
    events = [
        {"event_id": s, "session_id": s, "event_type": "page_view", "event_time": t}
        for s, t in times.items()
    ]
    scored_df = propensity.purchase_propensity(spark, shop(web_events=events))
    assert collect_as_map(scored_df, "session_id", "probability") == {"new": 0}


def split_purchases_at_cutoff(data_dir):
    before = defaultdict(set)
    after = defaultdict(set)
    baskets = defaultdict(set)
    for sale in get_reference_rows("sold_items", data_dir):
        if sale["customer_id"] and sale["product_id"] and sale["order_date"]:
            (before if sale["order_date"] < day("2025-05-19") else after)[
                sale["customer_id"]
            ].add(sale["product_id"])
            if sale["order_date"] < day("2025-05-19"):
                baskets[sale["order_id"]].add(sale["product_id"])
    return before, after, baskets.values()


def compute_confidences(baskets):
    order_counts = Counter(product for basket in baskets for product in basket)
    confidences = defaultdict(dict)
    for (product, related), count in Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    ).items():
        if count >= 2:
            confidences[product][related] = count / order_counts[product]
    return confidences
