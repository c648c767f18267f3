"""Tests for the hybrid recommender against hand-computed values and brute-force scoring."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations_with_replacement

import pytest

from tests.compare import assert_rows_equal
from tillhouse.operators.baskets import aggregate_order_lines_from_facts, shared_orders
from tillhouse.operators.catalog import Catalog
from tillhouse.queries.hybrid import sales_lines
from tillhouse.recommenders.customers import recommend_to_customers
from tillhouse.sources.schemas import RAW_SCHEMAS

FACTS_SCHEMA = (
    "order_id string, product_id string, product_name string, product_price decimal(16,2), "
    "is_food_item boolean, is_drink_item boolean"
)
REQUESTS_SCHEMA = "request_id bigint, viewed_item string, basket array<string>"
MENU = {
    "A": (10, True, False),
    "B": (4, False, True),
    "C": (12, True, False),
    "D": (6, False, True),
    "E": (8, False, False),
}


def make_order_lines(frame, *orders):
    rows = [
        (f"o{i}", item, item, Decimal(MENU[item][0]), *MENU[item][1:])
        for i, order in enumerate(orders)
        for item in order
    ]
    return aggregate_order_lines_from_facts(frame(FACTS_SCHEMA, rows))


def test_zero_variance_catalog_features_scale_to_zero(frame):
    assert_rows_equal(
        Catalog.of_lines(make_order_lines(frame, "AA")).items.select(
            "popularity", "price_z"
        ),
        [(0.0, 0.0)],
    )


def test_chunked_baskets_count_every_pair_once(frame):
    rng = random.Random(1)
    baskets = [
        sorted(rng.sample("abcdefghijklmnop", rng.randint(1, 16))) for _ in range(30)
    ] * 2
    expected = Counter(
        pair for basket in baskets for pair in combinations_with_replacement(basket, 2)
    )
    pair_counts_df = shared_orders(
        frame("basket array<string>", [(basket,) for basket in baskets]), chunk_items=3
    )
    assert_rows_equal(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


def test_customer_recommendations_use_full_purchase_history(frame):
    baskets = frame(
        "order_id string, basket array<string>",
        [("1", ["A"]), ("2", ["B"]), ("3", ["A", "B", "C"])],
    )
    orders = frame(
        "order_id string, customer_id string",
        [("1", "ann"), ("1", "ann"), ("2", "ann"), ("3", None)],
    )
    assert_rows_equal(
        recommend_to_customers(baskets, orders), [("ann", 1, "C", 2**0.5)]
    )


@pytest.mark.parametrize("page_pairs", [25, 10_000])
def test_tiled_customer_scores_match_brute_force(frame, page_pairs):
    rng = random.Random(5)
    baskets = [
        (f"o{i}", sorted(rng.sample("ABCDEFGHIJKLabcdefé", rng.randint(1, 3))))
        for i in range(70)
    ]
    baskets.append(("lone", ["Z"]))
    orders = [(f"o{i}", f"c{i % 40}") for i in range(70)] + [("lone", "hermit")]
    orders_by_item = defaultdict(set)
    histories = defaultdict(set)
    expected = []
    for (order_id, basket), (_, customer_id) in zip(baskets, orders, strict=True):
        histories[customer_id].update(basket)
        for item in basket:
            orders_by_item[item].add(order_id)

    def similarity(a, b):
        return (
            len(orders_by_item[a] & orders_by_item[b])
            / (len(orders_by_item[a]) * len(orders_by_item[b])) ** 0.5
        )

    for customer_id, history in histories.items():
        scores = {
            item: sum(similarity(item, purchased) for purchased in history)
            for item in set(orders_by_item) - history
        }
        top_items = sorted(
            filter(scores.get, scores), key=lambda item: (-round(scores[item], 9), item)
        )[:5]
        expected += [
            (customer_id, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        ]
    baskets = frame("order_id string, basket array<string>", baskets)
    orders = frame("order_id string, customer_id string", orders)
    actual_df = recommend_to_customers(baskets, orders, page_pairs=page_pairs)
    assert (
        "sum(similarity"
        not in actual_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_rows_equal(actual_df, expected)
    assert recommend_to_customers(baskets.filter("order_id = 'lone'"), orders).isEmpty()
    assert recommend_to_customers(baskets, orders.limit(0)).isEmpty()
