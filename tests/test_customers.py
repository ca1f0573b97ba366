from collections import Counter
from decimal import Decimal
from itertools import product

import pytest

from tests.builders import rows_of, sales
from tillstar.functions.rules import GROUP_SEGMENTS, score_segment
from tillstar.operators import customers, rfm
from tillstar.operators.relational import create_literal_table

METRICS_SCHEMA = (
    "customer_id bigint, recency int, frequency bigint, monetary decimal(38,2)"
)


def test_splits_addresses_from_the_right(spark):
    expected = {
        "Ward 1, Town, North, Land": ("Ward 1, Town", "North", "Land"),
        "North,\xa0Land\n": ("", "North", "Land"),
        "Land": ("", None, "Land"),
        "": ("", None, ""),
        "Town, North,": ("Town", "North", ""),
    }
    actual = rows_of(
        customers.split_address(sales(spark, "address", *zip(expected))),
        "address",
        "city",
        "state",
        "country",
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_rfm_metrics_sum_all_rows_and_count_distinct_orders(spark):
    sales_df = sales(
        spark,
        "customer_id order_id sale_ts amount",
        (1, "O1", "2023-12-01", 10),
        (1, "O1", "2023-12-02", 20),
        (1, "O2", "2023-12-22", 5),
        (2, None, "2023-12-31 12:00", None),
        (2, "", None, None),
        (3, "O3", "2024-01-01 12:00", -1),
        (4, "O4", None, 1),
        (None, "O5", "2023-01-01", 1),
    )
    assert rows_of(rfm.compute_rfm_metrics(sales_df)) == [
        (1, 10, 2, 35),
        (2, 0, 1, 0),
        (3, -1, 1, -1),
        (4, None, 1, 1),
    ]


def test_z_scores_use_population_stddev(spark):
    metrics = create_literal_table(
        spark, [(i, i, 4, Decimal("0.1")) for i in (1, 2, 3)], METRICS_SCHEMA
    )
    actual = rows_of(rfm.standardize(metrics).customers, *rfm.Z_SCORES)
    assert actual == [(pytest.approx(z * 1.5**0.5), 0, 0) for z in (-1, 0, 1)]


@pytest.mark.usefixtures("many_partitions")
def test_tied_values_get_the_same_quintile_score(spark):
    values = [1] * 9 + [2, 3, 3, 3, 4, 5, 6, 7, 8, 8, 9, 10, 11, 12]
    metrics = create_literal_table(
        spark,
        [
            (customer_id, value, value, Decimal(value))
            for customer_id, value in enumerate(values)
        ],
        METRICS_SCHEMA,
    )
    quintiles = [1 + 5 * values.index(value) // len(values) for value in values]
    assert [row[1:4] for row in rows_of(rfm.compute_quintile_scores(metrics))] == [
        (6 - quintile, quintile, quintile) for quintile in quintiles
    ]


def test_every_score_triple_has_a_segment(spark):
    triples = create_literal_table(
        spark, product(range(1, 6), repeat=3), "r int, f int, m int"
    )
    actual = {
        f"{r}{f}{m}": name
        for r, f, m, name in triples.withColumn(
            "name", score_segment("r", "f", "m")
        ).collect()
    }
    assert [
        actual[scores] for scores in ("555", "441", "511", "133", "321", "222", "115")
    ] == [
        "Champions",
        "Loyal Customers",
        "New Customers",
        "Potential Loyalist",
        "Need Attention",
        "Lost",
        "Others",
    ]
    assert Counter(actual.values()) == {
        "Champions": 1,
        "Loyal Customers": 19,
        "New Customers": 15,
        "Potential Loyalist": 30,
        "Need Attention": 20,
        "Lost": 8,
        "Others": 32,
    }


def test_group_segments_use_strict_comparison_with_overall_mean(spark):
    corners = [
        (10 - (2 * r - 1), 10 + (2 * f - 1), Decimal("0.1") * (3 + (2 * m - 1)))
        for r, f, m in GROUP_SEGMENTS
    ]
    rows = [
        (customer_id, *rfm_values)
        for customer_id, rfm_values in enumerate([*corners, (10, 10, Decimal("0.3"))])
    ]
    profiles = rfm.profile_groups(
        create_literal_table(spark, rows, METRICS_SCHEMA), "customer_id"
    )
    assert [name for _, name in rows_of(profiles, "customer_id", "segment_name")] == [
        *GROUP_SEGMENTS.values(),
        "Lost Customers",
    ]


def test_links_accounts_transitively_by_street_address(spark):
    sales_df = sales(
        spark,
        "customer_id address",
        (5, "1 Elm Row, Brook, North, Land"),
        (3, "1 ELM\xa0ROW,Brook,North,Land"),
        (3, "2 Oak Way, Brook, North, Land"),
        (9, "2 Oak Way, Brook, North, Land"),
        (1, "Brook, North, Land"),
        (2, "Brook, North, Land"),
        (4, None),
    )
    assert rows_of(customers.find_linked_accounts(sales_df)) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (4, 4, 1),
        (5, 3, 3),
        (9, 3, 3),
    ]
