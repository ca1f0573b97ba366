"""Tests that skew-handling operators return the same results as naive implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from tests.builders import rows_of, sales
from tillstar.operators.baskets import bought_together
from tillstar.operators.components import connected_components
from tillstar.operators.ordering import SLICE_COLUMN, Ordered, with_row_number
from tillstar.operators.relational import create_literal_table, join_lookup

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(rng.randrange(40))]),
            step,
            rng.choice([None, 1, 5]),
        )
        for step in range(600)
    ]
    return create_literal_table(spark, rows, "key string, step int, value int")


def test_sliced_windows_match_native_windows(skewed):
    ordered = Ordered.of(skewed, ["key"], ["step"])
    amount = coalesce("value", lit(0))
    assert (
        max(
            count
            for *_, count in ordered.rows.groupBy("key", SLICE_COLUMN).count().collect()
        )
        < 600 / 10
    )

    # Filter out entire slices in the middle of the hot key's range.
    predicate = ~(col("key").eqNullSafe("hot") & col("step").between(100, 500))
    actual_df = (
        ordered.where(predicate)
        .with_previous("before", "value")
        .with_next("after", "value")
        .with_running_sums(sum=amount)
        .rows
    )
    window = Window.partitionBy("key").orderBy("step")
    expected_df = skewed.where(predicate).select(
        "step",
        lag("value").over(window),
        lead("value").over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy("key")),
    )
    assert rows_of(actual_df, "step", "before", "after", "sum", "sum_total") == rows_of(
        expected_df
    )


def test_global_row_numbers_are_consecutive(skewed):
    assert rows_of(with_row_number(skewed, "number", ["step"]), "step", "number") == [
        (step, step + 1) for step in range(600)
    ]


def test_lookup_join_splits_skewed_key_when_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 90_000, 1, 16).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.min("id").alias("first")), "key"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id())
        .agg(F.count("first"), F.sum("id"))
        .collect()
    )
    assert sum(row[1] for row in partition_stats) == 90_000
    assert max(row[1] for row in partition_stats) < 90_000 / 10


@pytest.mark.parametrize("task_links", [20, 10_000])
def test_connected_components_of_long_chain_and_star_graphs(spark, task_links):
    node_ids = random.Random(1).sample(range(-500, 500), 420)
    chain = node_ids[:300]
    star = node_ids[300:418]
    pair = node_ids[418:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        pair,
        pair,
        (1000, 1000),
    ]
    actual_df = connected_components(
        create_literal_table(spark, edges, "a bigint, b bigint").repartition(8),
        task_links,
    )
    assert rows_of(actual_df) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


@pytest.mark.parametrize("piece_skus", [3, 256])
def test_basket_pairs_match_brute_force(spark, piece_skus):
    rng = random.Random(2)
    skus = [f"S{i}" for i in range(40)]
    baskets = [
        skus,
        skus[:25],
        skus[:25],
        skus[15:],
        *(rng.sample(skus, rng.randint(1, 4)) for _ in range(80)),
    ]
    lines = [(f"O{i}", sku) for i, basket in enumerate(baskets) for sku in basket]
    sales_df = sales(
        spark,
        "order_id sku",
        *lines,
        *lines[:9],
        ("", "S1"),
        (None, "S2"),
        ("O1", ""),
        ("lone", None),
    )

    order_counts = Counter(sku for _, sku in lines)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert rows_of(bought_together(sales_df, piece_skus)) == [
        (
            a,
            b,
            count,
            order_counts[a],
            order_counts[b],
            pytest.approx(count * len(baskets) / order_counts[a] / order_counts[b]),
        )
        for (a, b), count in sorted(pair_counts.items())
        if count >= 2
    ]


def test_single_large_basket_adds_no_pairs(spark):
    sku = col("id").cast("string").alias("sku")
    large_basket_df = spark.range(100_000).select(lit("huge").alias("order_id"), sku)
    small_baskets_df = spark.range(100_000).select(
        floor(col("id") / 2).cast("string"), sku
    )
    assert bought_together(large_basket_df.union(small_baskets_df)).count() == 50_000
