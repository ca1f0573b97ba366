import tracemalloc
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.builders import rows_of, sales
from tillstar.clustering import segments
from tillstar.clustering.cells import TaskSizing, union_tables
from tillstar.clustering.geometry import PointIndex
from tillstar.clustering.kmeans import kmeans_segments
from tillstar.clustering.outliers import outlier_scores
from tillstar.clustering.selection import _merge_region
from tillstar.clustering.summaries import summary_clusters
from tillstar.operators.relational import create_literal_table, union_all
from tillstar.operators.rfm import (
    Z_SCORES,
    RfmFeatures,
    compute_dated_metrics,
    standardize,
)
from tillstar.plans.cluster_model import ClusterModel
from tillstar.sources.landed import Landed

METRICS_SCHEMA = (
    "customer_id bigint, recency int, frequency bigint, monetary decimal(38,2)"
)
MANY_CELLS = TaskSizing(cell_points=40)
# Small task limits force the extra passes that would otherwise only run with millions of customers.
MANY_PASSES = TaskSizing(cell_points=60, task_links=40)


def make_metrics_df(spark, rfm_values, first_id=0):
    rows = [
        (customer_id, int(r), int(f), Decimal(int(m)))
        for customer_id, (r, f, m) in enumerate(rfm_values, first_id)
    ]
    return create_literal_table(spark, rows, METRICS_SCHEMA)


def collect_z_scores(features: RfmFeatures) -> np.ndarray:
    return np.array(
        [row[1:] for row in rows_of(features.customers, "customer_id", *Z_SCORES)]
    )


def collect_by_customer_id(df, column):
    return [value for _, value in rows_of(df, "customer_id", column)]


def make_blobs(seed, centres, size, stddev):
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [rng.normal(centre, stddev, (size, 3)) for centre in centres]
    ).round()


@pytest.fixture(scope="module", params=["sample", "awkward"])
def features(request, spark, sample_dir) -> RfmFeatures:
    if request.param == "sample":
        return standardize(
            compute_dated_metrics(Landed(spark, sample_dir("sf0.01")).sales)
        )
    rng = np.random.default_rng(5)
    lattice = rng.integers(0, (12, 3, 6), (250, 3)) * 10
    duplicates = np.repeat(
        [[300, 5, 5], [310, 5, 5], [30, 10, 20], [200, 90, 90]],
        [200, 10, 9, 11],
        axis=0,
    )
    nested = make_blobs(6, [(200, 60, 60), (215, 60, 60), (100, 100, 0)], 50, 3)
    outliers = [[5000, 0, 0], [0, 900, 0], [-40, -40, -700]]
    return standardize(
        make_metrics_df(
            spark,
            rng.permutation(np.concatenate([lattice, duplicates, nested, outliers])),
        )
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 2), st.integers(0, 9)),
        min_size=4,
        max_size=150,
    )
)
def test_point_index_matches_brute_force(positions):
    points = np.array(positions, dtype=float)
    index = PointIndex(points.T)
    core_distances = index.nearest(points.T, 4, np.full(len(points), np.inf))[1][:, 3]
    assert core_distances == pytest.approx(
        brute_force.kth_neighbour_distances(points, 3)
    )
    assert sorted(index.spanning_tree(core_distances)[2]) == pytest.approx(
        sorted(edge[0] for edge in brute_force.spanning_tree(points, 3))
    )


def test_core_distances_are_exact_across_cells(features):
    actual = np.array(rows_of(segments.isolation(features, sizing=MANY_CELLS)))
    points = collect_z_scores(features)
    assert actual[:, 1] == pytest.approx(brute_force.kth_neighbour_distances(points, 1))
    assert actual[:, 2] == pytest.approx(
        brute_force.kth_neighbour_distances(points, 10)
    )


def test_hierarchy_is_a_minimum_spanning_tree(features):
    merges = rows_of(segments.cluster_hierarchy(features, sizing=MANY_PASSES))
    points = collect_z_scores(features)
    assert [merge[0] for merge in merges] == list(range(1, len(points)))
    assert [merge[3] for merge in merges] == pytest.approx(
        sorted(edge[0] for edge in brute_force.spanning_tree(points, 10))
    )

    index_by_id = {
        customer_id: index
        for index, (customer_id,) in enumerate(
            rows_of(features.customers, "customer_id")
        )
    }
    core_distances = brute_force.kth_neighbour_distances(points, 10)
    components = np.arange(len(points))
    for _, low_id, high_id, distance in merges:
        a, b = index_by_id[low_id], index_by_id[high_id]
        assert low_id < high_id and components[a] != components[b]
        assert distance == pytest.approx(
            max(
                core_distances[a],
                core_distances[b],
                np.linalg.norm(points[a] - points[b]),
            )
        )
        components[components == components[b]] = components[a]


@pytest.mark.parametrize(
    "sizing", [MANY_CELLS, MANY_PASSES], ids=["many cells", "many passes"]
)
def test_clusters_match_exact_hdbscan(features, sizing):
    expected = brute_force.hdbscan(collect_z_scores(features), 10)
    assert max(expected) >= 2
    assert (
        collect_by_customer_id(
            segments.density_clusters(features, sizing=sizing), "cluster"
        )
        == expected
    )


def test_merge_region_uses_bounded_memory_per_node():
    count = 20_000
    ids, ones = np.arange(count), np.ones(count)
    nodes = {
        "id": ids,
        "size": ones.astype(int),
        "level": ones,
        "stability": 0 * ones,
        "best": 0 * ones,
    }
    distances = np.where(ids[1:] == count // 2, 1000.0, 1 + ids[1:] / count)
    edges = {
        "a": ids[:-1],
        "b": ids[1:],
        "distance": distances,
        "border": pa.nulls(count - 1, pa.int64()),
    }
    region = union_tables(pa.table(nodes), pa.table(edges))

    tracemalloc.start()
    try:
        merged = _merge_region(region, 10)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        list(Counter(merged["cluster"].drop_null().to_pylist()).values())
        == [count // 2] * 2
    )
    assert peak_bytes < 250 * count


@pytest.mark.parametrize("count", [0, 1, 10])
def test_labels_all_as_noise_when_too_few_customers(spark, count):
    features = standardize(
        make_metrics_df(spark, [(i // 2, 1, 5) for i in range(count)])
    )
    assert (
        collect_by_customer_id(segments.density_clusters(features), "cluster")
        == [-1] * count
    )
    assert (
        collect_by_customer_id(segments.isolation(features), "core_distance")
        == [None] * count
    )
    assert segments.cluster_hierarchy(features).isEmpty()


def test_labels_all_as_noise_when_customers_are_identical(spark):
    features = standardize(make_metrics_df(spark, [(3, 1, 5)] * 30))
    assert set(
        collect_by_customer_id(segments.density_clusters(features), "cluster")
    ) == {-1}
    assert [merge[3] for merge in rows_of(segments.cluster_hierarchy(features))] == [
        0.0
    ] * 29


def compute_outlier_scores(spark, rfm_values):
    return outlier_scores(
        standardize(make_metrics_df(spark, rfm_values)),
        create_literal_table(spark, [], "customer_id bigint"),
    )


def test_labels_dormant_customer_as_noise_and_flags_reseller_group(spark):
    inliers = make_blobs(1, [(20, 10, 500), (100, 10, 500)], 100, 2)
    resellers = make_blobs(2, [(5, 400, 20_000)], 15, 2)
    verdicts = collect_by_customer_id(
        compute_outlier_scores(spark, [*inliers, *resellers, (700, 10, 500)]), "verdict"
    )
    assert verdicts == ["member"] * 200 + ["reseller"] * 15 + ["noise"]
    assert compute_outlier_scores(spark, []).isEmpty()


def test_distinguishes_outliers_from_cluster_members(spark):
    inliers = make_blobs(1, [(20, 10, 500), (300, 10, 500)], 60, 3)
    scored = compute_outlier_scores(
        spark, [*inliers, (20, 900, 9000), (300, 10, 50000)]
    )
    rows = rows_of(scored, "customer_id", "verdict", "nearest_cluster", "outlier_score")
    assert [row[1:3] for row in rows] == [("member", 0)] * 60 + [("member", 1)] * 60 + [
        ("reseller", 0),
        ("suspect_amount", 1),
    ]
    assert 0 <= min(row[3] for row in rows) and max(
        row[3] for row in rows[:120]
    ) < 0.9 < min(row[3] for row in rows[120:])


def test_summaries_recover_ground_truth_clusters(spark):
    rfm_values = make_blobs(
        2, [(100, 100, 100), (400, 100, 300), (250, 400, 500)], 600, 15
    )
    clustered = rows_of(
        summary_clusters(standardize(make_metrics_df(spark, rfm_values)), 1 / 8),
        "customer_id",
        "cluster",
        "summary_size",
    )
    assert (
        brute_force.adjusted_rand_index(
            [row[1] for row in clustered], [i // 600 for i in range(1800)]
        )
        > 0.98
    )
    assert sum(1 / row[2] for row in clustered) < 1800 / 3


def test_kmeans_is_no_worse_than_octant_baseline_and_assigns_nearest_centroid(features):
    rows = rows_of(kmeans_segments(features))
    points = np.array([row[1:4] for row in rows])
    labels = [row[4] for row in rows]
    distances = np.array([row[5] for row in rows])
    octant = (points > 0) @ (1, 2, 4)
    assert (distances**2).sum() <= sum(
        points[octant == group].var(axis=0).sum() * size
        for group, size in Counter(octant).items()
    )
    centroids = np.array(
        [
            points[np.equal(labels, label)].mean(axis=0)
            for label in range(max(labels) + 1)
        ]
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1), abs=1e-8
    )
    assert (
        list(dict.fromkeys(labels)) == list(range(max(labels) + 1)) and max(labels) < 8
    )
    assert len(
        {(tuple(point), label) for point, label in zip(points, labels, strict=True)}
    ) == len(np.unique(points, axis=0))


def test_assigns_new_customers_to_nearest_neighbour_cluster(spark, tmp_path):
    train_points = make_blobs(
        3, [(20, 10, 500), (300, 30, 100), (150, 50, 900)], 200, 8
    )
    new_points = np.random.default_rng(4).integers(-200, 1200, (50, 3))
    ClusterModel(spark, str(tmp_path)).fit(make_metrics_df(spark, train_points))
    assigned = ClusterModel(spark, str(tmp_path)).assign(
        make_metrics_df(spark, new_points, first_id=1000)
    )

    labels = brute_force.hdbscan(train_points / train_points.std(axis=0), 10)
    for point, (_, distance, nearest_id, cluster) in zip(
        new_points,
        rows_of(assigned, "customer_id", "distance", "nearest_customer_id", "cluster"),
        strict=True,
    ):
        distances = np.linalg.norm(
            (train_points - point) / train_points.std(axis=0), axis=1
        )
        assert (
            distance
            == pytest.approx(distances.min())
            == pytest.approx(distances[nearest_id])
        )
        assert cluster == labels[nearest_id]
