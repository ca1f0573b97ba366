"""Test that cross-cell searches find every required edge while repeating little of the per-cell work."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tillstar.clustering.borders import Chain
from tillstar.clustering.geometry import PointIndex, squared_box_distance
from tillstar.operators.components import DisjointSets


def test_border_points_do_not_prevent_merging_interior_points():
    chain = Chain.of(PointIndex(np.arange(500.0)[None]).spanning_tree(np.zeros(500)))
    components = chain.parts(np.arange(500), least=np.array([0.1, *[5] * 498, 0.1]))
    assert len(set(components)) == 2 and components[0] != components[-1]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(0, 2), st.integers(0, 9)),
        min_size=4,
        max_size=150,
    )
)
def test_cross_cell_edges_complete_the_minimum_spanning_tree(positions):
    points = np.array(sorted(positions), dtype=float)
    core_distances, components, edges = (
        np.array(brute_force.kth_neighbour_distances(points, 3)),
        np.arange(len(points)),
        [],
    )
    split_index = len(points) // 3
    cells = np.split(np.arange(len(points)), [split_index])
    for cell, other in (cells, cells[::-1]):
        tree = PointIndex(points[cell].T).spanning_tree(core_distances[cell])
        sq_distances = squared_box_distance(
            points[cell].T,
            points[other].min(axis=0)[:, None],
            points[other].max(axis=0)[:, None],
        )
        components[cell] = cell[
            Chain.of(tree).parts(
                np.arange(len(cell)),
                np.maximum(np.sqrt(sq_distances), core_distances[cell]),
            )
        ]
        edges += zip(tree.distance, cell[tree.a], cell[tree.b], strict=True)
    candidate_edges = zip(
        *PointIndex(points.T).spanning_tree(core_distances, components), strict=True
    )
    edges += [
        (distance, a, b)
        for a, b, distance in candidate_edges
        if (a < split_index) != (b < split_index)
    ]

    disjoint_sets = DisjointSets(len(points))
    assert [
        distance for distance, a, b in sorted(edges) if disjoint_sets.join(a, b)
    ] == pytest.approx(sorted(edge[0] for edge in brute_force.spanning_tree(points, 3)))
