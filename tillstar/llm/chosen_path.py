"""The chosen-path similarity join (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).

Sets are recursively bucketed by independent random trees. Each node samples a few MinHash functions and assigns each
member to one child per function, keyed by its MinHash value (token). Two sets with Jaccard similarity J share a token
with probability J, so with 1 / threshold functions a similar pair collides in one child on average, while dissimilar
pairs are separated. Small nodes are compared by brute force, without materializing the pairs as rows. A node that fits
in one task is expanded to its leaves locally; larger nodes are split in Spark, one level at a time, until they fit.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from tillstar.functions import alias_columns
from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    make_list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    union_groups,
)
from tillstar.llm.documents import deterministic_uniform
from tillstar.operators.components import connected_components
from tillstar.operators.relational import join_lookup, union_all
from tillstar.scratch import materialize, materialize_and_measure

# Number of MinHash tokens per signature, each stored as one byte.
SIGNATURE_TOKENS = 128
# Two sets are a candidate pair if their signature agreement is at most this many standard errors below the threshold.
STANDARD_ERRORS = 4
# Expected sample size for estimating the density (mean pairwise agreement) of a node too large for one task.
DENSITY_SAMPLE_SIZE = 200

LINKS = "a long, b long"
MEMBERS = "set_id long, node long"


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest with enough trees to find a similar pair with probability `recall` in the worst case.

    The worst case is a pair exactly at `threshold` whose nodes exceed `leaf_size` down to `max_depth`. A pair that
    shares rare tokens collides in a small node immediately and is almost always found. No task processes a node with
    more than `task_members` members.
    """

    threshold: float = 0.75
    recall: float = 0.999
    leaf_size: int = 256
    max_depth: int = 8
    task_members: int = 20_000

    @property
    def trees(self) -> int:
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival_prob = 1.0
        for _ in range(self.max_depth - 1):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        # The root of a tree branches on a single token, which no other tree uses.
        miss_prob = 1 - self.threshold * survival_prob
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def least_agreement(self) -> float:
        return self.threshold - STANDARD_ERRORS * math.sqrt(
            self.threshold * (1 - self.threshold) / SIGNATURE_TOKENS
        )

    def sketch(self, elements: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """Compute the `roots` and MinHash `signature` of each set of 64-bit hashes. An empty set has no roots."""
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        multipliers = (
            mix64(
                np.arange(1, self.trees + SIGNATURE_TOKENS + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            | 1
        )

        def compute_minhashes(values: np.ndarray, coeffs: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    np.minimum.reduceat(values * coeff, starts)
                    for coeff in coeffs.astype(values.dtype)
                ]
            )

        roots = compute_minhashes(elements, multipliers[: self.trees]).view(np.int64)
        signatures = np.zeros((len(is_nonempty), SIGNATURE_TOKENS), np.uint8)
        signatures[is_nonempty] = mix64(
            compute_minhashes(
                elements.astype(np.uint32), multipliers[self.trees :]
            ).astype(np.uint64)
        )
        return {
            "roots": make_list_array(roots.ravel(), is_nonempty * self.trees),
            "signature": pa.array(map(bytes, signatures), pa.binary()),
        }

    def neighbourhoods(self, sets: DataFrame) -> DataFrame:
        """Return (`set_id`, `neighbourhood`) for sets in a candidate pair. Neighbourhoods are connected components.

        `sets` must be materialized, with a unique `set_id` and the columns from `sketch`. If a large node cannot be
        split because its members are too similar or it has reached `max_depth`, they all join one neighbourhood.
        """
        members = sets.select("set_id", explode("roots").alias("node"))
        signatures = sets.select("set_id", "signature")
        subtrees, links = [], []
        for depth in range(1, self.max_depth + 1):
            sizes = (
                members.groupBy("node").agg(count("*").alias("size")).where("size > 1")
            )
            is_oversized = col("size") > self.task_members
            with_sizes = join_lookup(members, sizes, "node", "inner").withColumn(
                "depth", lit(depth)
            )
            with_sizes, metrics = materialize_and_measure(
                with_sizes, in_huge_nodes=count_if(is_oversized)
            )
            subtrees.append(with_sizes.where(~is_oversized))
            if not metrics["in_huge_nodes"]:
                break
            members = join_lookup(
                with_sizes.where(is_oversized),
                _estimate_node_densities(with_sizes.where(is_oversized), signatures),
                "node",
                "inner",
            )
            should_stop = self._stops(col("density"), col("depth"))
            links.append(
                members.where(should_stop)
                .select(*alias_columns(a="hub", b="set_id"))
                .distinct()
            )
            members = join_lookup(
                members.where(~should_stop), signatures, "set_id", "inner"
            ).mapInArrow(self._branch, MEMBERS)

        nodes = join_lookup(union_all(subtrees), signatures, "set_id", "inner").groupBy(
            "node", "depth"
        )
        nodes = nodes.agg(collect_list(struct("set_id", "signature")).alias("members"))
        links.append(nodes.mapInArrow(self._finish_subtrees, LINKS))
        return connected_components(materialize(union_all(links))).toDF(
            "set_id", "neighbourhood"
        )

    def _stops[Number: (float, Column)](
        self, density: Number, depth: Number
    ) -> bool | Column:
        return (density >= self.least_agreement) | (depth == self.max_depth)

    def _children(
        self, nodes: np.ndarray, signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (member index, child node) assignments. Each node's hash seeds its choice of hash functions."""
        seeds = mix64(nodes.view(np.uint64))
        branch_counts = (1 / self.threshold + seeds / 2.0**64).astype(np.int64)
        member_indices = parent_indices(branch_counts)
        branch_hashes = mix64(
            seeds[member_indices]
            + concat_ranges(np.ones_like(branch_counts), branch_counts).view(np.uint64)
            * GOLDEN_GAMMA
        )
        return member_indices, mix64(
            branch_hashes + signatures[member_indices, branch_hashes % SIGNATURE_TOKENS]
        ).view(np.int64)

    def _branch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_indices, children = self._children(
                batch["node"].to_numpy(), _signature_matrix(batch["signature"])
            )
            yield pa.record_batch(
                {"set_id": batch["set_id"].take(member_indices), "node": children}
            )

    def _finish_subtrees(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Expand each node to its leaves and yield links connecting the candidates, at most one per set per batch."""
        for batch in batches:
            members, node_indices = batch["members"].flatten(), parent_indices(
                batch["members"].value_lengths().to_numpy()
            )
            ids, first_indices, set_indices = np.unique(
                members.field("set_id").to_numpy(),
                return_index=True,
                return_inverse=True,
            )
            signatures = _signature_matrix(
                members.field("signature").take(first_indices)
            )
            components = np.arange(len(ids))
            nodes, depths = (
                batch[name].to_numpy()[node_indices] for name in ("node", "depth")
            )
            while len(nodes):
                nodes, depths, set_indices = np.take(
                    [nodes, depths, set_indices], np.argsort(nodes), axis=1
                )
                offsets = run_offsets(nodes)
                is_large = np.diff(offsets) > self.leaf_size
                should_split = np.repeat(is_large, np.diff(offsets))
                self._compare_leaves(
                    nodes[~should_split],
                    set_indices[~should_split],
                    signatures,
                    components,
                )
                for node_slice in map(
                    slice, offsets[:-1][is_large], offsets[1:][is_large]
                ):
                    if self._stops(
                        _density(signatures[set_indices[node_slice]]),
                        depths[node_slice.start],
                    ):
                        union_groups(
                            components,
                            np.full_like(
                                set_indices[node_slice], set_indices[node_slice.start]
                            ),
                            set_indices[node_slice],
                        )
                        should_split[node_slice] = False
                parents, nodes = self._children(
                    nodes[should_split], signatures[set_indices[should_split]]
                )
                depths = depths[should_split][parents] + 1
                set_indices = set_indices[should_split][parents]
            yield pa.record_batch({"a": ids[components], "b": ids}).filter(
                ids[components] != ids
            )

    def _compare_leaves(
        self,
        leaves: np.ndarray,
        set_indices: np.ndarray,
        signatures: np.ndarray,
        components: np.ndarray,
    ) -> None:
        """Compare all pairs within each leaf and merge the `components` of candidate pairs in place.

        Pairs are processed in order of increasing index gap, skipping those that are already connected.
        """
        sizes = np.diff(offsets := run_offsets(leaves))
        positions = np.arange(len(set_indices))
        remaining_in_leaf = (
            np.repeat(offsets[1:], sizes) - np.arange(len(set_indices)) - 1
        )
        for gap in range(1, sizes.max(initial=0)):
            positions = positions[remaining_in_leaf[positions] >= gap]
            a = set_indices[positions]
            b = set_indices[positions + gap]
            a, b = np.compress(components[a] != components[b], [a, b], axis=1)
            match_counts = np.bitwise_count(
                (signatures[a] == signatures[b]).view(np.uint64)
            ).sum(axis=1)
            is_candidate = match_counts >= self.least_agreement * SIGNATURE_TOKENS
            union_groups(components, a[is_candidate], b[is_candidate])


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        -1, SIGNATURE_TOKENS
    )


def _density(signatures: np.ndarray) -> float:
    """Compute the mean pairwise signature agreement from the token counts at each position."""
    token_counts = np.bincount(
        (signatures + 256 * np.arange(SIGNATURE_TOKENS, dtype=np.uint16)).ravel()
    )
    return (
        token_counts
        @ (token_counts - 1)
        / max(1, signatures.size * (len(signatures) - 1))
    )


def _estimate_node_densities(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return (`node`, `hub`, `density`): each node's lowest `set_id` and the `_density` of a sample of its members."""

    @arrow_udf("double")
    def density_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            (_density(_signature_matrix(sample.values)) for sample in samples),
            pa.float64(),
        )

    sample = members.where(
        deterministic_uniform("node", "set_id") * col("size") < DENSITY_SAMPLE_SIZE
    )
    samples_by_node = join_lookup(sample, signatures, "set_id", "inner").groupBy("node")
    representatives = members.groupBy("node").agg(F.min("set_id").alias("hub"))
    return materialize(
        representatives.join(
            samples_by_node.agg(
                density_udf(collect_list("signature")).alias("density")
            ),
            "node",
        )
    )
