"""Partition a feature space into cells that each fit in one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from tillstar.clustering.geometry import BoxTree
from tillstar.functions import alias_columns
from tillstar.operators.components import MAX_LINKS_PER_TASK

# Cell boundaries are sent to every task, so the cell count is capped. Beyond the cap, cells get larger instead.
MAX_CELLS = 65_536
MIN_CELL_POINTS = 1000
SAMPLE_PER_CELL = 64


@dataclass(frozen=True)
class TaskSizing:
    """Per-task workload sizes. These affect how work is partitioned, never the result."""

    cell_points: int = 50_000
    task_links: int = MAX_LINKS_PER_TASK


DEFAULT_SIZING = TaskSizing()


def distinct_points(df: DataFrame, axes: Sequence[str], key: str) -> DataFrame:
    """Deduplicate rows by coordinates, using the minimum `key` as each point's `id` and the row count as its `weight`."""
    return df.groupBy(*axes).agg(*alias_columns(id=F.min(key), weight=F.count("*")))


def get_coordinates(table: pa.Table, axes: Sequence[str]) -> np.ndarray:
    return np.array([table[axis].to_numpy() for axis in axes])


def with_columns(table: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns, strict=True)) | columns)


def union_tables(*tables: pa.Table) -> pa.Table:
    """Union tables with different schemas into one task result, filling missing columns with nulls."""
    return pa.concat_tables(tables, promote_options="default")


@dataclass(frozen=True)
class Cells:
    """A spatial partitioning into boxes with roughly equal point counts, even when the data is skewed."""

    axes: tuple[str, ...]
    tree: BoxTree
    count: int
    sizing: TaskSizing

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        axes: Sequence[str],
        row_count: int,
        sizing: TaskSizing = DEFAULT_SIZING,
    ) -> "Cells":
        """Compute cell boundaries from the medians of a bounded sample, like a range partitioner."""
        parallelism = min(
            df.sparkSession.sparkContext.defaultParallelism,
            row_count // MIN_CELL_POINTS,
        )
        target_cell_count = min(
            MAX_CELLS, max(1, parallelism, math.ceil(row_count / sizing.cell_points))
        )
        sample = np.empty((len(axes), 0))
        if target_cell_count > 1:
            fraction = min(1.0, target_cell_count * SAMPLE_PER_CELL / row_count)
            sample = np.unique(
                get_coordinates(
                    df.select(*axes).sample(fraction, seed=0).toArrow(), axes
                ),
                axis=1,
            )
        tree = _build_partition_tree(sample, target_cell_count)
        return cls(tuple(axes), tree, int((tree.child < 0).sum()), sizing)

    def assign(self, points_df: DataFrame) -> DataFrame:
        """Add a `cell` column with the ID of the cell containing each point."""
        tree = self.tree

        @arrow_udf("int")
        def get_cell_id(*axes: pa.Array) -> pa.Array:
            return pa.array(
                tree.home_leaves(np.array([axis.to_numpy() for axis in axes])),
                pa.int32(),
            )

        return points_df.withColumn(
            "cell", get_cell_id(*self.axes) if self.count > 1 else lit(0)
        )

    def grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        """Group by `cell` and any additional keys, using as many partitions as there are cells.

        Rows are small but expensive to process, so the partition count is set explicitly rather than derived from
        Spark's size estimates.
        """
        offset = pmod(F.hash(*keys), lit(self.count)) if keys else lit(0)
        partitioned_df = df.withColumn(
            "task", (col("cell") + offset) % self.count
        ).repartitionById(self.count, "task")
        return partitioned_df.groupBy("task", "cell", *keys)


def _build_partition_tree(sample: np.ndarray, target_cell_count: int) -> BoxTree:
    """Build a k-d tree by splitting each box along its widest axis.

    Splits always fall between two distinct sampled values, so none cuts through a dense group sharing a coordinate.
    """
    unbounded = np.full(len(sample), np.inf)
    nodes = [(sample, target_cell_count, -unbounded, unbounded)]
    child, leaves = [], []
    while len(child) < len(nodes):
        points, cell_count, low, high = nodes[len(child)]
        if cell_count < 2 or points.shape[1] < 2:
            child.append(~len(leaves))
            leaves.append((low, high))
            continue
        axis = np.ptp(points, axis=1).argmax()
        values = np.sort(points[axis])
        split_candidates = np.flatnonzero(np.diff(values)) + 1
        split_index = split_candidates[
            np.abs(
                split_candidates - len(values) * (cell_count // 2) / cell_count
            ).argmin()
        ]
        split_plane = np.where(
            np.arange(len(low)) == axis,
            (values[split_index - 1] + values[split_index]) / 2,
            np.nan,
        )
        left_mask = points[axis] < values[split_index]
        left_cell_count = min(
            cell_count - 1, max(1, round(cell_count * split_index / len(values)))
        )
        child.append(len(nodes))
        nodes.append(
            (points[:, left_mask], left_cell_count, low, np.fmin(high, split_plane))
        )
        nodes.append(
            (
                points[:, ~left_mask],
                cell_count - left_cell_count,
                np.fmax(low, split_plane),
                high,
            )
        )
    lows, highs = np.array(leaves).transpose(1, 2, 0)
    return BoxTree(np.array(child), lows, highs)
