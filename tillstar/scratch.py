"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable
from functools import wraps
from threading import get_ident
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Per-thread stack of the directories written so far by each active `self_cleaning` call, innermost last.
_open_steps: dict[int, list[list[str]]] = defaultdict(list)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory and return its URI. It is removed on application exit."""
    temp_dir = SharedPath(spark, new_scratch_path(spark, prefix))
    temp_dir.make_folder()
    temp_dir.remove_at_exit()
    return temp_dir.uri()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back. The table is removed on application exit.

    Besides truncating the lineage, this gives Spark accurate size statistics and enables downstream column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.parquet(path)
    SharedPath(spark, path).remove_at_exit()
    if cleanup_stack := _open_steps.get(get_ident()):
        cleanup_stack[-1].append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute table-wide aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection. Spark deletes completed jobs' shuffle files once their plans are collected."""
    spark._jvm.System.gc()


def self_cleaning[**Arguments](
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate `step` to materialize its result and then remove the intermediate tables it wrote."""

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        _open_steps[get_ident()].append([])
        try:
            result = step(*args, **kwargs)
        finally:
            intermediate_paths = _open_steps[get_ident()].pop()
        result = materialize(result)
        for path in intermediate_paths:
            SharedPath(result.sparkSession, path).remove()
        return result

    return wrapper
