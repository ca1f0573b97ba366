"""Tests for the physical plan properties and checkpointing that the jobs need in order to scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillstar.queries import cleaning, customers, inventory, reports
from tillstar.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    self_cleaning,
    get_checkpoint_dir,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_demand_pivot_prunes_columns_and_pushes_down_null_filter(plan_of):
    plan = plan_of(inventory.demand_pivot)
    assert (
        "ReadSchema: struct<row_id:bigint,order_id:string,sale_ts:timestamp_ntz,sku:string,qty:bigint>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(sale_ts)]" in plan


@pytest.mark.parametrize("query", [cleaning.latest_order, customers.customer_dimension])
def test_deduplication_uses_partial_aggregation_and_single_shuffle(plan_of, query):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert re.search("partial_m(in|ax)_by", plan)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.fill_currency,
        cleaning.sku_recovery_matches,
        cleaning.sku_typo_matches,
        inventory.fsn_monthly_history,
        inventory.monthly_demand,
        inventory.stockout_orders,
        reports.rolling_daily_sales,
    ],
)
def test_match_and_fill_queries_avoid_nested_loop_joins_and_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan_of(query)
    )


def test_cube_does_not_expand_customer_rows_for_subtotals(plan_of):
    expand_inputs = re.findall(
        r"^\(\d+\) Expand.*\n(Input .*)",
        plan_of(reports.product_attribute_cube),
        re.MULTILINE,
    )
    assert len(expand_inputs) == 1 and "customer_id" not in expand_inputs[0]


def test_self_cleaning_removes_only_its_own_intermediate_checkpoints(spark):
    checkpoints = [materialize(spark.range(3))]

    @self_cleaning
    def quadruple_ids(df):
        checkpoints.append(materialize(df.selectExpr("2 * id AS id")))
        return checkpoints[-1].selectExpr("2 * id AS id")

    checkpoints.append(quadruple_ids(checkpoints[0]))
    assert sorted(checkpoints[-1].collect()) == [(0,), (4,), (8,)]
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in checkpoints] == [
        True,
        False,
        True,
    ]


def test_local_session_creates_checkpoint_dir_when_unset():
    # Stub a local SparkSession.
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )


def test_cluster_session_requires_configured_checkpoint_dir():
    # Stub a SparkSession running on a cluster.
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(session)
    session.conf[CHECKPOINT_SETTING] = "hdfs:///scratch/"
    assert get_checkpoint_dir(session) == "hdfs:///scratch"
