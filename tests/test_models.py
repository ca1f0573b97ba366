"""Tests that compare models with simple baselines on holdout data and check for data leakage."""

import re
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import products, rows_of, sales
from tests.comparing import run_sql
from tillstar.functions.dates import midnight
from tillstar.models import forecasts, recommendations
from tillstar.models.cancellation import cancellation_backtest
from tillstar.models.lapse import lapse_backtest
from tillstar.models.recommendations import first_purchases, recommend_designs
from tillstar.operators.orders import get_dated_orders
from tillstar.queries import predictions, sql
from tillstar.queries.predictions import CUTOFF, LAST_FULL_MONTH
from tillstar.sources.landed import Landed


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, sample_dir):
    return sample_dir(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def join_with_baseline(predictions_df, baseline_sql, data_dir) -> pd.DataFrame:
    pdf = (
        predictions_df.toArrow()
        .to_pandas()
        .merge(run_sql(f"{sql.WITH} {baseline_sql}", data_dir).to_pandas(), "outer")
    )
    assert not pdf.isna().any(axis=None)
    return pdf


def test_lapse_model_beats_recency_and_base_rate_baselines(spark, data_dir):
    pdf = join_with_baseline(
        predictions.customer_lapse_model(spark, data_dir),
        f"""SELECT customer_id, -epoch(max(sale_ts) FILTER (sale_ts < '{CUTOFF}')) AS idle,
                   max(sale_ts) < '{CUTOFF}' AS lapsed
        FROM sales WHERE customer_id IS NOT NULL AND sale_ts < {sql.AS_OF} GROUP BY 1 HAVING idle IS NOT NULL""",
        data_dir,
    )
    assert area_under_curve(pdf.lapse_probability, pdf.lapsed) > area_under_curve(
        pdf.idle, pdf.lapsed
    )
    assert np.mean((pdf.lapse_probability - pdf.lapsed) ** 2) < np.var(pdf.lapsed)


@pytest.mark.parametrize("start", ["2023-07-06", "2023-08-15"])
def test_lapse_model_handles_history_shorter_than_horizon(spark, sample_dir, start):
    recent_sales_df = Landed(spark, sample_dir("sf0.1")).sales.where(
        col("sale_ts") >= start
    )
    pdf = lapse_backtest(recent_sales_df, CUTOFF).toArrow().to_pandas()
    assert np.mean((pdf.lapse_probability - pdf.lapsed) ** 2) <= 1.01 * np.var(
        pdf.lapsed
    )


def test_demand_model_trains_on_older_history_of_single_sku(spark):
    def forecast(historical_quantities):
        history = [
            (f"2021-{month:02d}-01", qty)
            for month, qty in enumerate(historical_quantities, 1)
        ]
        sales_df = sales(spark, "sale_ts qty", *history, ("2023-11-01", 1000), sku="A")
        return (
            forecasts.shared_model_backtest(sales_df, LAST_FULL_MONTH)
            .first()
            .forecast_qty
        )

    assert forecast([900, 0] * 6) < 500 < forecast([900] * 12)


def test_cancellation_model_is_competitive_with_customer_type_baseline(spark, data_dir):
    pdf = join_with_baseline(
        predictions.order_cancellation_model(spark, data_dir),
        f"""SELECT order_id, status_type = 'Cancelled' AS cancelled, coalesce(
            avg(cancelled::INT) FILTER (sale_ts < '{CUTOFF}') OVER (PARTITION BY customer_type),
            avg(cancelled::INT) FILTER (sale_ts < '{CUTOFF}') OVER ()) AS share
        FROM orders JOIN statuses USING (status) WHERE status_type <> 'Pending' QUALIFY sale_ts >= '{CUTOFF}'""",
        data_dir,
    )
    assert (
        area_under_curve(pdf.cancel_probability, pdf.cancelled)
        >= area_under_curve(pdf.share, pdf.cancelled) - 0.01
    )


def test_cancellation_model_identifies_frequently_cancelled_design(spark):
    rows = [
        (
            f"O{i}",
            f"D{i % 8}",
            "Cancelled" if i % 8 == 0 or i % 11 == 0 else "Shipped - Picked Up",
        )
        for i in range(400)
    ]
    train_df = sales(spark, "order_id sku status", *rows, sale_ts="2023-01-01")
    holdout_df = sales(
        spark,
        "order_id sku",
        ("risky", "D0"),
        ("safe", "D1"),
        ("unlisted", None),
        sale_ts=CUTOFF,
        status="Cancelled",
    )
    products_df = products(
        spark, "sku_code design_no", *((f"D{i}",) * 2 for i in range(8))
    )
    risky, safe, unlisted = (
        row[2]
        for row in rows_of(
            cancellation_backtest(train_df.union(holdout_df), products_df, CUTOFF)
        )
    )
    assert 1 > risky > 0.5 > unlisted > safe > 0


def test_demand_model_beats_previous_month_baseline(spark, data_dir):
    pdf = join_with_baseline(
        predictions.sku_demand_model(spark, data_dir),
        f"""SELECT sku, {sql.units(f"if({sql.month()} = '2023-11', qty, 0)")} AS previous_qty,
                   {sql.units(f"if({sql.month()} = '2023-12', qty, 0)")} AS actual_qty
        FROM orders GROUP BY sku HAVING min(sale_ts) < '2023-12-01'""",
        data_dir,
    )
    assert (pdf.forecast_qty >= 0).all()
    assert (pdf.forecast_qty - pdf.actual_qty).abs().sum() < (
        pdf.previous_qty - pdf.actual_qty
    ).abs().sum()


@pytest.mark.parametrize(("scale", "share"), [("sf0.01", 0.8), ("sf0.1", 1.0)])
def test_recommendations_are_competitive_with_popularity_baseline(
    spark, sample_dir, scale, share
):
    landed = Landed(spark, sample_dir(scale))
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, design, purchase_ts, _ in first_purchases(
        landed.sales, landed.products
    ).collect():
        (train if purchase_ts.date() < CUTOFF else holdout)[customer].add(design)
    for customer, _, design, _ in predictions.design_recommendations(
        spark, landed.data_dir
    ).collect():
        recommended[customer].add(design)
    assert recommended.keys() == train.keys()
    assert all(
        len(designs - train[customer]) == 5 for customer, designs in recommended.items()
    )

    buyer_counts = Counter(design for designs in train.values() for design in designs)
    ranking = sorted(buyer_counts, key=lambda design: (-buyer_counts[design], design))
    hits = Counter()
    for customer in train.keys() & holdout.keys():
        popular = [
            design
            for design in ranking[: len(train[customer]) + 5]
            if design not in train[customer]
        ][:5]
        hits.update(
            model=not holdout[customer].isdisjoint(recommended[customer]),
            popular=not holdout[customer].isdisjoint(popular),
        )
    assert hits["model"] > share * hits["popular"]


def test_recommendations_exclude_purchased_designs_even_if_none_remain(spark):
    purchased = {1: "ABCDEFGH", 2: "ABCDEFG", 3: "ABD", 4: "A"}
    sales_df = sales(
        spark,
        "customer_id sku",
        *((customer, sku) for customer, skus in purchased.items() for sku in skus),
        sale_ts="2023-01-01",
    )
    recommended = rows_of(
        recommend_designs(
            sales_df,
            products(
                spark, "sku_code design_no", *((sku, sku) for sku in purchased[1])
            ),
            CUTOFF,
        )
    )
    assert {
        customer: "".join(row[2] for row in recommended if row[0] == customer)
        for customer in purchased
    } == {1: "", 2: "H", 3: "CEFGH", 4: "BDCEF"}


def test_candidate_aggregation_uses_bounded_partitions(spark, monkeypatch, capsys):
    lines = [
        (customer, f"D{(customer + step * step) % 12}")
        for customer in range(90)
        for step in range(4)
    ]
    sales_df = sales(spark, "customer_id sku", *lines, sale_ts="2023-01-01")
    products_df = products(
        spark, "sku_code design_no", *((f"D{i}",) * 2 for i in range(12))
    )
    expected = rows_of(recommend_designs(sales_df, products_df, CUTOFF))
    assert len(expected) == 90 * 5

    monkeypatch.setattr(recommendations, "TASK_CANDIDATES", 20)
    monkeypatch.setattr(recommendations, "BROADCAST_RANKS", 3)
    recommended_df = recommend_designs(sales_df, products_df, CUTOFF)
    recommended_df.explain()
    plan = capsys.readouterr().out
    partition_counts = re.findall(
        r"hashpartitioning\(customer_id\S+ rank\S+ (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert sum(map(int, partition_counts)) >= (len(lines) + len(expected)) / 20
    assert rows_of(recommended_df) == expected


def test_post_cutoff_rows_do_not_leak_into_predictions(spark, sample_dir):
    sales_df = Landed(spark, sample_dir("sf0.01")).sales
    for full_df, cutoff, predict, columns in (
        (sales_df, CUTOFF, lapse_backtest, ("customer_id", "lapse_probability")),
        (
            get_dated_orders(sales_df, "sku", "qty"),
            LAST_FULL_MONTH,
            forecasts.shared_model_backtest,
            ("sku", "forecast_qty"),
        ),
    ):
        train_df = full_df.where(col("sale_ts") < midnight(cutoff)).repartition(3)
        assert rows_of(predict(train_df, cutoff), *columns) == rows_of(
            predict(full_df, cutoff), *columns
        )


def test_models_fall_back_to_priors_without_training_data(spark):
    sales_df = sales(
        spark,
        "customer_id sale_ts qty",
        (1, "2023-09-30", 4),
        (2, "2023-08-01", -9),
        sku="A",
        status="Cancelled",
    )
    (_, _, recent_lapse_prob), (_, _, inactive_lapse_prob) = rows_of(
        lapse_backtest(sales_df, CUTOFF)
    )
    assert 0 < recent_lapse_prob < inactive_lapse_prob < 1
    assert rows_of(forecasts.shared_model_backtest(sales_df, date(2023, 9, 1))) == [
        ("A", -9, 4, 0.0)
    ]
    assert (
        rows_of(
            cancellation_backtest(
                sales_df, products(spark, "sku_code"), date(2023, 1, 1)
            ),
            "cancel_probability",
        )
        == [(0.5,)] * 2
    )


def test_smoothing_and_croston_forecasts_match_hand_computed_values(spark):
    sales_df = sales(
        spark,
        "sku sale_ts qty",
        ("A", "2023-09-09", 10),
        ("A", "2023-11-30", 20),
        ("B", "2023-12-31", 3),
        ("B", "2024-01-01", 9),
    )
    assert rows_of(forecasts.smoothing_forecast(sales_df, rates=[0.5])) == [
        ("A", 4, 0.5, 481.25, 6.25),
        ("B", 1, 0.5, 0.0, 3.0),
    ]
    assert rows_of(forecasts.croston_forecast(sales_df)) == [("A", 2, 11.0, 2.0, 5.5)]
