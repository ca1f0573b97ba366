"""Test that sketch estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import run_sql
from tillstar.queries import estimates, sql
from tillstar.queries.customers import RFM_METRICS_SQL


@pytest.fixture(params=["sf0.001", "sf0.1"])
def data_dir(request, sample_dir):
    return sample_dir(request.param)


def exact(query, data_dir):
    """Run the SQL query and return its rows keyed by the first two columns."""
    rows = [
        tuple(row.values())
        for row in run_sql(f"{sql.WITH} {query}", data_dir).to_pylist()
    ]
    return {row[:2]: row[2:] for row in rows}


def test_cut_points_are_within_rank_error(spark, data_dir):
    metrics = run_sql(RFM_METRICS_SQL, data_dir).drop_null()
    cut_points = estimates.approx_rfm_cut_points(spark, data_dir).collect()
    assert len(cut_points) == 12
    for metric, percentile, count, cut_point in cut_points:
        values = sorted(map(float, metrics[metric].to_pylist()))
        tolerance = 0.001 * count + 1
        assert count == len(values) and cut_point in values
        assert (
            bisect_left(values, cut_point) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(values, cut_point) + tolerance
        )


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    expected = exact(
        f"""SELECT coalesce(category, ''), period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([{sql.month()}, year(sale_ts)::VARCHAR, 'all']) AS period FROM sales)
        LEFT JOIN catalogue ON code = {sql.code("sku")}
        WHERE customer_id IS NOT NULL AND sale_ts IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_distinct_buyers(spark, data_dir).collect()
    }
    assert actual == {
        key: (n_rows, pytest.approx(n_buyers, rel=0.05, abs=2))
        for key, (n_rows, n_buyers) in expected.items()
    }


def test_best_sellers_include_all_heavy_hitters_within_error_bounds(spark, data_dir):
    expected = exact(
        f"""SELECT {sql.month()} AS month, sku, count(*), (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM sales WHERE sale_ts IS NOT NULL AND sku <> '' GROUP BY 1, 2""",
        data_dir,
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_best_sellers(spark, data_dir).collect()
    }
    assert {
        key
        for key, (n_rows, month_total) in expected.items()
        if n_rows >= 0.005 * month_total
    } <= actual.keys()
    for key, (month_total, estimate) in actual.items():
        assert expected[key] == (
            pytest.approx(estimate, abs=0.001 * month_total),
            month_total,
        )
        assert expected[key][0] >= 0.004 * month_total
