"""Customer queries: attributes, RFM segmentation and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.text import WHITE_SPACE
from tillstar.operators import customers, rfm
from tillstar.operators.orders import get_dated_orders
from tillstar.operators.relational import fill_null_strings
from tillstar.queries import sql
from tillstar.sources.landed import Landed

MIGRATION_BASELINE_DATE = date(2023, 7, 1)


def split_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sales row's address into country, state and city."""
    return customers.split_address(
        fill_null_strings(Landed(spark, data_dir).sales)
    ).select("row_id", "country", "state", "city")


SPLIT_ADDRESS_SQL = f"{sql.WITH} SELECT row_id, {sql.ADDRESS_PARTS} FROM sales"


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's type and parsed address from their first sales row."""
    return customers.build_customer_dimension(Landed(spark, data_dir).sales)


CUSTOMER_DIMENSION_SQL = f"{sql.WITH} SELECT * FROM customers"


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per customer as of the reporting date."""
    return rfm.compute_rfm_metrics(Landed(spark, data_dir).sales)


def metrics_sql(sales_table: str = "sales", as_of: str = sql.AS_OF) -> str:
    return f"""
    SELECT customer_id, {sql.days_to(as_of, "max(sale_ts)")} AS recency, count(DISTINCT order_id) AS frequency,
           {sql.sum_amount()} AS monetary
    FROM {sales_table} WHERE customer_id IS NOT NULL GROUP BY customer_id"""


RFM_METRICS_SQL = f"{sql.WITH} {metrics_sql()}"
_DATED_METRICS_CTE = f"dated AS (FROM ({metrics_sql()}) WHERE recency IS NOT NULL)"


def rfm_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the RFM metrics to z-scores for use as clustering features."""
    return rfm.standardize(
        rfm.compute_dated_metrics(Landed(spark, data_dir).sales)
    ).customers.select("customer_id", *rfm.Z_SCORES)


_Z_SCORE_COLUMNS = ", ".join(
    f"if(min({name}) OVER () < max({name}) OVER (), ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER (), 0)"
    f" AS z_{name}"
    for name in rfm.MEASURES
)
STANDARDIZED_CTE = f"{_DATED_METRICS_CTE}, standardized AS (SELECT customer_id, {_Z_SCORE_COLUMNS} FROM dated)"
RFM_STANDARDIZED_SQL = f"{sql.WITH}, {STANDARDIZED_CTE} SELECT * FROM standardized"


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quintile scores from 1 to 5 for each RFM metric."""
    return rfm.compute_quintile_scores(
        rfm.compute_dated_metrics(Landed(spark, data_dir).sales)
    )


def _segments_sql(metrics_table: str) -> str:
    r, f, m = (
        f"(1 + 5 * (rank() OVER (ORDER BY {name}) - 1) // count(*) OVER ())::TINYINT"
        for name in rfm.MEASURES
    )
    return f"""
    SELECT *, CASE WHEN least(r_score, f_score, m_score) = 5 THEN 'Champions'
                   WHEN least(r_score, f_score) >= 4 THEN 'Loyal Customers'
                   WHEN r_score = 5 THEN 'New Customers'
                   WHEN least(f_score, m_score) >= 3 THEN 'Potential Loyalist'
                   WHEN r_score >= 3 AND f_score <= 2 THEN 'Need Attention'
                   WHEN greatest(r_score, f_score, m_score) <= 2 THEN 'Lost' ELSE 'Others' END AS segment
    FROM (SELECT customer_id, 6 - {r} AS r_score, {f} AS f_score, {m} AS m_score FROM {metrics_table})"""


RFM_SCORES_SQL = f"""{sql.WITH}, {_DATED_METRICS_CTE}
SELECT * EXCLUDE (segment), 100 * r_score::INT + 10 * f_score + m_score AS rfm_score FROM ({_segments_sql("dated")})"""


def rfm_rule_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of seven rule-based segments using their quintile scores."""
    return rfm.assign_rule_segments(
        rfm.compute_dated_metrics(Landed(spark, data_dir).sales)
    )


RULE_SEGMENTS_CTE = f"{_DATED_METRICS_CTE}, segments AS ({_segments_sql('dated')})"
RFM_RULE_SEGMENTS_SQL = f"{sql.WITH}, {RULE_SEGMENTS_CTE} SELECT * FROM segments"


def state_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean RFM metrics per state and label each state using the cluster naming rules."""
    sales = Landed(spark, data_dir).sales
    metrics_with_location = rfm.compute_dated_metrics(sales).join(
        customers.get_customer_locations(sales), "customer_id"
    )
    return rfm.profile_groups(metrics_with_location, "state").drop(
        *(f"overall_{name}" for name in rfm.MEASURES)
    )


STATE_SEGMENT_PROFILES_SQL = f"""{sql.WITH}, {_DATED_METRICS_CTE},
states AS (
    SELECT coalesce(state, '') AS state, count(*) AS n, sum(recency) AS r, sum(frequency) AS f,
           sum(monetary * 100)::HUGEINT AS m
    FROM dated JOIN customers USING (customer_id) GROUP BY 1
)
SELECT state, n AS customer_count, r / n AS mean_recency, f / n AS mean_frequency, m / n / 100 AS mean_monetary,
       ['VIP / Champions', 'Loyal - Low Value', 'Potential Big Spender', 'New Customers',
        'At Risk', 'Unstable Buyers', 'Hibernating Big Spender', 'Lost Customers'][
           1 + if(r * sum(n) OVER () < n * sum(r) OVER (), 0, 4) + if(f * sum(n) OVER () > n * sum(f) OVER (), 0, 2)
             + if(m * sum(n) OVER () > n * sum(m) OVER (), 0, 1)
       ] AS segment_name
FROM states"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between rule-based segments over the six months before the reporting date."""
    return rfm.compute_segment_migration(
        Landed(spark, data_dir).sales, MIGRATION_BASELINE_DATE
    )


def _segments_as_of_sql(as_of: str) -> str:
    return _segments_sql(
        f"({metrics_sql(f'(FROM sales WHERE sale_ts < {as_of})', as_of)})"
    )


SEGMENT_MIGRATION_SQL = f"""{sql.WITH},
earlier AS ({_segments_as_of_sql("'2023-07-01'")}),
later AS ({_segments_as_of_sql(sql.AS_OF)}),
moves AS (
    SELECT coalesce(earlier.segment, 'Not yet a customer') AS from_segment, later.segment AS to_segment,
           count(*) AS customer_count
    FROM later LEFT JOIN earlier USING (customer_id) GROUP BY ALL
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS share FROM moves"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return customers.compute_cohort_retention(
        get_dated_orders(Landed(spark, data_dir).sales, "customer_id", "amount")
    )


COHORT_RETENTION_SQL = f"""{sql.WITH},
placed AS (
    SELECT *, min(sale_ts) OVER (PARTITION BY customer_id) AS first_ts FROM orders
    WHERE customer_id IS NOT NULL AND sale_ts IS NOT NULL
),
cells AS (
    SELECT {sql.month("first_ts")} AS cohort_month, date_diff('month', first_ts, sale_ts)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers, {sql.sum_amount()} AS amount
    FROM placed GROUP BY ALL
),
sizes AS (
    SELECT {sql.month("first_ts")} AS cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1
)
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention, amount,
       sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_amount
FROM cells JOIN sizes USING (cohort_month)"""


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repeat customer's median days between purchases and flag those overdue for an order."""
    return customers.compute_purchase_gaps(
        get_dated_orders(Landed(spark, data_dir).sales, "customer_id")
    )


REPEAT_PURCHASE_GAPS_SQL = f"""{sql.WITH},
visits AS (
    SELECT DISTINCT customer_id, sale_ts::DATE AS day FROM orders WHERE customer_id IS NOT NULL AND day IS NOT NULL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM visits)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap, max(gap)::INT AS max_gap,
       {sql.AS_OF}::DATE - max(day) > 2 * median(gap) AS overdue
FROM gaps GROUP BY customer_id HAVING count(*) > 1"""


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: connected components of accounts linked by shared delivery addresses."""
    return customers.find_linked_accounts(Landed(spark, data_dir).sales)


LINKED_CUSTOMER_ACCOUNTS_SQL = f"""{sql.WITH},
used AS (
    SELECT DISTINCT customer_id, lower(translate(address, '{WHITE_SPACE}', '')) AS place FROM sales
    WHERE customer_id IS NOT NULL AND len(string_split(address, ',')) > 3
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT r.customer_id, b.customer_id FROM reached r JOIN used a ON a.customer_id = r.other JOIN used b USING (place)
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id"""
