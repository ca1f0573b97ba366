"""Business rules for classifying order statuses, stock movement and customer segments."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, when

from tillstar.functions import ColumnLike, as_column

# Known order statuses, grouped by status type.
STATUS_TYPES = {
    "Completed": ("Shipped - Delivered to Buyer", "Shipped - Picked Up"),
    "Pending": (
        "Shipped",
        "Pending",
        "Pending - Waiting for Pick Up",
        "Shipped - Out for Delivery",
    ),
    "Cancelled": (
        "Cancelled",
        "payment_failed",
        "Shipped - Returned to Seller",
        "Shipped - Returning to Seller",
        "Shipped - Lost in Transit",
        "Shipped - Rejected by Buyer",
    ),
}

# Stock movement classes, and the maximum days since the last sale for fast- and slow-moving stock.
FAST = "Fast-moving"
SLOW = "Slow-moving"
NON_MOVING = "Non-moving"
FAST_DAYS, SLOW_DAYS = 30, 90

# Segment names, keyed by whether a customer group is (more recent, more frequent, higher spending) than average.
GROUP_SEGMENTS = {
    (True, True, True): "VIP / Champions",
    (True, True, False): "Loyal - Low Value",
    (True, False, True): "Potential Big Spender",
    (True, False, False): "New Customers",
    (False, True, True): "At Risk",
    (False, True, False): "Unstable Buyers",
    (False, False, True): "Hibernating Big Spender",
    (False, False, False): "Lost Customers",
}

# Inclusive (min, max) recency, frequency and monetary score ranges per segment. The first match applies.
SCORE_SEGMENTS = {
    "Champions": ((5, 5), (5, 5), (5, 5)),
    "Loyal Customers": ((4, 5), (4, 5), (1, 5)),
    "New Customers": ((5, 5), (1, 5), (1, 5)),
    "Potential Loyalist": ((1, 5), (3, 5), (3, 5)),
    "Need Attention": ((3, 5), (1, 2), (1, 5)),
    "Lost": ((1, 2), (1, 2), (1, 2)),
}


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching (condition, value) case, or `default` if none matches."""
    return coalesce(
        *(when(condition, value) for condition, value in cases), lit(default)
    )


def has_status_type(status: ColumnLike, type_name: str) -> Column:
    return as_column(status).isin(*STATUS_TYPES[type_name])


def status_type(status: ColumnLike) -> Column:
    return first_match(
        ((has_status_type(status, type_name), type_name) for type_name in STATUS_TYPES),
        "Unmapped",
    )


def movement_class(
    days: ColumnLike, fast_days: int = FAST_DAYS, slow_days: int = SLOW_DAYS
) -> Column:
    """Classify stock movement by days since the last sale. Null `days` means never sold."""
    days = as_column(days)
    return first_match(
        [(days <= fast_days, FAST), (days <= slow_days, SLOW)], NON_MOVING
    )


def group_segment(
    is_recent: Column, is_frequent: Column, is_high_spend: Column
) -> Column:
    rfm_flags = array(is_recent, is_frequent, is_high_spend)
    return first_match(
        (rfm_flags == lit(list(key)), name) for key, name in GROUP_SEGMENTS.items()
    )


def score_segment(
    r_score: ColumnLike, f_score: ColumnLike, m_score: ColumnLike
) -> Column:
    r, f, m = map(as_column, (r_score, f_score, m_score))
    cases = (
        (r.between(*r_range) & f.between(*f_range) & m.between(*m_range), name)
        for name, (r_range, f_range, m_range) in SCORE_SEGMENTS.items()
    )
    return first_match(cases, "Others")
