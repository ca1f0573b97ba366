"""Monthly demand per SKU and its variability classes (XYZ)."""

import logging
import re
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    day,
    explode,
    expr,
    lit,
    map_from_entries,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import month_key, month_keys
from tillstar.functions.rules import first_match
from tillstar.functions.totals import exact, total
from tillstar.operators.relational import union_all
from tillstar.scratch import materialize_and_measure

log = logging.getLogger(__name__)

MONTH_COLUMN_PATTERN = re.compile(r"\d{4}-\d{2}")
# A longer series most likely comes from a mistyped date.
TYPICAL_MAX_MONTHS = 240

# Maximum coefficient of variation for each class; anything higher is 'Z'.
XYZ_LIMITS = {"X": Fraction(1, 2), "Y": Fraction(1)}


def demand_keys() -> dict[str, Column]:
    """Return the grouping keys for demand. Undated orders get a null month, so their SKUs are retained."""
    return {"sku": col("sku"), "month": month_key("sale_ts")}


def demand_measures() -> dict[str, Column]:
    """Return the per-order measures summed by SKU and month. All are additive and can be retracted by subtraction."""
    return {
        "order_count": lit(1),
        "qty": col("qty"),
        "first_day_orders": (day("sale_ts") == 1).cast("int"),
    }


@dataclass(frozen=True)
class MonthlyDemand:
    """Totals for each SKU and month with orders, and the `months` that make up every SKU's time series.

    The months span the first order to the last. If the first month has no order on its first day, it is treated as
    incomplete and excluded unless `include_first_month` is set.
    """

    totals: DataFrame
    months: list[str]

    @classmethod
    def of_orders(
        cls,
        orders: DataFrame,
        include_first_month: bool = False,
        **extra_aggregates: Column,
    ) -> "MonthlyDemand":
        """Aggregate orders by SKU and month, computing any `extra_aggregates` in the same pass."""
        aggregates = {
            name: total(measure) for name, measure in demand_measures().items()
        } | extra_aggregates
        totals, month_range = materialize_and_measure(
            orders.groupBy(*alias_columns(**demand_keys())).agg(
                *alias_columns(**aggregates)
            ),
            **_month_range_aggregates(),
        )
        return cls(totals, _list_months(include_first_month, **month_range))

    @classmethod
    def of_totals(
        cls, totals: DataFrame, include_first_month: bool = False
    ) -> "MonthlyDemand":
        month_range = (
            totals.agg(*alias_columns(**_month_range_aggregates())).first().asDict()
        )
        return cls(totals, _list_months(include_first_month, **month_range))

    def dense(self) -> DataFrame:
        """Return one row per SKU and month, zero-filling months without sales."""
        return (
            self._per_sku(by_month=self._by_month())
            .withColumn("month", explode(self._month_list()))
            .select("sku", "month", _quantity_for_month(col("month")).alias("qty"))
        )

    def xyz_classes(
        self, textbook_mean: bool = False, with_months: bool = False
    ) -> DataFrame:
        """Return `n_months`, `total_qty`, `std`, `mean`, `cv` and `xyz` per SKU, optionally after one column per month.

        The dashboard's `mean` includes the standard deviation as an extra month; `textbook_mean` uses the ordinary mean.
        Months without sales contribute nothing to the sum or the sum of squares, so no rows are generated for them.
        """
        n_months = len(self.months)
        qty = when(self._in_series(), col("qty"))
        # Sample variance scaled by n * (n - 1), which keeps it an integer.
        scaled_variance = total(exact(qty) * exact(qty)) * n_months - exact(
            total(qty)
        ) * exact(total(qty))
        moments = self._per_sku(
            by_month=self._by_month(), total_qty=total(qty), spread=scaled_variance
        )
        std = sqrt(
            try_divide(col("spread").cast("double"), lit(n_months * (n_months - 1)))
        )
        statistics = (
            _textbook_statistics(n_months)
            if textbook_mean
            else _dashboard_statistics(n_months)
        )
        classified = moments.withColumns(
            {"n_months": lit(n_months), "std": std}
        ).withColumns(statistics)
        stat_cols = ("n_months", "total_qty", "std", *statistics)
        if not with_months:
            return classified.select("sku", *stat_cols)
        if n_months > TYPICAL_MAX_MONTHS:
            log.warning(
                "orders from %s to %s make %d month columns",
                self.months[0],
                self.months[-1],
                n_months,
            )
        series = classified.withColumn(
            "series", transform(self._month_list(), _quantity_for_month)
        )
        month_exprs = (
            f"series[{index}] AS `{month}`" for index, month in enumerate(self.months)
        )
        return series.selectExpr("sku", *month_exprs, *stat_cols)

    def _month_list(self) -> Column:
        return split(lit(" ".join(self.months)), " ")

    def _in_series(self) -> Column:
        return col("month") >= lit(min(self.months, default=None))

    def _by_month(self) -> Column:
        return map_from_entries(
            collect_list(when(self._in_series(), struct("month", "qty")))
        )

    def _per_sku(self, **aggregates: Column) -> DataFrame:
        return (
            self.totals.where(lit(bool(self.months)))
            .groupBy("sku")
            .agg(*alias_columns(**aggregates))
        )


def _month_range_aggregates() -> dict[str, Column]:
    return {
        "first": F.min("month"),
        "first_complete": F.min(when(col("first_day_orders") > 0, col("month"))),
        "last": F.max("month"),
    }


def _list_months(
    include_first_month: bool,
    first: str | None,
    first_complete: str | None,
    last: str | None,
) -> list[str]:
    months = month_keys(first, last) if first else []
    return months if include_first_month or first == first_complete else months[1:]


def _quantity_for_month(month: Column) -> Column:
    return coalesce(try_element_at("by_month", month), lit(0))


def _std_at_most(ratio: Fraction, n_months: int) -> Column:
    """Check std <= ratio * total_qty in integer arithmetic, so rounding cannot misclassify a series on a threshold."""
    limit = (
        exact("total_qty")
        * exact("total_qty")
        * (ratio.numerator**2 * n_months * (n_months - 1))
    )
    return (col("total_qty") >= 0) & (col("spread") * ratio.denominator**2 <= limit)


def _textbook_statistics(n_months: int) -> dict[str, Column]:
    is_constant = col("spread") == 0
    mean = try_divide("total_qty", lit(n_months))
    class_rules = [
        (_std_at_most(limit / max(n_months, 1), n_months), name)
        for name, limit in XYZ_LIMITS.items()
    ]
    return {
        "mean": mean,
        "cv": first_match([(is_constant, 0.0), (mean > 0, col("std") / mean)]),
        "xyz": first_match([(is_constant, "X"), *class_rules], "Z"),
    }


def _dashboard_statistics(n_months: int) -> dict[str, Column]:
    is_constant = col("spread") == 0
    mean = coalesce(
        (col("total_qty") + col("std")) / (n_months + 1),
        col("total_qty").cast("double"),
    )
    # std / mean <= limit, solved for std. A negative mean makes the ratio negative, which is below every limit.
    class_rules = [
        (_std_at_most(limit / (max(n_months, 1) + 1 - limit), n_months), name)
        for name, limit in XYZ_LIMITS.items()
    ]
    return {
        "mean": mean,
        "cv": first_match(
            [(is_constant, 0.0), (mean != 0, col("std") / mean)], float("inf")
        ),
        "xyz": first_match([(is_constant | (mean < 0), "X"), *class_rules], "Z"),
    }


def get_month_columns(df: DataFrame) -> list[str]:
    return list(filter(MONTH_COLUMN_PATTERN.fullmatch, df.columns))


def split_variability_table(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a variability table into two fixed-schema tables: statistics and non-zero (`sku`, `month`, `qty`) rows."""
    month_cols = get_month_columns(df)
    entries = ", ".join(f"'{month}', `{month}`" for month in month_cols)
    demand = df.select(
        "sku",
        explode(expr(f"map({entries})").cast("map<string, bigint>")).alias(
            "month", "qty"
        ),
    )
    return df.drop(*month_cols), demand.where("qty != 0")


def pivot_demand_by_year(orders: DataFrame) -> DataFrame:
    """Pivot dated orders to one row per SKU and year, with monthly quantities in `m01` to `m12`."""
    monthly_totals = [
        total(when(F.month("sale_ts") == month, col("qty"))).alias(f"m{month:02d}")
        for month in range(1, 13)
    ]
    return orders.groupBy("sku", year("sale_ts").alias("year")).agg(*monthly_totals)


def find_restated_demand(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the SKU and month totals whose `qty` differs between two snapshots of the demand table."""
    snapshots = [
        snapshot.select("sku", "month", col("qty").alias(name))
        for name, snapshot in (("qty_before", before), ("qty_after", after))
    ]
    return (
        union_all(snapshots)
        .where(col("month").isNotNull())
        .groupBy("sku", "month")
        .agg(
            *alias_columns(qty_before=total("qty_before"), qty_after=total("qty_after"))
        )
        .where(col("qty_before") != col("qty_after"))
    )


def compare_xyz_classes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each SKU's `cv` and class across two variability table snapshots, flagging whether the class `changed`."""
    before = before.select("sku", *alias_columns(cv_before="cv", xyz_before="xyz"))
    after = after.select("sku", *alias_columns(cv_after="cv", xyz_after="xyz"))
    return before.join(after, "sku", "full").withColumn(
        "changed", ~col("xyz_before").eqNullSafe(col("xyz_after"))
    )
