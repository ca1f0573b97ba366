"""Stock analysis: fast-, slow- and non-moving items (FSN), revenue classes (ABC), cover and stock-outs."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import (
    REPORTING_DATE,
    days_elapsed,
    midnight,
    month_number,
    date_to_month_number,
    month_start,
)
from tillstar.functions.rules import first_match, movement_class
from tillstar.functions.totals import total, sum_money
from tillstar.operators.catalogue import build_catalogue, with_normalised_sku
from tillstar.operators.ordering import Ordered
from tillstar.operators.orders import deduplicate_deliveries
from tillstar.operators.relational import join_lookup, union_all

# A SKU gets the first class whose threshold exceeds the revenue share of all higher-ranked SKUs; the rest are 'C'.
ABC_THRESHOLDS = {"A": Decimal("0.8"), "B": Decimal("0.95")}


def compute_sku_recency(orders: DataFrame, as_of: date = REPORTING_DATE) -> DataFrame:
    """Return each sold SKU's last sale timestamp and whole days since then, negative for sales after `as_of`."""
    last_sales = orders.groupBy("sku").agg(F.max("sale_ts").alias("last_sale_ts"))
    return last_sales.withColumn(
        "days_since_last_sale", days_elapsed("last_sale_ts", as_of)
    )


def classify_fsn(
    products: DataFrame,
    orders: DataFrame,
    as_of: date = REPORTING_DATE,
    zero_is_fast: bool = False,
) -> DataFrame:
    """Add `days_since_last_sale` and `fsn_status` to every cleaned product row, joining on the exact SKU.

    The dashboard reports never-sold products as 0 days, so it also classifies products sold within the last day as
    non-moving. With `zero_is_fast`, never-sold products get null and 0 days is fast-moving.
    """
    recency = compute_sku_recency(orders, as_of).drop("last_sale_ts")
    product_recency = join_lookup(
        products.withColumnRenamed("sku_code", "sku"), recency, "sku"
    )
    days = col("days_since_last_sale")
    if zero_is_fast:
        return product_recency.withColumn("fsn_status", movement_class(days))
    return product_recency.withColumns(
        {
            "days_since_last_sale": coalesce(days, lit(0)),
            "fsn_status": movement_class(when(days != 0, days)),
        }
    )


def get_last_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Return `last_sale_ts` per normalised SKU and `keys`, pre-aggregating to avoid normalising every row."""
    per_raw_sku = sales.groupBy("sku", *keys).agg(F.max("sale_ts").alias("sale_ts"))
    return (
        with_normalised_sku(per_raw_sku, "sku")
        .groupBy("sku", *keys)
        .agg(F.max("sale_ts").alias("last_sale_ts"))
    )


def classify_catalogue_movement(
    sales: DataFrame, products: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each catalogue SKU's movement class from all order lines up to `as_of`, joining on the normalised SKU."""
    sales_to_date = sales.where(col("sale_ts") <= midnight(as_of))
    return (
        build_catalogue(products)
        .join(get_last_sales(sales_to_date), "sku", "left")
        .withColumn("days_since_last_sale", days_elapsed("last_sale_ts", as_of))
        .withColumn("fsn_status", movement_class("days_since_last_sale"))
    )


def build_movement_history(
    sales: DataFrame,
    products: DataFrame,
    as_of: date = REPORTING_DATE,
    lookback_months: int = 12,
) -> DataFrame:
    """Return each catalogue SKU's movement class at the start of the reporting month and the prior `lookback_months`."""
    last_month = date_to_month_number(as_of)
    first_month = last_month - lookback_months
    # A sale first appears in the next month's snapshot and is carried forward until a later sale replaces it.
    prior_sales = sales.where(col("sale_ts") < midnight(as_of.replace(day=1)))
    prior_sales = prior_sales.withColumn(
        "snapshot", greatest(month_number("sale_ts") + 1, lit(first_month))
    )
    sku_window = Window.partitionBy("sku").orderBy("snapshot")
    days = days_elapsed(F.max("last_sale_ts").over(sku_window), month_start("snapshot"))
    return (
        build_catalogue(products)
        .withColumn("snapshot", explode(sequence(lit(first_month), lit(last_month))))
        .join(get_last_sales(prior_sales, "snapshot"), ["sku", "snapshot"], "left")
        .withColumn("days_since_last_sale", days)
        .withColumn("fsn_status", movement_class("days_since_last_sale"))
        .select(
            "sku",
            month_start("snapshot").alias("snapshot_date"),
            "days_since_last_sale",
            "fsn_status",
            lag("fsn_status").over(sku_window).alias("previous_status"),
        )
    )


def build_fsn_xyz_matrix(fsn: DataFrame, xyz: DataFrame) -> DataFrame:
    """Aggregate product counts, stock and demand by movement and variability class."""
    return (
        fsn.groupBy("sku", "fsn_status")
        .agg(*alias_columns(product_count=F.count("*"), stock=F.sum("stock")))
        .join(xyz.select("sku", "xyz", "total_qty"), "sku", "left")
        .groupBy("fsn_status", coalesce("xyz", lit("Unsold")).alias("xyz"))
        .agg(
            *alias_columns(
                product_count=F.sum("product_count"),
                sku_count=F.count("*"),
                stock=total("stock"),
                demand_qty=total("total_qty"),
            )
        )
    )


def classify_abc(orders: DataFrame) -> DataFrame:
    """Rank SKUs with positive revenue and return their cumulative revenue share and ABC class."""
    revenue = (
        orders.groupBy("sku")
        .agg(sum_money("amount").alias("amount"))
        .where(col("amount") > 0)
    )
    ranking = Ordered.of(
        revenue.withColumn("descending_amount", -col("amount")),
        [],
        ["descending_amount", "sku"],
    )
    cumulative_revenue = col("revenue")
    total_revenue = col("revenue_total")
    class_rules = [
        (cumulative_revenue - col("amount") < total_revenue * lit(share), name)
        for name, share in ABC_THRESHOLDS.items()
    ]
    return ranking.with_running_sums(revenue_rank=lit(1), revenue="amount").rows.select(
        "sku",
        "amount",
        "revenue_rank",
        (cumulative_revenue.cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        first_match(class_rules, "C").alias("abc"),
    )


def compute_stock_cover(
    orders: DataFrame,
    products: DataFrame,
    as_of: date = REPORTING_DATE,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute each catalogue SKU's days of cover at the sales rate of the last `lookback_days`, and flag dead stock."""
    qty_col = f"qty_{lookback_days}d"
    recent_orders = orders.where(
        (col("sale_ts") >= midnight(as_of - timedelta(lookback_days)))
        & (col("sale_ts") < midnight(as_of))
    )
    demand = (
        with_normalised_sku(recent_orders, "sku")
        .groupBy("sku")
        .agg(F.sum("qty").alias(qty_col))
    )
    stock = col("stock")
    has_demand = col(qty_col) > 0
    days_of_cover = (
        greatest(stock, lit(0)).cast("double") * lookback_days / col(qty_col)
    )
    return (
        build_catalogue(products, "stock")
        .join(demand, "sku", "left")
        .fillna({qty_col: 0})
        .withColumn(
            "days_of_cover", when(stock.isNotNull() & has_demand, days_of_cover)
        )
        .withColumn("dead_stock", coalesce((stock > 0) & ~has_demand, lit(False)))
    )


def find_stockout_sales(
    exports: DataFrame, products: DataFrame, product_updates: DataFrame
) -> DataFrame:
    """Return sales made while the last known stock count of their SKU was zero or less.

    Uses an as-of join: each SKU's counts, one per export, are collected into a small array that is searched per sale.
    """
    has_stock_count = col("stock").isNotNull()
    opening_stock = build_catalogue(products.where(has_stock_count), "stock")
    stock_updates = (
        with_normalised_sku(product_updates.where(has_stock_count), "sku_code")
        .groupBy("sku", col("export_date").alias("stock_date"))
        .agg(max_by("stock", "row_id").alias("stock"))
    )
    stockout_skus = (
        union_all([opening_stock, stock_updates])
        .groupBy("sku")
        .agg(
            *alias_columns(
                counts=collect_list(struct("stock_date", "stock")),
                lowest=F.min("stock"),
            )
        )
        .where(col("lowest") <= 0)
    )
    sales = exports.where(col("sale_ts").isNotNull() & (col("qty") > 0))
    # The opening count has a null date, so it sorts before all others.
    counts_to_date = F.filter(
        "counts",
        lambda count: coalesce(count["stock_date"] <= to_date("sale_ts"), lit(True)),
    )
    return deduplicate_deliveries(
        join_lookup(with_normalised_sku(sales, "sku"), stockout_skus, "sku", "inner")
        .withColumn("count", array_max(counts_to_date))
        .where(col("count.stock") <= 0)
        .select("row_id", "sku", "sale_ts", "qty", "count.stock", "count.stock_date")
    )
