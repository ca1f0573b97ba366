"""Market basket analysis: SKUs that are bought together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillstar.functions import alias_columns
from tillstar.operators.relational import join_lookup
from tillstar.scratch import materialize, materialize_and_measure

# Baskets are split into chunks of about this many SKUs for pair generation.
SKUS_PER_CHUNK = 256


def bought_together(sales: DataFrame, chunk_size: int = SKUS_PER_CHUNK) -> DataFrame:
    """Return support and lift for every SKU pair that occurs in at least two orders, with no limit on order size.

    A pair in two baskets must occur in one that is the largest basket of neither SKU. Each SKU is therefore excluded
    from its largest basket during candidate generation, and that basket is checked by a lookup afterwards. This reduces
    a very large order to the SKUs it shares with even larger ones, and the largest order generates no pairs.
    """
    order_lines = sales.where((col("order_id") != "") & (col("sku") != ""))
    items = order_lines.select("order_id", "sku").distinct()
    baskets = items.groupBy("order_id").agg(
        *alias_columns(size=count("*"), first_sku=F.min("sku"))
    )
    items, metrics = materialize_and_measure(
        join_lookup(items, baskets, "order_id"),
        baskets=count_if(col("sku") == col("first_sku")),
    )
    sku_stats = materialize(
        items.groupBy("sku").agg(
            *alias_columns(
                orders=count("*"), largest=F.max(struct("size", "order_id"))["order_id"]
            )
        )
    )
    multi_sku_items = items.where(col("size") > 1).select("order_id", "sku")
    candidate_items = (
        join_lookup(multi_sku_items, sku_stats, "sku")
        .where(col("order_id") != col("largest"))
        .select("order_id", "sku")
    )

    pairs = _count_pairs(candidate_items, chunk_size)
    for side, other in ("ab", "ba"):
        pairs = join_lookup(
            pairs,
            sku_stats.toDF(f"sku_{side}", f"orders_{side}", f"largest_{side}"),
            f"sku_{side}",
        )
        basket_items = multi_sku_items.toDF(
            f"largest_{side}", f"sku_{other}"
        ).withColumn(f"met_{side}", col(f"largest_{side}"))
        pairs = join_lookup(pairs, basket_items, [f"largest_{side}", f"sku_{other}"])

    pair_orders = col("count") + size(
        array_distinct(array_compact(array("met_a", "met_b")))
    )
    lift = col("pair_orders") / col("orders_a") * metrics["baskets"] / col("orders_b")
    return (
        pairs.select(
            "sku_a", "sku_b", pair_orders.alias("pair_orders"), "orders_a", "orders_b"
        )
        .where(col("pair_orders") >= 2)
        .withColumn("lift", lift)
    )


def _count_pairs(items: DataFrame, chunk_size: int) -> DataFrame:
    """Count the baskets containing each SKU pair. Large baskets are processed two chunks at a time to limit skew."""
    large_baskets = (
        items.groupBy("order_id")
        .agg(ceil(count("*") / chunk_size).alias("pieces"))
        .where(col("pieces") > 1)
    )
    chunk = col("piece")
    other_chunk = col("partner")
    return (
        join_lookup(items, large_baskets, "order_id")
        .fillna({"pieces": 1})
        .withColumn("piece", pmod(xxhash64("sku"), "pieces"))
        .withColumn("partner", explode(sequence(lit(0), col("pieces") - 1)))
        .groupBy(
            "order_id",
            *alias_columns(
                low=least(chunk, other_chunk), high=greatest(chunk, other_chunk)
            ),
        )
        .agg(
            collect_list(when(chunk <= other_chunk, col("sku"))).alias("low_skus"),
            collect_list(when(chunk >= other_chunk, col("sku"))).alias("high_skus"),
        )
        .withColumn("one", explode("low_skus"))
        .withColumn("other", explode("high_skus"))
        .where((col("low") != col("high")) | (col("one") < col("other")))
        .groupBy(
            *alias_columns(sku_a=least("one", "other"), sku_b=greatest("one", "other"))
        )
        .count()
    )
