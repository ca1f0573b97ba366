"""Per-customer design recommendations."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    struct,
)

from tillstar.functions import alias_columns
from tillstar.functions.dates import midnight
from tillstar.functions.totals import total
from tillstar.operators.catalogue import join_product_attributes
from tillstar.operators.components import symmetrize_edges
from tillstar.operators.customers import filter_identified_customers
from tillstar.operators.ordering import Ordered, with_row_number
from tillstar.operators.relational import join_lookup, global_aggregate, union_all
from tillstar.scratch import materialize, materialize_and_measure

# Minimum number of customers who bought two designs consecutively for the pair to count as co-purchased.
MIN_SUPPORT = 3
# Minimum share of the first design's buyers who did so, after adjusting for the second design's popularity.
MIN_CONFIDENCE = 0.02
# Pseudo-count added to the number of buyers, so that rarely bought designs do not get inflated confidence.
PRIOR_BUYERS = 10

# Target number of candidate rows per aggregation task.
TASK_CANDIDATES = 500_000
# Designs up to this popularity rank are broadcast.
BROADCAST_RANKS = 10_000


def first_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the timestamp and row id of each customer's first purchase of each design."""
    first = F.min(struct("sale_ts", "row_id")).alias("first")
    per_sku = (
        filter_identified_customers(sales)
        .where(col("sale_ts").isNotNull())
        .groupBy("customer_id", "sku")
        .agg(first)
    )
    return (
        join_product_attributes(per_sku, products, "design_no")
        .where(col("design_no") != "")
        .groupBy("customer_id", "design_no")
        .agg(F.min("first").alias("first"))
        .select("customer_id", "design_no", "first.*")
    )


def recommend_designs(
    sales: DataFrame, products: DataFrame, cutoff: date, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` highest-scoring designs that each customer had not bought before `cutoff`.

    A design's score is its share of all purchases plus its mean co-purchase confidence over the customer's designs.
    Designs without co-purchases score by popularity alone, so the exact top k are among the co-purchased designs and
    the most popular designs not yet bought. This avoids scoring each customer against the whole catalogue.
    """
    purchases = first_purchases(
        sales.where(col("sale_ts") < midnight(cutoff)), products
    )
    history = Ordered.of(purchases, ["customer_id"], ["sale_ts", "row_id"])
    history_df = history.rows
    designs = _rank_by_popularity(history_df)
    owned = join_lookup(
        history_df,
        history_df.groupBy("customer_id").agg(count("*").alias("owned")),
        "customer_id",
    )
    owned = materialize(
        join_lookup(owned, designs, "design_no").select(
            "customer_id", "design_no", "rank", "owned"
        )
    )

    co_purchases = join_lookup(
        owned, _co_purchased_designs(history, designs), "design_no", "inner"
    )
    co_purchases = co_purchases.select("customer_id", "owned", inline("companions"))
    candidates = [
        owned.select("customer_id", "rank", lit(True).alias("is_owned")),
        co_purchases.select(
            "customer_id", "rank", (col("confidence") / col("owned")).alias("affinity")
        ),
        _popular_candidate_ranks(owned, top_k),
    ]
    pick_no = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "rank")
    )
    return (
        _unowned_designs(union_all(candidates), designs)
        .withColumn("score", F.round(col("share") + col("affinity"), 12))
        .select("customer_id", pick_no.alias("pick_no"), "design_no", "score")
        .where(col("pick_no") <= top_k)
    )


def _unowned_designs(candidates: DataFrame, designs: DataFrame) -> DataFrame:
    """Return one row per customer and unowned candidate, with its summed `affinity` and design columns.

    Candidates are small in storage and aggregation barely reduces them, so partitions are sized by row count instead
    of bytes. The most popular designs are candidates for nearly every customer, so they are broadcast to avoid skew.
    """
    is_popular = col("rank") <= BROADCAST_RANKS
    candidates, counts = materialize_and_measure(
        candidates, head=count_if(is_popular), tail=count_if(~is_popular)
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism

    def aggregate_unowned(df: DataFrame, row_count: int) -> DataFrame:
        return (
            df.repartition(
                max(parallelism, math.ceil(row_count / TASK_CANDIDATES)),
                "customer_id",
                "rank",
            )
            .groupBy("customer_id", "rank")
            .agg(*alias_columns(affinity=total("affinity"), is_owned=F.max("is_owned")))
            .where(col("is_owned").isNull())
        )

    head = aggregate_unowned(candidates.where(is_popular), counts["head"]).join(
        broadcast(designs.where(is_popular)), "rank"
    )
    return union_all(
        [
            head,
            join_lookup(
                aggregate_unowned(candidates.where(~is_popular), counts["tail"]),
                designs,
                "rank",
                "inner",
            ),
        ]
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Return each design's number of `buyers`, `share` of all purchases and popularity `rank`."""
    designs = (
        purchases.groupBy("design_no")
        .agg(count("*").alias("buyers"))
        .withColumn("descending", -col("buyers"))
    )
    ranked = with_row_number(designs, "rank", ["descending", "design_no"]).drop(
        "descending"
    )
    return materialize(
        ranked.withColumn(
            "share", col("buyers") / global_aggregate(purchases, count("*"))
        )
    )


def _co_purchased_designs(history: Ordered, designs: DataFrame) -> DataFrame:
    """Return each design's co-purchased designs as a `companions` array of (rank, confidence).

    A purchase has at most two adjacent purchases, so a design's confidences sum to less than 2 and the minimum
    confidence bounds the array length.
    """
    transitions = (
        history.with_previous("a", "design_no")
        .rows.select("a", col("design_no").alias("b"))
        .dropna()
    )
    pairs = (
        symmetrize_edges(transitions)
        .groupBy(col("id").alias("design_no"), "other")
        .count()
    )
    pairs = join_lookup(
        pairs.where(col("count") >= MIN_SUPPORT),
        designs.select("design_no", "buyers"),
        "design_no",
    )
    pairs = join_lookup(
        pairs, designs.select(col("design_no").alias("other"), "rank", "share"), "other"
    )
    return (
        pairs.withColumn(
            "confidence",
            col("count") / (col("buyers") + PRIOR_BUYERS) - 2 * col("share"),
        )
        .where(col("confidence") >= MIN_CONFIDENCE)
        .groupBy("design_no")
        .agg(collect_list(struct("rank", "confidence")).alias("companions"))
    )


def _popular_candidate_ranks(owned: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` ranks after rank 0 and after owned ranks, which cover each customer's best unowned ranks."""
    start_ranks = owned.where(col("rank") < col("owned") + top_k).select(
        "customer_id", "rank"
    )
    start_ranks = start_ranks.union(
        owned.select("customer_id").distinct().withColumn("rank", lit(0))
    )
    return start_ranks.withColumn(
        "rank", explode(sequence(col("rank") + 1, col("rank") + top_k))
    )
