"""Mix sources to target weights with weighted fair queueing, using only built-in DataFrame functions.

Each source is a queue of its documents, shuffled once per epoch. A document's virtual finish time is the source's
cumulative size divided by its weight. When sorted by that time, every prefix of the mix contains the sources in
proportion to their weights (Demers, Keshav and Shenker, "Analysis and Simulation of a Fair Queueing Algorithm", 1989).
All running sums use `Ordered`, which range-partitions, so no single task processes a large source or the whole mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from tillstar.llm.documents import (
    DOC_KEY,
    select_with_key,
    pack_rows,
    unpack_rows,
    word_count,
)
from tillstar.operators.ordering import Ordered, with_row_number
from tillstar.operators.relational import join_lookup, global_aggregate
from tillstar.scratch import materialize, materialize_and_measure

MIX_ENTRY_KEY = (*DOC_KEY, "source")


def round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), assigning `weights` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    weight = array(*(lit(float(w)) for w in weights))[
        ((col("place") - 1) % len(weights)).cast("int")
    ]
    return with_row_number(sources, "place", ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A sampling plan for `docs`. Sizes are word counts, and documents are never split."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> "Mix":
        """Allocate `budget` times the corpus size by `weights`, which has one (`source`, `weight`) row per source.

        No source is read more than `max_epochs` times; any shortfall is redistributed to the other sources. Each source
        ends up within one of its own documents of its target, and the total never exceeds the budget.

        A null source is treated as a regular source. Sources without a positive weight are excluded, as are texts that
        are null or have no words. Rows with the same id, text and source form one queue entry and are sampled together.
        Ties are broken by source and id, so the result is deterministic. Other columns are ignored, and empty input
        produces an empty mix.
        """
        sizes = materialize(
            select_with_key(docs, "source", word_count("text").alias("size"))
        )
        sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = join_lookup(sources, weights.select("source", "weight"), "source")
        word_budget = float(budget) * global_aggregate(sizes, F.sum("size"))
        targets = materialize(
            _allocate_targets(sources.withColumn("budget", word_budget), max_epochs)
        )

        entries = (
            sizes.where("size > 0")
            .groupBy(*MIX_ENTRY_KEY)
            .agg(F.sum("size").alias("words"))
        )
        epochs = entries.withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        shuffled = epochs.withColumn("draw", xxhash64(*DOC_KEY, "epoch", lit(seed)))
        queued = (
            Ordered.of(shuffled, ["source"], ["epoch", "draw", *DOC_KEY])
            .with_running_sums(served="words")
            .rows
        )
        sampled = join_lookup(queued, targets, "source").where(
            col("served") - col("words") < col("target")
        )
        finish_times = sampled.select(
            *MIX_ENTRY_KEY,
            "epoch",
            "words",
            "budget",
            (col("served") / col("weight")).alias("finish")
        )
        interleaved = (
            Ordered.of(finish_times, [], ["finish", "source"])
            .with_running_sums(sent="words", position=lit(1))
            .rows
        )
        schedule = interleaved.where(col("sent") <= col("budget")).select(
            *MIX_ENTRY_KEY, "epoch", "position"
        )
        return cls(docs, sizes, targets.drop("budget"), schedule)

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, words `taken` and `source`, and that source's `source_size` and `target`."""
        epoch_counts = self.schedule.groupBy(*MIX_ENTRY_KEY).agg(
            count("*").alias("epochs")
        )
        rows = join_lookup(
            join_lookup(self.sizes, epoch_counts, MIX_ENTRY_KEY), self.targets, "source"
        )
        sampled_words = col("size") * coalesce("epochs", lit(0))
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows in read order, once per epoch, adding or overwriting `epoch` and `position`."""
        schedule, metrics = materialize_and_measure(self.schedule, positions=count("*"))
        sampled = join_lookup(
            pack_rows(self.docs, "source"), schedule, MIX_ENTRY_KEY, "inner"
        )
        # Positions are contiguous, so partition bounds are known without the extra sampling pass of `orderBy`.
        num_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = (
            (col("position") - 1) / max(metrics["positions"], 1) * num_partitions
        ).cast("int")
        rows = unpack_rows(sampled, epoch="epoch", position="position")
        return rows.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            "position"
        )


def _allocate_targets(sources: DataFrame, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: min(limit, weight * level), at the level where the targets fill the budget.

    Sources are exhausted in order of limit / weight. For each source, assuming that all earlier ones are exhausted
    gives a lower bound on the level. The bound is exact for one source, so the level is the maximum of the bounds.
    """
    weight = when(col("weight") > 0, col("weight").cast("double"))
    sources = materialize(
        sources.withColumns(
            {"weight": weight, "limit": max_epochs * col("source_size")}
        )
    )
    weighted = sources.where("weight is not null").withColumn(
        "dry_at", col("limit") / col("weight")
    )
    running_sums = (
        Ordered.of(weighted, [], ["dry_at", "source"])
        .with_running_sums(limits="limit", weights="weight")
        .rows
    )
    remaining_budget = col("budget") - (col("limits") - col("limit"))
    level = global_aggregate(
        running_sums,
        F.max(
            remaining_budget / (col("weights_total") - col("weights") + col("weight"))
        ),
    )
    return sources.withColumn(
        "target", least(coalesce(level * col("weight"), lit(0.0)), "limit")
    )
