"""An interpolated modified Kneser-Ney language model for scoring texts by perplexity.

Smoothing follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
Counts are stored in sorted hash arrays in a shared folder. Scoring memory-maps shards on demand, so the model
is neither broadcast nor loaded onto the heap, and the texts are not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from tillstar.llm.arrays import list_sums, row_hashes, make_struct_array
from tillstar.llm.ngram_counts import (
    COUNT,
    FOLLOWER_KINDS,
    FOLLOWER_SUM,
    START,
    NgramCounts,
    count_ngrams,
)
from tillstar.llm.texts import apply_text_udf
from tillstar.scratch import create_temp_dir

# Used when the corpus is too small or too uniform to give valid discount estimates.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
SCORING_BATCH_BYTES = 1 << 21
SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
    "perplexity": "double",
}


@dataclass(frozen=True)
class KneserNey:
    """`discounts[k]` holds the order k + 1 discounts for counts 0, 1, 2 and 3+; `root` holds the empty-context stats."""

    counts: NgramCounts
    discounts: np.ndarray
    root: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 3,
        folder: str | None = None,
        shard_size: int = 750_000,
    ) -> "KneserNey":
        """Fit the model by counting n-grams of up to `order` tokens in each full `text`, in shards of `shard_size` tokens.

        Tokens are the words with A-Z lower-cased, followed by an end token. Null text is treated as empty and yields
        only the end token. Rows are not deduplicated. A model fitted on no rows gives every token probability 1. The
        model is saved to `folder`, which must be new and accessible to all executors. By default it is saved to a
        shared temporary directory that lasts until the application ends.
        """
        spark = docs.sparkSession
        folder = folder or create_temp_dir(spark, "language-model")
        count_ngrams(docs, order, folder, shard_size)
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KneserNey":
        """Load the model that `fit` saved to `folder`."""
        counts = NgramCounts.stored_in(spark, folder)
        histograms, sums = _counts_of_counts(spark, counts)
        root = np.array([0, sums[0], *histograms[0, 1:3], histograms[0, 3:].sum()])
        return cls(
            counts,
            np.array(
                [(0, *_estimate_discounts(histogram)) for histogram in histograms]
            ),
            root,
        )

    @property
    def train_tokens(self) -> int:
        return self.counts.words + self.counts.documents

    @property
    def outcomes(self) -> int:
        """Vocabulary size: the number of distinct training tokens, plus one for out-of-vocabulary words."""
        return self.counts.distinct_words + bool(self.counts.documents) + 1

    def score(self, docs: DataFrame) -> DataFrame:
        """Add score columns for each full `text`, replacing any with the same name. Null text is scored as empty.

        Columns: `n_tokens`, `n_known` (tokens seen in training), `score` (log10 probability of the text), `base_score`
        (log10 probability under a unigram model with add-one smoothing) and `perplexity`.
        """
        scores = apply_text_udf(
            self._score,
            ", ".join(map(" ".join, SCORE_COLUMN_TYPES.items())),
            SCORING_BATCH_BYTES,
        )
        return docs.withColumn("n_tokens", scores).withColumns(
            {name: col("n_tokens")[name] for name in SCORE_COLUMN_TYPES}
        )

    def probabilities(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, interpolating all orders over a uniform base."""
        probability = 1 / self.outcomes
        total, backoff_mass = self._as_context(self.root, 1)
        for order, (table, discounts) in enumerate(
            zip(self.counts.tables, self.discounts, strict=True), 1
        ):
            stats = table.get(row_hashes(ngrams[-order:]))
            mass = (
                stats[:, COUNT]
                - discounts.take(stats[:, COUNT], mode="clip")
                + backoff_mass * probability
            )
            probability = np.where(total > 0, mass / np.maximum(total, 1), probability)
            if order < len(ngrams):
                # Each n-gram is the context of the next token. After an end token, reset the context to start tokens.
                stats[offsets[1:] - 1] = table.get(
                    row_hashes(np.full((order, 1), START))
                )
                total, backoff_mass = (
                    np.roll(values, 1)
                    for values in self._as_context(stats.T, order + 1)
                )
        return probability

    def _as_context(
        self, stats: np.ndarray, order: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the total count and total discount of the n-grams of this order that start with each context."""
        count_discount_pairs = zip(
            stats[FOLLOWER_KINDS], self.discounts[order - 1, 1:], strict=True
        )
        return stats[FOLLOWER_SUM], sum(
            num_types * discount for num_types, discount in count_discount_pairs
        )

    def _score(self, texts: pa.Array) -> pa.StructArray:
        ngrams, counts, offsets = self.counts.ngrams(texts)
        score = np.add.reduceat(
            np.log10(self.probabilities(ngrams, offsets)), offsets[:-1]
        )
        return make_struct_array(
            n_tokens=np.diff(offsets),
            n_known=list_sums(counts > 0, offsets),
            base_score=np.add.reduceat(
                np.log10((counts + 1) / (self.train_tokens + self.outcomes)),
                offsets[:-1],
            ),
            score=score,
            perplexity=10 ** (-score / np.diff(offsets)),
        )


def _counts_of_counts(
    spark: SparkSession, counts: NgramCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Return a histogram of adjusted n-gram counts (0, 1, ..., 5+) and the sum of those counts for each order."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for order_idx, table in enumerate(counts.tables):
                *_, codes, values = table.arrays(shard)
                count = values[:, COUNT].astype(np.int64)
                num_ngrams = np.bincount(codes, minlength=len(values))
                yield pa.record_batch(
                    {
                        "place": np.full(len(values), order_idx),
                        "count": count,
                        "grams": num_ngrams,
                    }
                )

    freqs = spark.range(counts.tables[0].shards).mapInArrow(
        count_frequencies, "place long, count long, grams long"
    )
    totals = freqs.groupBy("place", least("count", lit(5))).agg(
        F.sum("grams"), expr("sum(grams * count)")
    )
    histograms = np.zeros((len(counts.tables), 6), np.int64)
    sums = np.zeros(len(counts.tables), np.int64)
    for order_idx, count, num_ngrams, count_sum in totals.collect():
        histograms[order_idx, count] = num_ngrams
        sums[order_idx] += count_sum
    return histograms, sums


def _estimate_discounts(histogram: np.ndarray) -> tuple[float, ...]:
    if not histogram[1:5].all():
        return FALLBACK_DISCOUNTS
    scale = histogram[1] / (histogram[1] + 2 * histogram[2])
    discounts = tuple(
        count - (count + 1) * scale * histogram[count + 1] / histogram[count]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
