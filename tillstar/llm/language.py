"""Language identification using error-correcting output codes.

Each language has a codeword of +1 and -1, and each bit is predicted by a linear classifier on hashed byte n-grams.
Decoding is loss-weighted (Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output
Codes", 2010): a text is assigned the codeword with the lowest exponential loss, with each bit weighted by its
classifier's accuracy on that language.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    sequence,
)

from tillstar.llm.arrays import make_list_array, run_offsets, make_struct_array
from tillstar.llm.documents import sampling_fraction, deterministic_uniform
from tillstar.llm.texts import broadcast_model, apply_text_udf, encode_utf8
from tillstar.operators.relational import create_literal_table
from tillstar.scratch import materialize_and_measure

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
BUCKET_BITS = 17
NGRAM_BYTES = (2, 3, 4)
# Knuth's multiplier for hashing 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)
# Maps every ASCII byte except lower-case letters to a space.
LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).islower() else 32 for byte in range(256)], np.uint8
)
# Target number of training examples per shard. Each shard is fitted in a single task.
SHARD_ROWS = 192

PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for up to six, otherwise the best of 100 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1.0, -1.0], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. `code` and `reliability` have shape (languages, bits); `weights` has one row per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, sample_rows: int = 2000, ridge: float = 0.3
    ) -> "LanguageIdentifier":
        """Train on the `text` and `lang` columns, using at most `sample_rows` distinct full texts per language.

        Rows with a null language or no letters are ignored, and duplicates count once. If no rows remain, the model
        always predicts `und`. The classifiers are ridge regressions, fitted on shards of the sample in
        parallel and averaged (Zhang, Duchi and Wainwright, "Divide and Conquer Kernel Ridge Regression", 2013).
        """
        valid_docs = labelled.select("lang", "text").where(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        lang_counts = (
            valid_docs.groupBy("lang")
            .agg(approx_count_distinct("text"))
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        lang_counts, code = dict(sorted(lang_counts)), build_codewords(len(lang_counts))
        weights = np.zeros((code.shape[1], 1 << BUCKET_BITS), np.float32)
        model = cls(list(lang_counts), code, weights, np.ones_like(code))
        if not lang_counts:
            return model

        sample, metrics = materialize_and_measure(
            _stratified_sample(valid_docs, lang_counts, sample_rows), rows=F.count("*")
        )
        model = replace(
            model,
            weights=_fit_weights(
                sample, math.ceil(metrics["rows"] / SHARD_ROWS), code, ridge
            ),
        )
        return replace(model, reliability=model._reliability(sample))

    def predict(self, docs: DataFrame, min_loss_gap: float = 0.25) -> DataFrame:
        """Add `lang_pred`, `score` (0 to 1), `runner_up` and `ambiguous`, replacing any columns with those names.

        Each prediction uses only the row's full `text`. A text is ambiguous if the two lowest losses differ by less
        than `min_loss_gap`; ties go to the language that sorts first. Null texts and texts with no letters are
        labelled `und` and marked ambiguous, with score 0.
        """
        # The broadcast holds at most 100 classifiers of 2**17 weights each, or 52 MB.
        broadcast = broadcast_model(docs.sparkSession, self)
        prediction = apply_text_udf(
            lambda texts: broadcast.value.decode(texts, min_loss_gap), PREDICTION_SCHEMA
        )
        fields = {
            name: col("lang_pred")[name]
            for name in ("lang_pred", "score", "runner_up", "ambiguous")
        }
        return docs.withColumn("lang_pred", prediction).withColumns(fields)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's output for each text. Confident predictions are near +1 or -1."""
        rows, buckets, values = _extract_features(texts)
        row_starts = run_offsets(rows)[:-1]
        margins = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            margins[rows[row_starts], bit] = np.add.reduceat(
                weights[buckets] * values, row_starts
            )
        return margins

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text's margins against each codeword."""
        pos_weights, neg_weights = (
            self.reliability * (self.code == sign) for sign in (1, -1)
        )
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T

    def decode(self, texts: pa.Array, min_loss_gap: float) -> pa.StructArray:
        # Pad with two infinite-loss columns so that the top two always exist, even with fewer than two languages.
        losses = np.pad(
            self.losses(self.margins(texts)).round(9),
            [(0, 0), (0, 2)],
            constant_values=np.inf,
        )
        ranking = np.argsort(losses, axis=1, kind="stable")[:, :2]
        best_loss, second_loss = np.take_along_axis(losses, ranking, axis=1).T
        is_valid = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & np.isfinite(best_loss)
        names = pa.array([*self.languages, None, None], pa.string())
        # With this exponent and four languages, a text with all bits predicted correctly scores about 0.97.
        raw_scores = losses**-3.0
        return make_struct_array(
            lang_pred=pc.if_else(is_valid, names.take(ranking[:, 0]), UNDETERMINED),
            score=np.divide(
                raw_scores.max(axis=1),
                raw_scores.sum(axis=1),
                out=np.zeros(len(texts)),
                where=is_valid,
            ),
            runner_up=pc.if_else(is_valid, names.take(ranking[:, 1]), None),
            ambiguous=~is_valid | (second_loss < best_loss + min_loss_gap),
        )

    def _reliability(self, sample: DataFrame) -> np.ndarray:
        """Compute each classifier's smoothed accuracy on each language, normalised to sum to 1 per codeword."""
        broadcast = broadcast_model(sample.sparkSession, self)
        num_bits = len(self.weights)

        def compute_margins(texts: pa.Array) -> pa.Array:
            return make_list_array(
                broadcast.value.margins(texts).ravel(), np.full(len(texts), num_bits)
            )

        margins = sample.select(
            "label", posexplode(apply_text_udf(compute_margins, "array<double>"))
        )
        positive_rate = np.full(self.code.shape, 0.5)
        rates = margins.groupBy("label", "pos").agg(
            (count_if(col("col") > 0) + 1) / (F.count("*") + 2)
        )
        for label, bit, rate in rates.collect():
            positive_rate[label, bit] = rate
        accuracy = np.where(self.code > 0, positive_rate, 1 - positive_rate)
        return accuracy / accuracy.sum(axis=1, keepdims=True)


def _stratified_sample(
    docs: DataFrame, lang_counts: dict[str, int], sample_rows: int
) -> DataFrame:
    """Sample up to `sample_rows` distinct texts per language.

    Columns: `label`, `text`, `place` (zero-based rank within the language) and `places` (the language's sample size).
    Rows are downsampled before the shuffle, so each window partition holds only a few thousand.
    """
    rates = [
        (lang, label, sampling_fraction(sample_rows, count))
        for label, (lang, count) in enumerate(lang_counts.items())
    ]
    rates = F.broadcast(
        create_literal_table(
            docs.sparkSession, rates, "lang string, label int, rate double"
        )
    )
    downsampled = (
        docs.join(rates, "lang")
        .where(deterministic_uniform("text") < col("rate"))
        .select("label", "text")
        .distinct()
    )
    label_window = Window.partitionBy("label")
    rank = (
        row_number().over(label_window.orderBy(deterministic_uniform("text"), "text"))
        - 1
    )
    sample = downsampled.withColumn("place", rank).where(col("place") < sample_rows)
    return sample.withColumn("places", F.count("*").over(label_window))


def _fit_weights(
    sample: DataFrame, num_shards: int, code: np.ndarray, ridge: float
) -> np.ndarray:
    # Replicate the texts of languages with fewer texts than shards, so that every shard includes every language.
    sharded = sample.withColumn(
        "shard",
        explode(sequence(col("place") % num_shards, lit(num_shards - 1), "places")),
    )
    bit_cols = [f"bit_{bit}" for bit in range(code.shape[1])]

    def fit_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("label", "ascending"), ("place", "ascending")])
        buckets, weights = _fit_ridge_regression(sorted_shard, code, ridge)
        return pa.table([buckets, *weights], ["bucket", *bit_cols])

    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, ", ".join(["bucket long", *(f"{b} float" for b in bit_cols)])
    )
    # Sum as decimals so that the result does not depend on the order of addition.
    means = [
        (F.sum(col(name).cast("decimal(18, 9)")) / num_shards).cast("float").alias(name)
        for name in bit_cols
    ]
    mean_weights = shard_weights.groupBy("bucket").agg(*means).toArrow()
    weights = np.zeros((len(bit_cols), 1 << BUCKET_BITS), np.float32)
    weights[:, mean_weights["bucket"].to_numpy()] = [
        mean_weights[name].to_numpy() for name in bit_cols
    ]
    return weights


def _fit_ridge_regression(
    shard: pa.Table, code: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve class-balanced ridge regression in the dual. Return the active buckets and one row of weights per bit."""
    examples = [
        _extract_features(shard["text"][row : row + 1].combine_chunks())[1:]
        for row in range(len(shard))
    ]
    active_buckets = np.flatnonzero(
        np.bincount(np.concatenate([buckets for buckets, _ in examples]))
    )
    features = np.zeros((len(shard), len(active_buckets)), np.float32)
    for row, (buckets, values) in enumerate(examples):
        features[row, np.searchsorted(active_buckets, buckets)] = values
    labels = shard["label"].to_numpy()
    class_sizes = np.bincount(labels)[labels]
    duals = np.linalg.solve(
        features @ features.T + np.diag(ridge * class_sizes / class_sizes.mean()),
        code[labels],
    )
    return active_buckets, duals.T.astype(np.float32) @ features


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features as sparse (row, bucket, value) arrays, sorted by row.

    Each value is the square root of the n-gram's relative frequency, so feature vectors have unit L2 norm.
    """
    data, offsets = encode_utf8(pc.utf8_lower(texts), before=" ", after="   ")
    letters = np.concatenate([LETTER_OR_SPACE[data], np.full(3, 32, np.uint8)])
    # An n-gram starts at a letter or the space before one. Padding stops it from crossing into the next text.
    is_start = (letters[:-3] != 32) | (letters[1:-2] != 32)
    four_bytes = np.ndarray(len(data), "<u4", letters, strides=(1,))[is_start]
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, np.diff(offsets)
    )[is_start]
    hashes = ((four_bytes & (256**size - 1)) * HASH_MULTIPLIER for size in NGRAM_BYTES)
    feature_keys = np.sort(
        np.concatenate([rows | (hashed >> (32 - BUCKET_BITS)) for hashed in hashes])
    )
    runs = run_offsets(feature_keys)
    rows, buckets = np.divmod(
        feature_keys[runs[:-1]].astype(np.int64), 1 << BUCKET_BITS
    )
    counts = np.diff(runs)
    return (
        rows,
        buckets,
        np.sqrt(counts / np.bincount(rows, counts)[rows]).astype(np.float32),
    )
