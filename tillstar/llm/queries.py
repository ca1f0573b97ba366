"""Queries that run the operators with production settings. Each takes (spark, data_dir) and reads Parquet tables.

`documents.parquet` has doc_id, text, lang, source and n_chars; `benchmark.parquet` has item_id and text.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, exists, lit

from tillstar.llm.contamination import Decontaminator
from tillstar.llm.kneser_ney import KneserNey
from tillstar.llm.language import LanguageIdentifier
from tillstar.llm.mixing import Mix, round_robin_weights
from tillstar.llm.near_duplicates import NearDuplicateDetector
from tillstar.llm.quality import COUNT_COLUMNS, QualityRules
from tillstar.llm.repeats import SubstringDeduplicator
from tillstar.llm.token_counts import count_tokens
from tillstar.sources.landed import Landed

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landed(spark, data_dir).as_stored("documents")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landed(spark, data_dir).as_stored("benchmark")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document is in `fold` of `num_folds` deterministic folds. Rows with a null id are in none."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix with round-robin source weights 3, 1, 2, a budget of 1.5 times the corpus and at most two epochs."""
    return Mix.of(docs, round_robin_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", "lang", in_fold(1, 3).alias("held_out")
    )
    return (
        LanguageIdentifier.fit(docs.where("not held_out"))
        .predict(docs)
        .drop("text", "lang")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality thresholds for its language and source."""
    results = QualityRules().verdicts(documents(spark, data_dir))
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item or a passage from one."""
    return Decontaminator(benchmark(spark, data_dir)).verdicts(
        documents(spark, data_dir)
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen lines and passages removed, along with the removed spans."""
    deduplicator = SubstringDeduplicator()
    span_lengths = col("removed.words")
    return deduplicator.report(documents(spark, data_dir)).withColumns(
        {
            "removed_words": aggregate(
                span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
            ),
            "repeats_passage": exists(
                span_lengths, lambda length: length >= deduplicator.run_words
            ),
        }
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document, along with its source's target."""
    return training_mix(documents(spark, data_dir)).usage()


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.75 on five-word shingles) and whether it is kept."""
    return NearDuplicateDetector().groups(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model of the corpus, holding out a seventh of them from training."""
    docs = documents(spark, data_dir).select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    model = KneserNey.fit(docs.where("not held_out"))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens with the byte-level tokenizer in $TOKENIZER_DIR and flag documents that exceed the context length."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with_counts = count_tokens(
        documents(spark, data_dir).select("doc_id", "text"), tokenizer_path
    )
    return with_counts.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )
