"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. `docs` has doc_id, text,
lang, source and n_chars; extra columns pass through. All columns are nullable, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillstar.llm import queries
from tillstar.llm.contamination import Decontaminator
from tillstar.llm.near_duplicates import NearDuplicateDetector
from tillstar.llm.quality import QualityRules
from tillstar.llm.repeats import SubstringDeduplicator
from tillstar.scratch import self_cleaning


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or outliers for their language and source."""
    return QualityRules().filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of exact and near duplicates, and deduplicate identical rows."""
    return NearDuplicateDetector().filter(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines and passages that occurred earlier, recompute `n_chars`, and drop documents left empty."""
    return (
        SubstringDeduplicator()
        .remove(docs)
        .withColumn("n_chars", length("text").cast("long"))
        .where("n_chars > 0")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts never match."""
    return Decontaminator(queries.benchmark(spark, data_dir)).filter(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return documents in training order, once per `epoch` they are sampled in. Texts with no words are excluded."""
    return queries.training_mix(docs).documents()


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = queries.documents(spark, data_dir)
    for _, stage in STAGES:
        docs = self_cleaning(stage)(spark, docs, data_dir)
    return docs
