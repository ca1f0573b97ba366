from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
    words_of,
)
from tillstar.llm import queries
from tillstar.llm.quality import COUNT_COLUMNS, QualityRules, measure


def reference_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def make_text_with_symbols(seed: object, interval: int) -> str:
    return " ".join(
        word + "#" * (i % interval == 0)
        for i, word in enumerate(random_text(seed, 60).split())
    )


def test_counts_match_reference_on_edge_cases_and_samples(spark, sample_dir):
    samples = [
        row.text for row in queries.documents(spark, sample_dir("sf0.001")).collect()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c d a b c",
        "A b c a b c",
        random_text(1, 200_000),
        *samples,
    ]
    for doc_id, row in collect_by_id(
        QualityRules().verdicts(make_documents(spark, texts))
    ).items():
        counts = reference_counts(texts[doc_id])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert row.kept == (not row.base_failed and not row.broken_rules)


def test_quality_thresholds_vary_by_source(spark):
    rows = [(n, random_text(n, 60), "en", "news") for n in range(200)]
    rows += [
        (n, make_text_with_symbols(n, 2 + n % 2), "en", "code") for n in range(200, 240)
    ]
    text = make_text_with_symbols("odd", 2)
    rows += [
        (900, text, "en", "news"),
        (901, text, "en", "code"),
        (902, text, "en", "tiny"),
        (903, text, None, None),
    ]
    verdicts = collect_by_id(
        QualityRules(min_group_docs=30).verdicts(table(spark, rows))
    )
    assert {
        doc_id: row.broken_rules for doc_id, row in verdicts.items() if not row.kept
    } == {900: ["symbols"], 902: ["symbols"], 903: ["symbols"]}


def test_limits_match_quartiles_within_relative_error_regardless_of_partitioning(spark):
    texts = [make_text_with_symbols(n, 1 + n % 13) for n in range(300)]
    rules = QualityRules(fence=0.0)
    limits = [
        rules.limits(
            measure(make_documents(spark, texts).repartition(n), "lang", "source")
        )
        for n in (1, 7)
    ]
    assert limits[0].collect() == limits[1].collect()
    exact_quartiles = np.quantile(
        [text.count("#") / 60 for text in texts], [0.25, 0.75], method="inverted_cdf"
    )
    assert list(limits[0].first().limits["symbols"]) == pytest.approx(
        exact_quartiles, rel=rules.relative_error
    )


def test_verdicts_match_sample_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir('sf0.01')}/labels.parquet")
    verdicts = (
        queries.quality_rules(spark, sample_dir("sf0.01"))
        .where("not base_failed")
        .join(labels, "doc_id")
    )
    pass_rates = dict(
        verdicts.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_filter_preserves_duplicate_rows_null_fields_and_colliding_columns(spark):
    valid_row = (None, random_text(1, 60), None, None)
    docs = table(spark, [valid_row, valid_row, (2, None), (3, "")]).withColumns(
        {name: lit("own") for name in ("kept", "row")}
    )
    assert QualityRules().filter(docs).collect() == [(*valid_row, "own", "own")] * 2


def test_empty_input_returns_no_rows(spark):
    assert (
        QualityRules().verdicts(table(spark, [])).count()
        == QualityRules().filter(table(spark, [])).count()
        == 0
    )
