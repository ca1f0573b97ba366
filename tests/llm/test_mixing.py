from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_text,
    table,
    words_of,
)
from tillstar.llm import queries
from tillstar.llm.mixing import Mix, round_robin_weights

SOURCES = ["hot"] * 6 + ["Zed", "a", "a", "é", None, None]
ROWS = [
    (n, random_text(n, 1 + n * 7 % 30), "en", SOURCES[n % len(SOURCES)])
    for n in range(600)
]


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        scale = (budget - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s: 2 * size
            for s, size in sizes.items()
            if s not in capped and scale * weights[s] > 2 * size
        }
        if not over_cap:
            return {
                source: capped.get(source, scale * weights[source]) for source in sizes
            }
        capped |= over_cap


def assert_mix_matches_targets(usage: list, texts: dict) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in usage:
        assert row.size == len(words_of(texts[row.doc_id])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (3, 1, 2)[n % 3] for n, s in enumerate(sources)}, 1.5 * sizes.total()
    )
    assert len(usage) == len(texts) and sampled_sizes.total() <= 1.5 * sizes.total()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert abs(sampled_sizes[row.source] - row.target) <= max_doc_sizes[row.source]


def test_sample_mix_matches_targets(spark, sample_dir):
    texts = dict(
        queries.documents(spark, sample_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    assert_mix_matches_targets(
        queries.source_mix(spark, sample_dir("sf0.01")).collect(), texts
    )


def test_mix_with_skew_and_edge_cases_is_independent_of_partitioning(spark, request):
    rows = [
        *ROWS,
        *((1000 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
        (2000, "", None, "blank"),
    ]
    baseline = collect_by_id(queries.training_mix(table(spark, rows)).usage())
    assert_mix_matches_targets(
        list(baseline.values()), {row[0]: row[1] for row in rows}
    )
    request.getfixturevalue("many_partitions")
    assert (
        collect_by_id(queries.training_mix(table(spark, rows[::-1])).usage())
        == baseline
    )


def test_every_prefix_preserves_source_proportions(spark):
    weights = table(
        spark,
        [("hot", 3.0), ("a", 1.0), ("Zed", 0.0), ("é", None)],
        "source string, weight double",
    )
    mixed = Mix.of(table(spark, ROWS), weights, budget=0.4).documents().collect()
    assert [row.position for row in mixed] == list(range(1, len(mixed) + 1))
    source_a_ids = [row.doc_id for row in mixed if row.source == "a"]
    assert source_a_ids != sorted(source_a_ids)
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len(words_of(row.text))
        assert abs(word_counts["hot"] / 3 - word_counts["a"]) <= 30
    assert set(word_counts) == {"hot", "a"}


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    long_text = random_text(1, 100_000)
    docs = table(spark, [(1, "a b"), (1, "a b"), (None, long_text)])
    docs = docs.withColumns(
        {name: lit("own") for name in ("size", "epoch", "row", "weight")}
    )
    mix = Mix.of(docs, round_robin_weights(docs, [1]), budget=5, max_epochs=2)
    assert sorted(row.taken for row in mix.usage().collect()) == [4, 4, 200_000]
    assert Counter(mix.documents().select("doc_id", "epoch", "size").collect()) == {
        (1, 1, "own"): 2,
        (1, 2, "own"): 2,
        (None, 1, "own"): 1,
        (None, 2, "own"): 1,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = queries.training_mix(table(spark, []))
    assert mix.usage().count() == mix.documents().count() == 0
