from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    replace_random_words,
    table,
    words_of,
)
from tillstar.llm import near_duplicates, queries
from tillstar.llm.chosen_path import ChosenPathForest
from tillstar.llm.near_duplicates import NearDuplicateDetector


def brute_force_groups(
    texts: list[str | None], threshold_pct: int = 75
) -> dict[int, tuple]:
    shingles = [
        {
            hash(tuple(words[start : start + 5]))
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (words_of(text, lower=True) for text in texts)
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
            and roots[a] != roots[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return {
        n: (n, len(shingles[n]), roots[n], roots[n] == n) for n in range(len(texts))
    }


def test_query_matches_brute_force(spark, sample_dir):
    texts = [
        row.text
        for row in queries.documents(spark, sample_dir("sf0.01"))
        .orderBy("doc_id")
        .collect()
    ]
    assert collect_by_id(
        queries.near_duplicates(spark, sample_dir("sf0.01"))
    ) == brute_force_groups(texts)


def test_threshold_boundary_and_edge_cases_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO",
        "one two three",
        "É",
        "é",
    ]
    for seed in range(100):
        words = random_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    long_text = random_text("long", 100_000)
    texts += [
        long_text,
        replace_random_words(long_text, 1, 500),
        f"{long_text[:20_000]} {random_text('other', 9000)}",
    ]
    expected = brute_force_groups(texts)
    assert sum(not kept for *_, kept in expected.values()) == 5 + 1 + 50 + 1
    assert (
        collect_by_id(NearDuplicateDetector().groups(make_documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize(("percent", "task_members"), [(75, 8), (75, 1000), (90, 30)])
def test_splitting_large_nodes_and_groups_preserves_components(
    spark, percent, task_members
):
    template = random_text("template", 40)
    original = random_text("original", 150)
    texts = [f"{template} {random_text(n, 25)}" for n in range(150)]
    texts += [f"{text} more" for text in texts[:20]]
    texts += [replace_random_words(original, n, n % 8) for n in range(160)]
    for step in range(15):
        texts.append(replace_random_words(texts[-1], ("chain", step), 1 + step % 3))
    forest = ChosenPathForest(
        percent / 100,
        recall=0.9999,
        leaf_size=8,
        max_depth=4,
        task_members=task_members,
    )
    detector = NearDuplicateDetector(forest, block_bytes=40_000)
    assert collect_by_id(
        detector.groups(make_documents(spark, texts))
    ) == brute_force_groups(texts, percent)


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_templated_pages_scale_linearly_without_missing_duplicates(
    spark, monkeypatch, with_bare_template
):
    template = random_text("template", 124)
    texts = [f"{template} {random_text(n, 21 + n % 24)}" for n in range(500)]
    texts += [f"{text} more" for text in texts[:3]] + [template] * with_bare_template
    original_in_tiles = near_duplicates._in_tiles
    tile_row_counts = []

    def spy_in_tiles(members, open_blocks):
        tile_row_counts.append(
            (tiles := original_in_tiles(members, open_blocks)).count()
        )
        return tiles

    monkeypatch.setattr(near_duplicates, "_in_tiles", spy_in_tiles)
    groups = NearDuplicateDetector(block_bytes=40_000).groups(
        make_documents(spark, texts)
    )
    assert collect_by_id(groups) == brute_force_groups(texts)
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 5 * len(texts)


def test_tree_count_increases_with_recall_and_depth():
    assert ChosenPathForest(max_depth=1).trees == 5
    assert (
        ChosenPathForest(recall=0.9).trees
        < ChosenPathForest().trees
        < ChosenPathForest(max_depth=20).trees
    )
    assert ChosenPathForest(threshold=1.0).trees == 1


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    a, b, c = (random_text(seed, 80) for seed in "abc")
    rows = [
        (None, a),
        (7, f"{a} too"),
        (None, b),
        (None, f"{b} too"),
        (9, c, "en", "z"),
        (9, c, "en", "y"),
    ]
    docs = table(spark, [*rows, (9, "other"), (11, None), (12, None), (12, None)])
    docs = docs.withColumns(
        {name: lit("own") for name in ("row", "group", "count", "set_id", "kept")}
    )
    groups = rows_of(NearDuplicateDetector().groups(docs), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, None),
        (None, 7),
        (7, 7),
        *[(9, 9)] * 3,
        (11, 11),
        (12, 12),
        (12, 12),
    ]
    deduplicated = NearDuplicateDetector().filter(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (None, "web"),
        (7, "web"),
        (9, "web"),
        (9, "y"),
        (11, "web"),
        (12, "web"),
    ]
    assert rows_of(deduplicated, "doc_id", "source", "kept") == [
        (*row, "own") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicateDetector().groups(table(spark, [])).count() == 0
