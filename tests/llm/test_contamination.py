import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
)
from tillstar.llm import contamination, queries
from tillstar.llm.contamination import Decontaminator

BENCHMARK_ITEM = random_text("item", 20)


def benchmark(spark, items: list[str | None]):
    return table(spark, list(enumerate(items)), "item_id long, text string")


def least_edits(passage: str, text: str) -> int:
    """Return the minimum edit distance from `passage` to any substring of `text`, using full dynamic programming."""
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        dp_row = np.concatenate(
            [dp_row[:1] + 1, np.minimum(dp_row[1:] + 1, dp_row[:-1] + (chars != char))]
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return dp_row.min()


def least_window_edits(item: str, text: str, size: int = 50) -> int:
    """Return the minimum `least_edits` over all sliding windows of `item`, or `size` if it is shorter than a window."""
    if len(item) < size:
        return size
    chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    windows = np.lib.stride_tricks.sliding_window_view(np.array(list(item)), size)
    dp_rows = np.zeros((len(windows), len(text) + 1), int)
    for column in windows.T:
        dp_rows = np.hstack(
            [
                dp_rows[:, :1] + 1,
                np.minimum(
                    dp_rows[:, 1:] + 1, dp_rows[:, :-1] + (chars != column[:, None])
                ),
            ]
        )
        dp_rows = np.minimum.accumulate(dp_rows - offsets, axis=1) + offsets
    return dp_rows.min()


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    """Simulate typos with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "a", "b" + text[index]]) + text[index + 1 :]
        )
    return " ".join(text.split())


@pytest.mark.parametrize(("letters", "block_chars"), [("ab", 10**6), ("abcdé😀", 300)])
def test_leak_detection_has_no_false_negatives_or_positives(
    spark, monkeypatch, letters, block_chars
):
    monkeypatch.setattr(contamination, "HITS_AT_ONCE", 500)
    rng = random.Random(letters)
    items = [
        random_text(n, 40, letters)[:length].strip()
        for n, length in enumerate([12, 21, 31, 50, 80, 120, 199])
    ]
    texts = []
    for n in range(140):
        item = items[n % len(items)]
        noisy_item = add_typos(item, rng, rng.randint(0, len(item) // 5))
        texts.append(
            f"{random_text(n, rng.randint(0, 9), letters)} {noisy_item} {random_text(-n, n % 3, letters)}".strip()
        )
    decontaminator = Decontaminator(
        benchmark(spark, items), min_chars=10, block_chars=block_chars
    )
    leaks = decontaminator.leaks(make_documents(spark, texts)).collect()
    distances = {
        (d, i): least_edits(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    full_matches = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 10
    }
    window_distances = {
        (d, i): least_window_edits(items[i], texts[d])
        for d, i in distances.keys() - full_matches.keys()
    }
    expected = full_matches | {
        pair: edits for pair, edits in window_distances.items() if edits <= 5
    }
    assert {(leak.doc_id, leak.item_id): leak.edits for leak in leaks} == expected
    assert 50 < len(full_matches) < len(expected) == len(leaks)
    for leak in leaks:
        distance_fn = (
            least_edits
            if (leak.doc_id, leak.item_id) in full_matches
            else least_window_edits
        )
        assert (
            distance_fn(
                items[leak.item_id][leak.item_start :],
                texts[leak.doc_id][leak.start : leak.end],
            )
            == leak.edits
        )


@pytest.mark.parametrize(
    "item",
    [BENCHMARK_ITEM, random_text("long", 70)],
    ids=["one passage", "four passages"],
)
def test_detects_full_span_of_every_13_word_excerpt(spark, item):
    words = item.split()
    excerpts = [" ".join(words[start : start + 13]) for start in range(len(words) - 12)]
    docs = make_documents(
        spark, [f"😀 ({excerpt}) {random_text(excerpt, 20)}" for excerpt in excerpts]
    )
    verdicts = collect_by_id(Decontaminator(benchmark(spark, [item])).verdicts(docs))
    for n, excerpt in enumerate(excerpts):
        assert verdicts[n].n_items == 1
        exact_matches = [leak for leak in verdicts[n].leaks if leak.edits == 0]
        assert (
            exact_matches[0].start,
            exact_matches[-1].end,
            exact_matches[0].item_start,
        ) == (3, 3 + len(excerpt), item.index(excerpt))


def test_fuzzy_window_matches_agree_with_brute_force_at_every_offset(spark):
    rng = random.Random(0)
    item = random_text("borders", 50)
    texts = [
        add_typos(item[start : start + 50], rng, rng.randint(3, 8))
        for start in range(len(item) - 49)
    ]
    leaks_df = Decontaminator(benchmark(spark, [item])).leaks(
        make_documents(spark, texts)
    )
    expected = {
        n: edits
        for n, text in enumerate(texts)
        if (edits := least_window_edits(item, text)) <= 5
    }
    assert dict(leaks_df.groupBy("doc_id").min("edits").collect()) == expected
    assert 100 < len(expected) < len(texts)


def test_offsets_refer_to_original_text_in_long_document(spark):
    prefix = f"İ😀  {random_text(1, 150_000)}\n\n"
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", " \n\t")
    (leak,) = (
        Decontaminator(benchmark(spark, [BENCHMARK_ITEM]))
        .leaks(make_documents(spark, [f"{prefix}{reformatted_item} end"]))
        .collect()
    )
    assert (leak.start, leak.end, leak.edits) == (
        len(prefix),
        len(prefix + reformatted_item),
        0,
    )


def test_detects_partial_long_items_without_matching_across_documents(spark):
    long_item = random_text("long", 400)
    short_item = random_text("brief", 30)[:80]
    midpoint = len(BENCHMARK_ITEM) // 2
    texts = [
        long_item[700:1000],
        BENCHMARK_ITEM[:midpoint],
        BENCHMARK_ITEM[midpoint:],
        short_item[:40],
        short_item[40:],
    ]
    docs = make_documents(spark, texts).orderBy("doc_id").coalesce(1)
    verdicts = collect_by_id(
        Decontaminator(
            benchmark(spark, [long_item, BENCHMARK_ITEM, short_item])
        ).verdicts(docs)
    )
    assert [verdicts[n].n_items for n in range(5)] == [1, 1, 1, 0, 0]
    for n in (1, 2):
        assert [(leak.end - leak.start, leak.edits) for leak in verdicts[n].leaks] == [
            (len(texts[n].strip()), 0)
        ]


def test_repeated_character_text_and_item_yield_single_match(spark):
    leaks_df = Decontaminator(benchmark(spark, ["a" * 60])).leaks(
        make_documents(spark, ["a" * 50_000])
    )
    assert leaks_df.select("start", "end", "edits").collect() == [(0, 60, 0)]


def test_short_items_match_exactly_and_at_word_boundaries(spark):
    # Synthetic questions and quotations.
    items = ["Who wrote Hamlet", "法国的首都是哪里", "7 x 8"]
    expected_matches = {
        'Quiz: "WHO  wrote\nHamlet?"': ["WHO  wrote\nHamlet"],
        "who wrote hamlets": [],
        "who wrote hamlit": [],
        "请问法国的首都是哪里呢": ["法国的首都是哪里"],
        "17 x 8": [],
        "7 x 80 or 7 X 8": ["7 X 8"],
        "7 x 8": ["7 x 8"],
    }
    verdicts = collect_by_id(
        Decontaminator(benchmark(spark, items)).verdicts(
            make_documents(spark, list(expected_matches))
        )
    )
    for n, (text, expected) in enumerate(expected_matches.items()):
        assert [text[leak.start : leak.end] for leak in verdicts[n].leaks] == expected


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, BENCHMARK_ITEM),
        (None, "clean"),
        (20, BENCHMARK_ITEM),
        (20, BENCHMARK_ITEM),
        (20, "clean"),
    ]
    docs = table(spark, rows).withColumns(
        {name: lit("own") for name in ("row", "text_hash", "leaks")}
    )
    decontaminator = Decontaminator(
        benchmark(spark, [None, "", "x", BENCHMARK_ITEM, BENCHMARK_ITEM]).withColumn(
            "doc_id", lit(1)
        )
    )
    verdicts = decontaminator.verdicts(docs).collect()
    assert len(verdicts) == len(rows)
    contaminated = sorted(
        (row.doc_id or 0, row.n_items) for row in verdicts if row.contaminated
    )
    assert contaminated == [(0, 2), (EDGE_CASE_TEXTS.index("x"), 1), (20, 2), (20, 2)]
    assert rows_of(decontaminator.filter(docs)) == [
        row for row in rows_of(docs) if BENCHMARK_ITEM not in row and "x" not in row
    ]


def test_handles_empty_tables(spark):
    assert Decontaminator(benchmark(spark, [])).verdicts(
        make_documents(spark, [BENCHMARK_ITEM])
    ).collect() == [(0, False, 0, [])]
    assert (
        Decontaminator(benchmark(spark, [BENCHMARK_ITEM]))
        .filter(table(spark, []))
        .count()
        == 0
    )


def test_query_detects_benchmark_items_in_sample_data(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    items = [row.text for row in queries.benchmark(spark, data_dir).collect()]
    exact_match_ids = {
        doc.doc_id
        for doc in queries.documents(spark, data_dir).collect()
        if any(i in doc.text for i in items)
    }
    flagged_ids = set(
        collect_by_id(queries.benchmark_leaks(spark, data_dir).where("contaminated"))
    )
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(exact_match_ids)
    )
