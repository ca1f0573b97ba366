import random

from pyspark.sql.functions import lit

from tests.builders import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
    words_of,
)
from tillstar.llm import queries
from tillstar.llm.repeats import PARAGRAPH, SubstringDeduplicator

A, B, C = (random_text(seed, 10) for seed in "abc")


def deduplicate_texts(spark, texts: list[str | None], **options) -> list[str | None]:
    report = collect_by_id(
        SubstringDeduplicator(**options).report(make_documents(spark, texts))
    )
    for doc_id, row in report.items():
        text = texts[doc_id]
        for span in reversed(row.removed):
            assert span.words == len(words_of(text[span.start : span.end]))
            text = text[: span.start] + text[span.end :]
        assert text == row.text
    return [report[doc_id].text for doc_id in range(len(texts))]


def test_line_deduplication_matches_sequential_reference(spark):
    rng = random.Random(0)
    line_pool = [random_text(n, n % 5 + 6) for n in range(150)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 4))) for _ in range(200)]
    seen, expected = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if line not in seen or len(line.split()) < 8:
                retained_lines.append(line)
            seen.add(line)
        expected.append("\n".join(retained_lines))
    assert deduplicate_texts(spark, texts) == expected


def test_removes_short_lines_only_when_frequent(spark):
    bodies = [random_text(n, 12) + "\nThank you." * (n < 9) for n in range(10)]
    texts = [f"Menu\n{text}\nAll rights reserved." for text in bodies]
    assert deduplicate_texts(spark, [*texts, "again\n" * 10]) == [
        texts[0],
        *bodies[1:],
        "again",
    ]


def test_duplicate_rows_do_not_inflate_short_line_frequency(spark):
    text = f"yes\n{A}\nyes"
    assert [
        row.text
        for row in SubstringDeduplicator()
        .remove(table(spark, [(1, text)] * 10))
        .collect()
    ] == [text] * 10


def test_removes_second_occurrence_of_long_lines_without_spaces(spark):
    # Synthetic test data.
    lines = [
        "今天早上我们在河边的小路上散步了很久。",
        "วันนี้อากาศดีมากเราจึงไปเดินเล่น",
        random_text(1, 20).replace(" ", "/"),
    ]
    texts = ["\n".join([unique_line, *lines, "谢谢"]) for unique_line in (A, B)]
    assert deduplicate_texts(spark, texts) == [texts[0], f"{B}\n谢谢"]


def test_ignores_case_and_whitespace_and_reports_code_point_offsets(spark):
    variant = A.upper().replace(" ", " \t ")
    assert deduplicate_texts(spark, [A, f"İ😀 first\n{variant}\nlast"]) == [
        A,
        "İ😀 first\nlast",
    ]


def test_paragraph_matching_ignores_line_wrapping(spark):
    texts = [f"{A} {B}\n\n{C}", f"{A}\n{B}\n\nown words", f"{A}\n{C}"]
    assert deduplicate_texts(spark, texts, unit=PARAGRAPH) == [
        texts[0],
        "own words",
        texts[2],
    ]


def test_removes_inline_duplicate_passages_of_at_least_fifty_words(spark):
    passages = [random_text(("passage", n), 50 + n % 3 * 40) for n in range(60)]
    texts = [
        f"{random_text((n, 1), 30)} {passage} {random_text((n, 2), 30)}"
        for n, passage in enumerate(passages * 2)
    ]
    deduplicated = deduplicate_texts(spark, texts)
    assert deduplicated[:60] == texts[:60]
    assert deduplicated[60:] == [
        f"{random_text((n, 1), 30)} {random_text((n, 2), 30)}" for n in range(60, 120)
    ]


def test_removes_overlapping_excerpts_at_exact_boundaries(spark):
    rng = random.Random(1)
    source_words = random_text("source", 400).split()
    bounds = [
        (0, 50),
        (350, 400),
        *((start, start + rng.randint(50, 100)) for start in range(1, 300, 7)),
    ]
    excerpts = ["  ".join(source_words[start:stop]).upper() for start, stop in bounds]
    texts = [f"😀{n} {excerpt} İ{n}" for n, excerpt in enumerate(excerpts)]
    deduplicated = deduplicate_texts(
        spark, [" ".join(source_words), *texts, excerpts[5]]
    )
    assert deduplicated == [
        " ".join(source_words),
        *(f"😀{n} İ{n}" for n in range(len(texts))),
        "",
    ]


def test_deduplicates_passages_within_a_document(spark):
    passage = random_text("twice", 70)
    assert deduplicate_texts(spark, [f"one {passage} two {passage} three"]) == [
        f"one {passage} two three"
    ]


def test_rank_column_determines_retained_occurrence(spark):
    docs = table(
        spark, [(1, A, "en", "web"), (2, A, "en", "books"), (0, A, "en", None)]
    )
    assert dict(
        SubstringDeduplicator(rank="source")
        .remove(docs)
        .select("doc_id", "text")
        .collect()
    ) == {0: "", 1: "", 2: A}


def test_handles_edge_cases_and_very_long_texts(spark):
    long_text = random_text("long", 120_000)
    assert deduplicate_texts(
        spark, [*EDGE_CASE_TEXTS, A, f"{long_text}\n{A}", long_text]
    ) == [*EDGE_CASE_TEXTS, A, long_text, ""]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(None, f"{A}\n{B}"), (5, A), (5, A), (5, C)]
    docs = table(spark, rows).withColumns(
        {name: lit("own") for name in ("row", "cut", "spans", "start")}
    )
    result = SubstringDeduplicator().remove(docs)
    assert result.columns == docs.columns
    assert rows_of(result, "doc_id", "text", "cut") == [
        (*row, "own") for row in [(None, B), *sorted(rows[1:])]
    ]
    assert SubstringDeduplicator().remove(table(spark, [])).count() == 0


def test_deduplicated_sample_documents_share_no_fifty_word_passage(spark, sample_dir):
    doc_id_by_hash = {}
    for row in queries.repeated_text(spark, sample_dir("sf0.001")).collect():
        words = words_of(row.text)
        assert row.removed_words == sum(span.words for span in row.removed)
        for start in range(len(words) - 49):
            assert (
                doc_id_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), row.doc_id
                )
                == row.doc_id
            )
