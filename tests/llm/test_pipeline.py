import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, replace_random_words, table

ITEM = random_text("item", 25)
PASSAGE = random_text("passage", 90)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    table(spark, [(0, ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def documents(spark, rows: list[tuple]):
    return table(spark, rows).withColumn("n_chars", length("text").cast("long"))


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, data_dir):
    clean_texts = {n: random_text(n, 200) for n in range(20)} | {
        20: f"{random_text(20, 150)} {PASSAGE} {random_text(-20, 50)}"
    }
    dirty_texts = {
        30: random_text(30, 49),
        31: random_text(31, 200).replace(" ", "### "),
        32: clean_texts[1],
        33: replace_random_words(clean_texts[2], 0, 2),
        34: f"{random_text(34, 100)} {PASSAGE} {random_text(-34, 100)}",
        35: f"{random_text(35, 100)} {ITEM} {random_text(-35, 100)}",
    }
    documents(spark, list((clean_texts | dirty_texts).items())).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    mixed = corpus_pipeline.run(spark, data_dir).collect()
    texts = {row.doc_id: row.text for row in mixed}
    assert texts == clean_texts | {
        34: f"{random_text(34, 100)} {random_text(-34, 100)}"
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert len(mixed) == pytest.approx(1.5 * 22, abs=2)


def test_detects_benchmark_leak_after_middle_line_is_deduplicated(spark, tmp_path):
    head, middle, tail = (random_text(part, 12) for part in ("head", "middle", "tail"))
    item = f"{head}\n{middle}\n{tail}"
    corpus_dir = str(tmp_path)
    table(spark, [(0, item)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    deduplicated = corpus_pipeline.cut_repeated_text(
        spark, documents(spark, [(0, middle), (1, item), (2, PASSAGE)]), corpus_dir
    )
    assert deduplicated.where("doc_id = 1").first().text == f"{head}\n{tail}"
    assert [
        row.doc_id
        for row in corpus_pipeline.drop_benchmark_leaks(
            spark, deduplicated, corpus_dir
        ).collect()
    ] == [2]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, data_dir, name, stage
):
    null_id_row = (None, random_text("lone", 80), None, None)
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), null_id_row, *[(50, random_text(50, 80))] * 2],
    )
    docs = docs.withColumns(
        {
            column: lit("own")
            for column in ("row", "kept", "text_hash", "size", "count", "a.b")
        }
    )
    result = stage(spark, docs, data_dir)
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert result.columns[len(docs.columns) :] == (
        ["epoch", "position"] if name == "source_mixing" else []
    )
    assert docs.where("doc_id is null").first() in [
        row[: len(docs.columns)] for row in result.collect()
    ]
    assert stage(spark, docs.limit(0), data_dir).count() == 0
