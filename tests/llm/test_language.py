from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
)
from tillstar.llm import queries
from tillstar.llm.language import LanguageIdentifier, build_codewords

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "aeiklmn", "bb": "aeoprst", "cc": "iuäbdgh", "dd": "абвгдеж"}


@pytest.fixture(scope="module")
def model(spark) -> LanguageIdentifier:
    example_counts = {"aa": 150, "bb": 150, "cc": 150, "dd": 2}
    rows = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for lang, count in example_counts.items()
        for n in range(count)
    ]
    return LanguageIdentifier.fit(
        table(
            spark,
            [*rows, *rows[:5], (1, None, "ee"), (2, "42", "ee"), (3, "text", None)],
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40, 200])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = build_codewords(languages)
    distances = (codewords[:, None] != codewords[None]).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert distances.min() >= codewords.shape[1] / 4


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.documents(spark, sample_dir("sf0.01")).select("doc_id", "lang")
    held_out = (
        queries.language_id(spark, sample_dir("sf0.01"))
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 300
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97


def test_learns_rare_languages_and_predicts_from_full_text(spark, model):
    assert model.languages == list(ALPHABETS)
    texts = [random_text("new", 30, alphabet) for alphabet in ALPHABETS.values()]
    texts.append(
        f"{random_text(1, 3000, ALPHABETS['aa'])} {random_text(2, 100_000, ALPHABETS['bb'])}"
    )
    predictions = collect_by_id(model.predict(make_documents(spark, texts)))
    assert [predictions[n].lang_pred for n in range(5)] == [*ALPHABETS, "bb"]
    assert not any(row.ambiguous for row in predictions.values())


def test_decoding_corrects_single_classifier_error(model):
    texts = pa.array(
        [random_text("new", 60, ALPHABETS[lang]) for lang in ("aa", "bb", "cc")]
    )
    for bit in range(len(model.weights)):
        weights = model.weights.copy()
        weights[bit] *= -1
        assert replace(model, weights=weights).decode(texts, 0).field(
            "lang_pred"
        ).to_pylist() == ["aa", "bb", "cc"]


def test_unknown_or_mixed_language_text_is_ambiguous(model):
    mixed_texts = [
        f"{random_text(1, n, ALPHABETS['aa'])} {random_text(2, 200 - n, ALPHABETS['cc'])}"
        for n in range(80, 121, 10)
    ]
    unknown, *mixed = model.decode(
        pa.array(["汉字 漢字", *mixed_texts]), 0.25
    ).to_pylist()
    assert unknown["ambiguous"] and any(row["ambiguous"] for row in mixed)
    assert all({row["lang_pred"], row["runner_up"]} == {"aa", "cc"} for row in mixed)


def test_handles_edge_case_texts_and_overwrites_conflicting_columns(spark, model):
    predictions = collect_by_id(
        model.predict(
            make_documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("own"))
        )
    )
    assert {
        doc_id for doc_id, row in predictions.items() if row.lang_pred == "und"
    } == {0, 1, 2, 4}
    assert all(0 <= row.score <= 1 for row in predictions.values())


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "only one", "en")], "en")]
)
def test_training_on_fewer_than_two_languages(spark, rows, expected):
    model = LanguageIdentifier.fit(table(spark, rows))
    assert model.predict(make_documents(spark, ["words"])).first().lang_pred == expected
    assert model.predict(table(spark, [])).count() == 0
