import os
import random

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
)
from tillstar.llm import queries
from tillstar.llm.token_counts import count_tokens

FRAGMENTS = [
    *"   \n\n\t\xa0\u3000\x85\x1c",
    "'s",
    "the",
    "É",
    "12",
    ".",
    "汉",
    "▁",
    "😀",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


def assert_counts_match_reference(spark, path: str, texts: list[str | None]) -> None:
    actual = collect_by_id(
        count_tokens(make_documents(spark, texts), path, batch_bytes=5000)
    )
    texts = [text or "" for text in texts]
    for doc_id, (text, n_tokens) in enumerate(
        zip(texts, reference_token_counts(path, texts), strict=True)
    ):
        assert (actual[doc_id].n_bytes, actual[doc_id].n_tokens) == (
            len(text.encode()),
            n_tokens,
        ), repr(text[:200])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_text_preserves_token_counts(spark, name):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=rng.randint(1, 14)))
        for _ in range(5000)
    ]
    assert_counts_match_reference(
        spark,
        get_tokenizer_path(name),
        [*EDGE_CASE_TEXTS, *fuzz_texts, random_text(1, 30_000)],
    )


def test_tokenizer_with_prepend_normalizer_receives_unsplit_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("§")
    tokenizer.save(path := str(tmp_path / "marking.json"))
    assert_counts_match_reference(spark, path, [random_text(1, 50), None])


def test_query_counts_tokens_for_every_document(spark, sample_dir):
    docs = queries.documents(spark, sample_dir("sf0.001")).collect()
    actual = collect_by_id(queries.token_counts(spark, sample_dir("sf0.001")))
    expected = reference_token_counts(
        get_tokenizer_path(queries.TOKENIZER_FILE), [doc.text for doc in docs]
    )
    assert [actual[doc.doc_id][2:] for doc in docs] == [
        (n_tokens, n_tokens > 1024) for n_tokens in expected
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    docs = table(spark, [(None, "the", None, None)] * 2).withColumn(
        "n_tokens", lit("own")
    )
    assert (
        count_tokens(docs, path).select("doc_id", "n_tokens").collect()
        == [(None, 1)] * 2
    )
    assert count_tokens(table(spark, [(1, None)]), path).first().n_tokens == 0
    assert count_tokens(table(spark, []), path).count() == 0


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tokenizer"):
        count_tokens(table(spark, []), get_tokenizer_path("README.md"))
