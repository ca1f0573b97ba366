"""Test executor-side helpers against pure Python reference implementations."""

import pickle
import subprocess
import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tillstar.llm.arrays import union_groups
from tillstar.llm.texts import ROW_BYTES, WordBatch, broadcast_model, batch_by_bytes

TEXTS = st.lists(
    st.text(" \n\t\r\x00\x1f\xa0aaaaab😀", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_reference_tokenization(texts):
    words = WordBatch(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, size):
    words = WordBatch(pa.array(texts))
    starts = words.window_starts(size)
    ngrams = [
        tuple(tokens[i : i + size])
        for tokens in map(words_of, texts)
        for i in range(len(tokens) - size + 1)
    ]
    hashes = words.span_hashes(starts, starts + size)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_batches_preserve_all_texts_and_respect_byte_limit():
    texts = EDGE_CASE_TEXTS * 20
    batches = [batch.to_pylist() for batch in batch_by_bytes([pa.array(texts)], 1000)]
    assert [text for batch in batches for text in batch] == [
        text or "" for text in texts
    ]
    assert all(
        len(batch) == 1 or sum(len(text.encode()) + ROW_BYTES for text in batch) <= 1000
        for batch in batches
    )


def test_broadcast_model_deserializes_without_package_installed(tmp_path):
    # Stub SparkSession that pickles broadcast values the way Spark does.
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    payload = broadcast_model(session, WordBatch(pa.array(["two words"])))
    script = "import pickle, sys; assert len(pickle.load(sys.stdin.buffer).hashes) == 2"
    subprocess.run(
        [sys.executable, "-I", "-c", script], input=payload, cwd=tmp_path, check=True
    )


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
@settings(deadline=None)
def test_union_groups_uses_smallest_member_as_root(edges):
    roots, expected = np.arange(20), list(range(20))
    union_groups(roots, *np.array(edges).T)
    for a, b in edges:
        low, high = sorted((expected[a], expected[b]))
        expected = [low if root == high else root for root in expected]
    assert roots.tolist() == expected
