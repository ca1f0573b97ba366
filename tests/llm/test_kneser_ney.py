import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    table,
    words_of,
)
from tillstar.llm import queries
from tillstar.llm.hash_arrays import HashArrays, assign_shards
from tillstar.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney.

    The BOS and EOS markers are integers, so they cannot collide with words.
    """

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        self.tokens = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            count_of_counts = Counter(counts.values())
            discounts = [0]
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
                discounts = [
                    k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[n] = [
                0,
                *(discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [*[0] * (self.order - 1), *words_of(text, lower=True), 1]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.tokens) + 1)
        )
        count = self.counts[len(ngram)][ngram]
        total = self.totals[ngram[:-1]]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            (discounted_count + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def scores(self, text: str | None) -> list:
        counts = [self.tokens[ngram[-1]] for ngram in self.grams(text)]
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        score = math.fsum(
            math.log10(self.probability(ngram)) for ngram in self.grams(text)
        )
        return [len(counts), sum(map(bool, counts)), base_score, score]


def scores_of(row) -> list:
    return [row.n_tokens, row.n_known, row.base_score, row.score]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey([random_text(n, 40, "ab") for n in range(50)], 3)
    for context in [(0, 0), ("aaa", "bbb"), ("new", "aba"), ("aba", "new")]:
        assert sum(
            model.probability((*context, token)) for token in [*model.tokens, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_scores_match_reference(spark, tmp_path, order):
    training = [
        *(random_text(n % 70, n, "abC") for n in range(90)),
        *EDGE_CASE_TEXTS,
        "hot pair " * 2000,
    ]
    texts = [
        *training,
        *(random_text(-n, n, "abCd") for n in range(30)),
        random_text("long", 30_000, "ab"),
    ]
    model_dir = str(tmp_path / "the 100% model")
    KneserNey.fit(make_documents(spark, training), order, model_dir, shard_size=700)
    with pytest.raises(FileExistsError):
        KneserNey.fit(make_documents(spark, []), order, model_dir)
    model = KneserNey.load(spark, model_dir)
    reference = ReferenceKneserNey(training, order)
    for doc_id, row in collect_by_id(model.score(make_documents(spark, texts))).items():
        assert scores_of(row) == pytest.approx(
            reference.scores(texts[doc_id]), rel=1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_query_trains_on_all_except_held_out_documents(spark, sample_dir):
    texts = dict(
        queries.documents(spark, sample_dir("sf0.001"))
        .select("doc_id", "text")
        .collect()
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    scored = collect_by_id(queries.language_model_scores(spark, sample_dir("sf0.001")))
    for doc_id, text in texts.items():
        assert (scored[doc_id].held_out, scored[doc_id].train_tokens) == (
            doc_id in held_out,
            reference.tokens.total(),
        )
        assert scores_of(scored[doc_id]) == pytest.approx(
            reference.scores(text), rel=1e-9
        )


@pytest.mark.parametrize("training", [[], [None], ["a", "a"]])
def test_handles_tiny_corpora_null_ids_and_column_name_collisions(spark, training):
    model = KneserNey.fit(make_documents(spark, training))
    scored = model.score(
        table(spark, [(None, "a b")] * 2).withColumn("score", lit("own"))
    ).collect()
    assert (
        list(map(scores_of, scored))
        == [pytest.approx(ReferenceKneserNey(training, 3).scores("a b"))] * 2
    )
    assert model.score(table(spark, [])).count() == 0


def test_hash_arrays_return_stored_values_from_local_and_remote_filesystems(
    tmp_path, monkeypatch
):
    stored_keys, missing_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, 50_000), dtype=np.uint64
    )
    values = np.column_stack([stored_keys % 1000 + 1, stored_keys % 3]).astype(np.int64)
    arrays = HashArrays(str(tmp_path), shards=7, width=2)
    for shard in range(7):
        shard_mask = assign_shards(stored_keys, 7) == shard
        arrays.write(shard, stored_keys[shard_mask], values[shard_mask])
    assert (arrays.get(stored_keys) == values).all() and not arrays.get(
        missing_keys
    ).any()

    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        HashArrays, "_locate", lambda _, shard: (remote_fs, f"{shard}.arrow")
    )
    assert (HashArrays("remote", shards=7, width=2).get(stored_keys) == values).all()
