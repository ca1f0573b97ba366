"""Count the n-grams of a corpus for a Kneser-Ney model, with one shuffle per order and no pruning.

Words are counted and assigned ids first. The highest-order n-grams are then aggregated; each distinct n-gram increments
the continuation count of its suffix and updates the follower statistics of its prefix, which produces the next lower
order, and so on. Every sum is pre-aggregated map-side and partitioned by the hash of the whole n-gram, so frequent
words and contexts cause no skew.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    shiftright,
    shiftrightunsigned,
    when,
)

from tillstar.files import SharedPath
from tillstar.functions.totals import total
from tillstar.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    row_hashes,
    run_offsets,
    stable_argsort,
)
from tillstar.llm.hash_arrays import HashArrays, assign_shards
from tillstar.llm.texts import WordBatch, batch_by_bytes
from tillstar.scratch import materialize_and_measure, release_shuffles

# Token ids. Unknown words map to 0, and known words are numbered by descending frequency within each shard.
START, END, FIRST_WORD = 1, 2, 3
# Statistics stored per n-gram: its adjusted count and, as a context, the sum of its followers' adjusted counts and how
# many of those counts are 1, 2 and 3 or more. Highest-order n-grams are never contexts, so they store only the count.
COUNT = 0
FOLLOWER_SUM = 1
FOLLOWER_KINDS = slice(2, 5)
NUM_STATISTICS = 5

MANIFEST_FILE = "counts.json"
COUNTING_BATCH_BYTES = 1 << 22
BLOCKS_SCHEMA = "shard long, rows long, block binary"


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts stored in `folder`, with the corpus totals `documents`, `words` and `distinct_words`."""

    folder: str
    order: int
    shard_size: int
    documents: int
    words: int
    distinct_words: int

    @classmethod
    def stored_in(cls, spark: SparkSession, folder: str) -> "NgramCounts":
        manifest = json.loads(
            SharedPath(spark, f"{folder}/{MANIFEST_FILE}").read_text()
        )
        return cls(SharedPath(spark, folder).uri(), **manifest)

    @cached_property
    def vocabulary(self) -> HashArrays:
        """The lookup table from word hash to token id and count."""
        return HashArrays(
            f"{self.folder}/words",
            self.distinct_words // self.shard_size + 1,
            2,
            np.uint64,
        )

    @cached_property
    def tables(self) -> list[HashArrays]:
        """The n-gram statistics tables, one per order, starting with unigrams."""
        num_shards = (self.words + self.documents) // self.shard_size + 1
        widths = [*[NUM_STATISTICS] * (self.order - 1), 1]
        return [
            HashArrays(f"{self.folder}/order-{order}", num_shards, width)
            for order, width in enumerate(widths, 1)
        ]

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the highest-order n-gram ending at each token, each token's corpus count, and the per-text offsets.

        The n-gram array has shape (order, tokens). A text's tokens are its words followed by `END`, and n-grams are
        left-padded with `START` as needed.
        """
        words = WordBatch(pc.ascii_lower(texts))
        order = self.order
        ids, counts = self.vocabulary.get(words.hashes).T
        offsets = lengths_to_offsets(words.counts + 1)
        ngrams = np.full((order, offsets[-1]), END)
        token_counts = np.full(offsets[-1], self.documents)
        word_indices = concat_ranges(offsets[:-1], words.counts)
        ngrams[-1, word_indices], token_counts[word_indices] = ids, counts
        for position in reversed(range(order - 1)):
            ngrams[position, 1:] = ngrams[position + 1, :-1]
            ngrams[position, offsets[:-1]] = START
        return ngrams, token_counts, offsets


def count_ngrams(docs: DataFrame, order: int, folder: str, shard_size: int) -> None:
    """Write n-gram counts to a new folder. The manifest is written last, so incomplete output cannot be loaded."""
    spark = docs.sparkSession
    texts = docs.select("text")
    if SharedPath(spark, folder).children():
        raise FileExistsError(f"{folder} is not empty")
    partial_counts = texts.mapInArrow(_word_counts, "word long, count long")
    is_end = isnull("word")
    word_counts, corpus_stats = materialize_and_measure(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        documents=total(when(is_end, col("count"))),
        words=total(when(~is_end, col("count"))),
        distinct_words=count("word"),
    )
    manifest = {"order": order, "shard_size": shard_size, **corpus_stats}
    counts = NgramCounts(SharedPath(spark, folder).uri(), **manifest)
    _write_vocabulary(word_counts.where(~is_end), counts.vocabulary)
    release_shuffles(spark)
    _write_ngrams(texts, counts)
    SharedPath(spark, f"{folder}/{MANIFEST_FILE}").write_text(json.dumps(manifest))


def _write_vocabulary(word_counts: DataFrame, vocabulary: HashArrays) -> None:
    num_shards = vocabulary.shards

    def write_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        rows = rows.drop_null().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        ids = FIRST_WORD + shard + num_shards * np.arange(len(rows))
        vocabulary.write(
            shard,
            rows["word"].to_numpy().view(np.uint64),
            np.column_stack([ids, rows["count"]]),
        )
        return _blocks_to_table([])

    shard = shiftright(shiftrightunsigned("word", 32) * num_shards, 32)
    _group_by_shard(word_counts.withColumn("shard", shard), num_shards).applyInArrow(
        write_shard, BLOCKS_SCHEMA
    ).count()


def _write_ngrams(texts: DataFrame, counts: NgramCounts) -> None:
    num_shards = counts.tables[0].shards

    def count_highest_order(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_bytes(
            (batch[0] for batch in batches), COUNTING_BATCH_BYTES
        ):
            ngrams = counts.ngrams(batch)[0]
            yield from _pack_shard_blocks(
                ngrams, np.ones_like(ngrams[:1]), num_shards
            ).to_batches()

    blocks = texts.mapInArrow(count_highest_order, BLOCKS_SCHEMA)
    for order in range(counts.order, 0, -1):
        blocks = _group_by_shard(blocks, num_shards).applyInArrow(
            _make_shard_reducer(counts.tables[order - 1], order), BLOCKS_SCHEMA
        )
    blocks.count()


def _make_shard_reducer(table: HashArrays, order: int) -> Callable:
    """Return a reducer that aggregates and writes one shard, then emits partial statistics for the next lower order."""

    def reduce_shard(key: tuple[pa.Scalar, ...], blocks: pa.Table) -> pa.Table:
        ngrams, statistics = np.split(
            _unpack_blocks(blocks.drop_null(), order + table.width), [order]
        )
        hashes = row_hashes(ngrams)
        unique_indices, statistics = _sum_by_hash(
            hashes, statistics, stable_argsort(hashes)
        )
        table.write(key[0].as_py(), hashes[unique_indices], statistics.T)
        if order == 1:
            return _blocks_to_table([])

        ngrams = ngrams.take(unique_indices, axis=1)
        counts = statistics[COUNT]
        suffix_stats, prefix_stats = np.zeros(
            (2, NUM_STATISTICS, len(counts)), np.int64
        )
        suffix_stats[COUNT] = counts > 0
        prefix_stats[FOLLOWER_SUM], prefix_stats[FOLLOWER_KINDS] = counts, [
            counts == 1,
            counts == 2,
            counts > 2,
        ]
        lower_order_updates = (ngrams[1:], suffix_stats), (ngrams[:-1], prefix_stats)
        return pa.concat_tables(
            _pack_shard_blocks(*update, table.shards) for update in lower_order_updates
        )

    return reduce_shard


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts by word hash, with the count of `END` tokens under a null key."""
    for texts in batch_by_bytes((batch[0] for batch in batches), COUNTING_BATCH_BYTES):
        hashes, counts = np.unique(
            WordBatch(pc.ascii_lower(texts)).hashes.view(np.int64), return_counts=True
        )
        words = pa.concat_arrays([pa.array(hashes), pa.nulls(1, pa.int64())])
        yield pa.record_batch({"word": words, "count": np.append(counts, len(texts))})


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by shard, adding a null placeholder row per shard so that empty shards are also written."""
    placeholders = df.sparkSession.range(0, num_shards, numPartitions=1).toDF("shard")
    # A shard takes far more work than its size in bytes suggests, so AQE must not coalesce these partitions.
    return (
        df.unionByName(placeholders, allowMissingColumns=True)
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )


def _sum_by_hash(
    hashes: np.ndarray, statistics: np.ndarray, sort_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the summed statistics of each run of equal hashes, in `sort_indices` order."""
    run_starts = run_offsets(hashes[sort_indices])[:-1]
    sums = np.zeros((len(statistics), len(run_starts)), np.int64)
    for stat_index in np.flatnonzero(statistics.any(axis=1)):
        sums[stat_index] = np.add.reduceat(
            statistics[stat_index].take(sort_indices), run_starts
        )
    return sort_indices[run_starts], sums


def _pack_shard_blocks(
    ngrams: np.ndarray, statistics: np.ndarray, num_shards: int
) -> pa.Table:
    """Aggregate by n-gram and pack the result into one block per shard, about a quarter of the size of plain rows.

    Each block is sorted by first token, which is delta-encoded. The deltas, like the other ids and the counts, are
    mostly small, so they compress well once split into byte planes.
    """
    hashes = row_hashes(ngrams)
    shard_ids = assign_shards(hashes, num_shards)
    sort_key = (shard_ids << 26 | np.minimum(ngrams[0], 2**26 - 1)).view(np.uint64)
    key_bits = num_shards.bit_length() + 26
    unique_indices, sums = _sum_by_hash(
        hashes,
        statistics,
        stable_argsort(sort_key << (64 - key_bits) | hashes >> key_bits),
    )
    columns = np.concatenate([ngrams.take(unique_indices, axis=1), sums])
    shard_ids = shard_ids[unique_indices]
    codec, blocks = pa.Codec("zstd"), []
    for start, stop in pairwise(run_offsets(shard_ids).tolist()):
        shard_columns = columns[:, start:stop].copy()
        shard_columns[0, 1:] = np.diff(shard_columns[0])
        byte_planes = np.ascontiguousarray(
            shard_columns.view(np.uint8).reshape(-1, 8).T
        )
        blocks.append(
            (shard_ids[start], stop - start, codec.compress(byte_planes, asbytes=True))
        )
    return _blocks_to_table(blocks)


def _unpack_blocks(blocks: pa.Table, width: int) -> np.ndarray:
    offsets = lengths_to_offsets(blocks["rows"].to_numpy()).tolist()
    codec = pa.Codec("zstd")
    columns = np.empty((width, offsets[-1]), np.int64)
    for (start, stop), block in zip(pairwise(offsets), blocks["block"], strict=True):
        byte_planes = np.frombuffer(
            codec.decompress(block.as_buffer(), 8 * width * (stop - start)), np.uint8
        )
        columns[:, start:stop] = (
            np.stack(byte_planes.reshape(8, -1), axis=1)
            .view(np.int64)
            .reshape(width, -1)
        )
        columns[0, start:stop] = columns[0, start:stop].cumsum()
    return columns


def _blocks_to_table(blocks: Iterable[tuple[int, int, bytes]]) -> pa.Table:
    rows = pa.array(
        blocks,
        pa.struct({"shard": pa.int64(), "rows": pa.int64(), "block": pa.binary()}),
    )
    return pa.Table.from_struct_array(rows)
