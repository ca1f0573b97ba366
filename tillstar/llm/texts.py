"""Executor-side text utilities: size-bounded batching, word offsets and 64-bit word hashes.

Words are delimited by the six ASCII whitespace characters. No Python object is allocated per word.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tillstar.llm.arrays import (
    GOLDEN_GAMMA,
    balanced_slices,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Arrow regex matching one character of a script written without spaces between words.
UNSPACED_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

# Small enough for a batch's working arrays to fit in the CPU cache.
BATCH_BYTES = 1 << 19
# Per-row overhead added to the text size, which caps the row count in a batch of empty texts.
ROW_BYTES = 64
# Spark sends Python up to 64 MB per batch, and both sides retain several buffers of that size.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 1 << 23

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def batch_by_bytes(
    arrays: Iterable[pa.Array], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in batches of at most `batch_bytes`, replacing nulls with ''. An oversized text gets its own batch."""
    for array in arrays:
        sizes = pc.binary_length(array).fill_null(0).to_numpy()
        for rows in balanced_slices(sizes + ROW_BYTES, batch_bytes):
            yield array[rows].fill_null("")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF. It must return one value per text in the batch.

    Lowers `TRANSFER_SETTING` to `TRANSFER_BYTES` unless the session sets it explicitly.
    """
    conf = SparkSession.active().conf
    conf.set(TRANSFER_SETTING, conf.get(TRANSFER_SETTING, str(TRANSFER_BYTES)))

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batch_by_bytes(arrays, batch_bytes))

    # Mark as nondeterministic, or Spark inlines the UDF into every filter on its result and evaluates it repeatedly.
    return arrow_udf(apply, result_type).asNondeterministic()("text")


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def encode_utf8(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in `before` and `after`, and return the concatenated UTF-8 bytes and per-text offsets."""
    before, after, separator = (
        pa.scalar(part, pa.large_string()) for part in (before, after, "")
    )
    _, offsets, data = pc.binary_join_element_wise(
        before, texts.cast(pa.large_string()), after, separator
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    `starts` and `ends` are byte offsets into `data`, where each text is followed by a newline. Text `i` begins at
    byte `text_starts[i]` and has `counts[i]` words, starting at word index `offsets[i]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_starts = encode_utf8(texts, after="\n")
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """Row index of the text containing each word."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of each word, computed as the sum of the hashes of its 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(remaining, 8)])
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        chunk_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
        return hashes

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def span_hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a position-independent rolling hash of each word range `start:stop`."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base))
            for base in (GOLDEN_GAMMA, GOLDEN_GAMMA_INVERSE)
        )
        return (
            lengths_to_offsets((self.hashes * powers).view(np.int64)).view(np.uint64),
            inverse_powers,
        )
