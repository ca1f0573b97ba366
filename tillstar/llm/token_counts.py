"""Token counts under a public tokenizer, in Arrow functions that return lengths only.

Texts are batched by bytes and cut wherever the tokenizer would never join the two sides. That bounds the encoder's
memory on very long texts, and since most pieces recur, each distinct piece of a batch is encoded just once.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillstar.llm.arrays import list_sums
from tillstar.llm.texts import batch_by_bytes, encode_utf8

MAX_TOKENIZER_BYTES = 1 << 27
# The white space of Unicode beyond ASCII and SentencePiece's sign for a space, and the last two UTF-8 bytes of each.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in UNICODE_SPACES
]

# A tokenizer whose tokens span words counts this differently in pieces, and is then given whole texts.
PROBE_TEXT = "It's one of the best, as well as in New York.\nOf course,  no-one knew; él dijo: «sí» 100 times.\n\nEnd "


class _TokenizersEncoder:
    """A `.json` file of the tokenizers library."""

    lead, cuts = "", b" \n"

    def __init__(self, content: bytes):
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(
            map(
                len, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            )
        )


class _SentencePieceEncoder:
    """A `.model` file. Its encoder puts a space before each input, so every piece comes with one to be taken off."""

    lead, cuts = " ", b" "

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)

    def lengths(self, pieces: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._processor.encode([piece[1:] for piece in pieces], num_threads=1),
            )
        )


Encoder = _TokenizersEncoder | _SentencePieceEncoder
ENCODERS = {".json": _TokenizersEncoder, ".model": _SentencePieceEncoder}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = 1 << 23
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each whole `text`, replacing columns of those names.

    No begin or end token is added; a special token's string inside a text counts as its library does by default. A
    null text counts as empty, with 0 of both. Every row is counted on its own and keeps its other columns.
    `tokenizer_file` is read by the submitting process and sent to the executors.
    """
    path = Path(tokenizer_file)
    if path.suffix not in ENCODERS or path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{path} is not a {' or '.join(ENCODERS)} tokenizer of at most {MAX_TOKENIZER_BYTES} bytes"
        )
    load = ENCODERS[path.suffix]
    content = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf("long")
    def token_count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load(content.value)
        if _count_batch_tokens(
            encoder, pa.array([PROBE_TEXT])
        ).tolist() != encoder.lengths([encoder.lead + PROBE_TEXT]):
            encoder.cuts = b""
        for texts in batch_by_bytes(columns, batch_bytes):
            yield pa.array(_count_batch_tokens(encoder, texts))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": token_count("text")})


def _count_batch_tokens(encoder: Encoder, texts: pa.Array) -> np.ndarray:
    data, text_offsets = encode_utf8(texts, before=encoder.lead)
    offsets = _piece_offsets(data, text_offsets, encoder)
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    pieces = pc.dictionary_encode(pieces)
    lengths = [
        length
        for batch in batch_by_bytes([pieces.dictionary])
        for length in encoder.lengths(batch.to_pylist())
    ]
    return list_sums(
        np.array(lengths, np.int64)[pieces.indices.to_numpy()],
        np.searchsorted(offsets, text_offsets),
    )


def _piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, encoder: Encoder
) -> np.ndarray:
    """Cut between texts, and before each lone space or line break that has visible characters on both sides."""
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[text_offsets] = True
    is_visible = data > 0x20
    lone = 1 + np.flatnonzero(
        is_visible[:-2] & ~is_visible[1:-1] & is_visible[2:] & ~is_cut[2:-1]
    )
    ending = data[lone - 2].astype(np.uint16) << 8 | data[lone - 1]
    is_cut[
        lone[
            np.isin(data[lone], list(encoder.cuts))
            & ~np.isin(ending, UNICODE_SPACE_SUFFIXES)
        ]
    ] = True
    return np.flatnonzero(is_cut)
