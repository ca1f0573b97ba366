"""Chat template for rendering canonical turns as training text with a loss mask, and parsing them back.

A turn is rendered as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline. Text is escaped by inserting
a backslash after each `<` that is followed by zero or more backslashes and a `|`. This prevents special token
injection, leaves all other text unchanged and is reversible. Roles are percent-encoded.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.functions import alias_columns
from tillstar.llm.arrays import make_list_array, lengths_to_offsets

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"
TRAINED_ROLE = "assistant"

AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_turns(records: DataFrame) -> DataFrame:
    """Render each row's `turns` into `formatted` and `loss_spans`, overwriting existing columns with those names.

    The spans cover exactly the assistant's text, as zero-based, half-open [`start`, `end`) code point ranges. A null
    role or text is rendered as ''. Empty `turns` produce '' and no spans; null `turns` produce nulls.
    """

    def render_segments(turn: Column) -> Column:
        role, text = (coalesce(turn[field], lit("")) for field in ("role", "text"))
        return array(
            concat(lit(TURN_START), url_encode(role), lit("\n")),
            escape(text),
            lit(TURN_END),
        )

    def get_loss_span(turn: Column, index: Column) -> Column:
        end_offsets = col("loss_spans")
        return when(
            turn["role"] == TRAINED_ROLE,
            struct(
                *alias_columns(
                    start=end_offsets[3 * index], end=end_offsets[3 * index + 1]
                )
            ),
        )

    # Stage the segments and their end offsets in the two output columns to avoid overwriting any other column.
    with_segments = records.withColumn(
        "formatted", flatten(transform("turns", render_segments))
    )
    with_offsets = with_segments.withColumn(
        "loss_spans", _prefix_sums(transform("formatted", length))
    )
    spans = array_compact(transform("turns", get_loss_span))
    return with_offsets.withColumns(
        {"formatted": array_join("formatted", ""), "loss_spans": spans}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""
    roles, texts = (
        regexp_extract_all(formatted, lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            *alias_columns(role=url_decode(role), text=unescape(text))
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped, concatenated text covered by `loss_spans`."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substring(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return array_join(transform(loss_spans, extract_span), "")


def audit(formatted: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per `conv_id`, using only `formatted` and `loss_spans`.

    Use these to reconcile the output with its source. `turns_sha256` covers the role and text of every turn, each
    followed by a newline. A long conversation may span several rows, ordered by `part`; these are hashed
    incrementally, without buffering the whole conversation. Unformatted rows do not affect the counts or digests.
    """
    text = coalesce("formatted", lit(""))
    parsed = formatted.select(
        "conv_id",
        "part",
        "loss_spans",
        *alias_columns(text=text, turns=parse_turns(text)),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_text = coalesce(extract_loss_text(col("text"), col("loss_spans")), lit(""))
    audit_cols = alias_columns(
        turns=size("turns"),
        lines=array_join(lines, ""),
        trained=loss_text,
        chars=length("text"),
    )
    by_conversation = parsed.select("conv_id", "part", *audit_cols).repartition(
        "conv_id"
    )
    schema = to_arrow_schema(DataType.fromDDL(AUDIT_SCHEMA))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audit_rows = (
            _compute_audit_row(conv_id, conv_parts)
            for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"])
        )
        for rows in batched(audit_rows, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return by_conversation.sortWithinPartitions("conv_id", "part", "lines").mapInArrow(
        audit_partition, AUDIT_SCHEMA
    )


def _compute_audit_row(conv_id: int | None, parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        turns_hash.update(part["lines"].encode())
        loss_hash.update(part["trained"].encode())
        n_turns = n_turns + part["turns"]
        loss_chars = loss_chars + len(part["trained"])
        formatted_chars = formatted_chars + part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _prefix_sums(array_col: Column) -> Column:
    """Compute each array's prefix sums. Uses a UDF because built-in functions would copy the array once per element."""

    @arrow_udf("array<long>")
    def prefix_sums_udf(arrays: pa.Array) -> pa.Array:
        lengths = arrays.value_lengths().fill_null(0).to_numpy()
        totals = lengths_to_offsets(arrays.flatten().to_numpy())
        return make_list_array(
            totals[1:] - np.repeat(totals[lengths_to_offsets(lengths)[:-1]], lengths),
            lengths,
        )

    return prefix_sums_udf.asNondeterministic()(array_col)
