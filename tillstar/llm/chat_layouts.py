"""Normalise JSON training records with different layouts into canonical turns.

A record's fingerprint is a hash of its nested field paths. A corpus has few distinct fingerprints, so each is matched
to a declarative layout once, in a catalogue that also shows which schemas have no matching layout yet.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    lit,
    nullif,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillstar.functions import alias_columns
from tillstar.llm.documents import unpack_rows
from tillstar.operators.relational import join_lookup
from tillstar.scratch import materialize


def _get_string_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


@dataclass(frozen=True)
class Turn:
    """Maps the non-empty `fields`, joined by blank lines, to one turn with a fixed role.

    The first field is required unless `optional` is set.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def required(self) -> list[str]:
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(
                nullif(_get_string_field(record, field), lit(""))
                for field in self.fields
            ),
        )
        turns = array(struct(*alias_columns(role=lit(self.role), text=text)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each element of the array at `field` to a turn. `role` and `text` are field paths within each element."""

    field: str
    role: str
    text: str
    aliases: Sequence[tuple[str, str]] = ()

    def required(self) -> list[str]:
        return [f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role, text = (
                coalesce(_get_string_field(message, field), lit(""))
                for field in (self.role, self.text)
            )
            alias_cases = (
                when(role == alias, canonical) for alias, canonical in self.aliases
            )
            return struct(*alias_columns(role=coalesce(*alias_cases, role), text=text))

        return transform(
            try_variant_get(record, f"$.{self.field}", "array<variant>"), to_turn
        )


Layouts = dict[str, Sequence[Turn | Messages]]

SYSTEM_TURN = Turn("system", ["system"], optional=True)
ROLE_ALIASES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"))
LAYOUTS: Layouts = {
    "messages": [SYSTEM_TURN, Messages("messages", role="role", text="content")],
    "conversations": [
        SYSTEM_TURN,
        Messages("conversations", role="from", text="value", aliases=ROLE_ALIASES),
    ],
    "dialogue": [
        SYSTEM_TURN,
        Messages("dialogue.turns", role="author.role", text="text"),
    ],
    "instruction": [
        SYSTEM_TURN,
        Turn("user", ["instruction", "input"]),
        Turn("assistant", ["output"]),
    ],
    "instruction_with_context": [
        SYSTEM_TURN,
        Turn("user", ["instruction", "context"]),
        Turn("assistant", ["response"]),
    ],
    "completion": [
        SYSTEM_TURN,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion"]),
    ],
    "question": [
        SYSTEM_TURN,
        Turn("user", ["question"]),
        Turn("assistant", ["answer"]),
    ],
}


def layout_catalogue(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return (`fingerprint`, `paths`, `records`, `layout`) for each distinct record schema.

    `layout` is the first layout whose required paths are all present, or null if none matches.
    """
    schema_counts = (
        records.select(_field_paths("record").alias("paths"))
        .groupBy("paths")
        .agg(count("*").alias("records"))
    )
    layout_cases = []
    for name, parts in layouts.items():
        required_paths = lit([path for part in parts for path in part.required()]).cast(
            "array<string>"
        )
        layout_cases.append(
            when(size(array_except(required_paths, "paths")) == 0, name)
        )
    return schema_counts.select(
        xxhash64("paths").alias("fingerprint"),
        "*",
        coalesce(*layout_cases).alias("layout"),
    )


def normalise_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` (structs of `role` and `text`) for each JSON `record`.

    A null role or text becomes ''. Null, malformed or unmatched records get null `layout` and `turns`. Rows are
    converted independently. Existing columns with these names are overwritten; all others are preserved.
    """
    catalogue = materialize(
        layout_catalogue(records, layouts).select("fingerprint", "layout")
    )
    fingerprinted = records.select(
        *alias_columns(row=struct("*"), fingerprint=xxhash64(_field_paths("record")))
    )
    parsed = join_lookup(fingerprinted, catalogue, "fingerprint").withColumn(
        "parsed", try_parse_json("row.record")
    )
    layout = when(isnotnull("parsed"), col("layout"))
    mappings = (
        when(layout == name, concat(*(part.turns(col("parsed")) for part in parts)))
        for name, parts in layouts.items()
    )
    return unpack_rows(
        parsed, fingerprint="fingerprint", layout=layout, turns=coalesce(*mappings)
    )


def _field_paths(json_col: str) -> Column:
    """Return the sorted, distinct JSON leaf paths (e.g. `messages[].role`), ignoring field order and array lengths."""

    def walk(value: object, path: str) -> Iterator[str]:
        if isinstance(value, dict):
            for name, child in value.items():
                yield from walk(child, f"{path}.{name.replace('.', '..')}")
        elif isinstance(value, list):
            for child in value:
                yield from walk(child, f"{path}[]")
        else:
            yield path.removeprefix(".")

    def extract_paths(text: str | None) -> list[bytes]:
        try:
            return sorted(
                {path.encode() for path in walk(json.loads(text or "{}"), "")}
            )
        except (ValueError, RecursionError):
            return []

    @arrow_udf("array<string>")
    def field_paths_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (extract_paths(text.as_py()) for text in texts), pa.list_(pa.string())
        )

    return field_paths_udf.asNondeterministic()(json_col)
