"""Corpus-level substring deduplication: hash normalised units of text and keep the first occurrence of each.

Units are lines or paragraphs. A passage pasted into the middle of a line shares no such unit with its source, so word
n-grams ("runs") are also used as units. They are selected by taking the minimum hash in a sliding window (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003), which picks the same runs in every copy of a passage, regardless of position.
The words beyond the outermost runs are then compared with those around the first occurrence to find exact boundaries.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tillstar.functions import alias_columns
from tillstar.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_struct_array,
)
from tillstar.llm.documents import (
    DOC_KEY,
    key_order,
    select_with_key,
    pack_rows,
    unpack_rows,
    split_by_key_bitmap,
)
from tillstar.llm.texts import (
    UNSPACED_PATTERN,
    WHITE_SPACE,
    WORD_PATTERN,
    WordBatch,
    apply_text_udf,
)
from tillstar.operators.relational import join_lookup
from tillstar.scratch import materialize, release_shuffles, self_cleaning

# Minimum number of line breaks between two words to start a new unit.
LINE, PARAGRAPH = 1, 2
# Characters per word for estimating word counts: for scripts written without spaces, and the maximum for any script.
UNSPACED_WORD_CHARS, LONG_WORD_CHARS = 2, 10

WORD_REGEX = re.compile(WORD_PATTERN)
UNITS_SCHEMA = (
    "array<struct<digest long, start int, end int, is_run boolean, is_short boolean>>"
)
# An edge is a run's end offset or negated start offset. Its margin holds checksums of the words beyond it, nearest first.
MARGINS_SCHEMA = "array<struct<edge int, margin array<long>>>"
MARGINS_TYPE = pa.list_(pa.struct({"edge": pa.int32(), "margin": pa.list_(pa.int64())}))
REMOVAL_RESULT_SCHEMA = (
    "text string, removed array<struct<start long, end long, words long>>"
)
SPAN_TYPE = pa.struct(dict.fromkeys(["start", "end", "words"], pa.int64()))
REMOVAL_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(SPAN_TYPE)})


@dataclass(frozen=True)
class SubstringDeduplicator:
    """Removes all but the first occurrence of each unit, within and across documents, ignoring case and whitespace.

    Occurrences are ordered by the `rank` column if given, then `doc_id` (nulls last for both), then offset. A line or
    paragraph shorter than `min_words` can repeat by chance, so it is removed only if it occurs at least
    `boilerplate_copies` times. Word counts for text without spaces are estimated from its characters. Runs are
    `run_words` long and sampled densely enough that a duplicate passage of `passage_words` is always removed. The
    removed span extends as far as the text matches the first occurrence of its outermost runs.

    Null text stays null, and fully duplicated text becomes ''. Rows with the same id and text count as one document
    and get the same result. Other columns do not affect the result, and empty input returns no rows.
    """

    unit: int = LINE
    min_words: int = 8
    run_words: int = 32
    passage_words: int = 50
    rank: str | None = None
    boilerplate_copies: int = 10

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the document key, `start`, `end`, `is_run` and `earliest` occurrence of every duplicate unit.

        Only digests and offsets are shuffled. `earliest` uses map-side aggregation, and Spark splits skewed join partitions.
        """
        rank_cols = (
            {}
            if self.rank is None
            else {"unranked": isnull(self.rank), "rank": col(self.rank)}
        )
        units = select_with_key(
            docs,
            *alias_columns(
                **rank_cols, units=apply_text_udf(self._units, UNITS_SCHEMA)
            ),
        )
        units = materialize(units.select(*DOC_KEY, *rank_cols, inline("units")))
        position = struct(*rank_cols, *key_order(), "start", "end")
        units = materialize(
            join_lookup(
                units.drop("is_short"), self._recurring(units), "digest", "left_semi"
            )
        )
        release_shuffles(docs.sparkSession)
        earliest = units.groupBy("digest").agg(F.min(position).alias("earliest"))
        is_earliest = struct(*DOC_KEY, "start") == struct(
            *(f"earliest.{field}" for field in (*DOC_KEY, "start"))
        )
        return (
            join_lookup(units, earliest, "digest")
            .where(~is_earliest)
            .select(*DOC_KEY, "start", "end", "is_run", "earliest")
        )

    def report(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, deduplicated `text`, and the spans `removed` from the original.

        Each span has a `start` and `end` (zero-based code point offsets, end exclusive) and a count of `words`.
        """
        return self._cut(docs.select("doc_id", "text")).select("doc_id", "cut.*")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans from `text`, preserving all rows and columns."""
        return unpack_rows(self._cut(docs), text="cut.text")

    def _recurring(self, units: DataFrame) -> DataFrame:
        """Return digests frequent enough to deduplicate. For short units, duplicate input rows count only once."""
        long_counts = (
            units.where("not is_short").groupBy("digest").count().where("count > 1")
        )
        short_counts = (
            units.where("is_short")
            .select("digest", *DOC_KEY, "start")
            .distinct()
            .groupBy("digest")
            .count()
        )
        return long_counts.union(
            short_counts.where(col("count") >= self.boilerplate_copies)
        ).drop("count")

    def _cut(self, docs: DataFrame) -> DataFrame:
        docs_with_spans = join_lookup(
            pack_rows(docs), self._planned_cuts(docs), DOC_KEY
        )
        release_shuffles(docs.sparkSession)
        return docs_with_spans.withColumn(
            "cut", _remove_spans(col("row.text"), col("spans"), col("margins"))
        )

    @self_cleaning
    def _planned_cuts(self, docs: DataFrame) -> DataFrame:
        """Return the key, `spans` and `margins` of each document with duplicates. Span count is bounded by word count."""
        runs = sort_array(
            collect_set(when(col("is_run"), struct("start", "end", "earliest")))
        )
        duplicates = (
            self.repeats(docs)
            .groupBy(*DOC_KEY)
            .agg(*alias_columns(spans=collect_set(struct("start", "end")), runs=runs))
        )
        duplicates = materialize(
            duplicates.select(
                *DOC_KEY, "spans", _run_boundaries(col("runs")).alias("edges")
            )
        )
        return join_lookup(
            duplicates.drop("edges"), self._earliest_margins(docs, duplicates), DOC_KEY
        )

    def _earliest_margins(self, docs: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Return the document key and `margins`, pairing each of its `edges` with the first occurrence's margin.

        Only source documents are fetched, and each only once, regardless of how many documents duplicate it.
        """
        margin_words = self.passage_words - self.run_words

        @arrow_udf(MARGINS_SCHEMA)
        def compute_margins_udf(texts: pa.Array, edges: pa.Array) -> pa.Array:
            pairs = zip(texts, edges, strict=True)
            return pa.array(
                (
                    _compute_margins(text.as_py(), doc_edges.as_py(), margin_words)
                    for text, doc_edges in pairs
                ),
                MARGINS_TYPE,
            )

        edge_refs = duplicates.select(struct(*DOC_KEY).alias("later"), inline("edges"))
        source_edges = materialize(
            edge_refs.groupBy(*DOC_KEY).agg(collect_set("edge").alias("edges"))
        )
        candidates, _ = split_by_key_bitmap(select_with_key(docs, "text"), source_edges)
        source_margins = join_lookup(candidates, source_edges, DOC_KEY, "inner").select(
            *DOC_KEY, inline(compute_margins_udf("text", "edges"))
        )
        edges_with_margins = join_lookup(
            edge_refs,
            materialize(source_margins.distinct()),
            (*DOC_KEY, "edge"),
            "inner",
        )
        margins = collect_list(struct(col("later_edge").alias("edge"), "margin")).alias(
            "margins"
        )
        return (
            edges_with_margins.select("later.*", "later_edge", "margin")
            .groupBy(*DOC_KEY)
            .agg(margins)
        )

    def _units(self, texts: pa.Array) -> pa.ListArray:
        # Arrow lowercases each code point independently, so code point offsets still match the original text.
        words = WordBatch(pc.utf8_lower(texts))
        newline_counts = np.bincount(
            np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
        )
        newline_counts[words.offsets] = self.unit
        boundaries = np.flatnonzero(newline_counts >= self.unit)
        run_starts = self._chosen_runs(words)
        starts = np.concatenate([boundaries[:-1], run_starts])
        stops = np.concatenate([boundaries[1:], run_starts + self.run_words])
        is_short = np.concatenate(
            [self._are_short(words, boundaries), np.zeros(len(run_starts), bool)]
        )
        order = np.argsort(starts, kind="stable")
        starts, stops, is_short, is_run = (
            starts[order],
            stops[order],
            is_short[order],
            order >= len(boundaries) - 1,
        )

        rows = words.rows[starts]
        continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)
        base, start, end = (
            (byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)).astype(
                np.int32
            )
            for byte_offsets in (
                words.text_starts[rows],
                words.starts[starts],
                words.ends[stops - 1],
            )
        )
        digests = words.span_hashes(starts, stops).view(np.int64)
        units = make_struct_array(
            digest=digests,
            start=start - base,
            end=end - base,
            is_run=is_run,
            is_short=is_short,
        )
        return make_list_array(units, np.bincount(rows, minlength=len(texts)))

    def _are_short(self, words: WordBatch, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the units between consecutive `boundaries` with an estimated length below `min_words`."""
        word_counts = np.diff(boundaries)
        short_idx = np.flatnonzero(word_counts < self.min_words)
        starts = words.starts[boundaries[short_idx]]
        lengths = words.ends[boundaries[short_idx + 1] - 1] - starts
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(lengths), words.data[concat_ranges(starts, lengths)]),
        )
        lines = pa.LargeStringArray.from_buffers(len(short_idx), *buffers)
        unspaced_words = (
            pc.count_substring_regex(lines, UNSPACED_PATTERN).to_numpy()
            // UNSPACED_WORD_CHARS
        )
        word_counts[short_idx] = np.maximum(
            word_counts[short_idx] + unspaced_words,
            pc.utf8_length(lines).to_numpy() // LONG_WORD_CHARS,
        )
        return word_counts < self.min_words

    def _chosen_runs(self, words: WordBatch) -> np.ndarray:
        """Return the starting word index of the minimum-hash run in each window of `passage_words` (winnowing)."""
        starts = np.arange(max(len(words.starts) - self.run_words + 1, 0))
        window_min = words.span_hashes(
            starts, starts + self.run_words
        ) << 32 | starts.view(np.uint64)
        covered = 1
        runs_per_window = self.passage_words - self.run_words + 1
        while step := min(covered, runs_per_window - covered):
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        selected = (
            window_min[words.window_starts(self.passage_words)] & 0xFFFFFFFF
        ).view(np.int64)
        return selected[run_offsets(selected)[:-1]]


def _run_boundaries(runs: Column) -> Column:
    """Return both ends of each group of overlapping `runs` as `later_edge`, with the first occurrence's key and `edge`."""

    def build_edges(boundary_runs: Column, side: str, sign: int) -> Column:
        def build_edge(run: Column) -> Column:
            key = {field: run["earliest"][field] for field in DOC_KEY}
            return struct(
                *alias_columns(
                    later_edge=sign * run[side],
                    **key,
                    edge=sign * run["earliest"][side],
                )
            )

        return transform(boundary_runs, build_edge)

    first_runs = F.filter(
        runs, lambda run, i: coalesce(get(runs, i - 1)["end"] < run["start"], lit(True))
    )
    last_runs = F.filter(
        runs, lambda run, i: coalesce(run["end"] < get(runs, i + 1)["start"], lit(True))
    )
    edges = concat(
        build_edges(first_runs, "start", -1), build_edges(last_runs, "end", 1)
    )
    return F.filter(edges, lambda x: (x["later_edge"] != 0) & (x["edge"] != 0))


def _iter_margin_words(
    text: str, edges: list[int]
) -> Iterator[Iterator[tuple[int, int]]]:
    """For each edge, yield an iterator of (checksum, distance to the word's far end), scanning words outwards."""
    reversed_text = text[::-1]
    for edge in edges:
        words = (
            WORD_REGEX.finditer(text, edge)
            if edge > 0
            else WORD_REGEX.finditer(reversed_text, len(text) + edge)
        )
        yield (
            (crc32(word[0].casefold().encode()), word.end() - word.pos)
            for word in words
        )


def _compute_margins(
    text: str, edges: list[int], margin_words: int
) -> list[tuple[int, list[int]]]:
    edge_words = zip(edges, _iter_margin_words(text, edges), strict=True)
    return [
        (edge, [checksum for checksum, _ in islice(words, margin_words)])
        for edge, words in edge_words
    ]


def _matching_margin_spans(text: str, margins: list[dict]) -> Iterator[tuple[int, int]]:
    """Yield the span beyond each edge, if any, over which the text's words match the given margin."""
    edges = [entry["edge"] for entry in margins]
    for edge, entry, words in zip(
        edges, margins, _iter_margin_words(text, edges), strict=True
    ):
        match_length = 0
        for expected, (checksum, distance) in zip(entry["margin"], words, strict=False):
            if checksum != expected:
                break
            match_length = distance
        if match_length:
            yield (
                (edge, edge + match_length)
                if edge > 0
                else (-edge - match_length, -edge)
            )


def _remove_spans(text: Column, spans: Column, margins: Column) -> Column:
    def process_doc(
        text: str, units: pa.StructArray, margins: list[dict] | None
    ) -> dict:
        unit_spans = zip(
            units.field("start").tolist(), units.field("end").tolist(), strict=True
        )
        return _remove_units_from_text(
            text, [*unit_spans, *_matching_margin_spans(text, margins or [])]
        )

    @arrow_udf(REMOVAL_RESULT_SCHEMA)
    def remove_spans_udf(
        texts: pa.Array, spans: pa.Array, margins: pa.Array
    ) -> pa.Array:
        has_spans = spans.is_valid()
        rows = zip(
            texts.filter(has_spans),
            spans.filter(has_spans),
            margins.filter(has_spans),
            strict=True,
        )
        results = pa.array(
            (
                process_doc(text.as_py(), doc_spans.values, doc_margins.as_py())
                for text, doc_spans, doc_margins in rows
            ),
            REMOVAL_RESULT_TYPE,
        )
        counts = np.zeros(len(texts), np.int64)
        counts[has_spans.to_numpy(zero_copy_only=False)] = results.field(
            "removed"
        ).value_lengths()
        remaining = pc.replace_with_mask(
            texts, has_spans, results.field("text").cast(texts.type)
        )
        return make_struct_array(
            text=remaining,
            removed=make_list_array(results.field("removed").flatten(), counts),
        )

    return remove_spans_udf.asNondeterministic()(text, spans, margins)


def _remove_units_from_text(text: str, units: list[tuple[int, int]]) -> dict:
    """Merge overlapping or whitespace-separated units, then remove each span along with the whitespace on one side."""
    spans: list[list[int]] = []
    for start, end in sorted(units):
        if spans and not text[spans[-1][1] : start].strip(WHITE_SPACE):
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])

    kept_parts, removed, cursor = [], [], 0
    for (start, end), (next_start, _) in zip(
        spans, [*spans[1:], (len(text), None)], strict=True
    ):
        padded_start = cursor + len(text[cursor:start].rstrip(WHITE_SPACE))
        padded_end = next_start - len(text[end:next_start].lstrip(WHITE_SPACE))
        # Keep the side with more line breaks so that the surrounding lines are not merged.
        keep_leading = text.count("\n", padded_start, start) >= text.count(
            "\n", end, padded_end
        )
        at_boundary = padded_start == 0 or padded_end == len(text)
        start, end = (
            (padded_start, padded_end)
            if at_boundary
            else (start, padded_end) if keep_leading else (padded_start, end)
        )
        kept_parts.append(text[cursor:start])
        removed.append((start, end, len(text[start:end].encode().split())))
        cursor = end
    return {"text": "".join(kept_parts) + text[cursor:], "removed": removed}
