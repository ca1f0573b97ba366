"""Detect exact and approximate occurrences of benchmark items in documents.

By the q-gram lemma, a passage of m characters that occurs with k edits shares at least m + 1 - q(k + 1) of its q-grams
with the text, all on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of diagonals, and
only the bands that reach this threshold are aligned (Rasmussen, Stoye and Myers, "Efficient q-Gram Filters for Finding
All Epsilon-Matches over a Given Length", 2006). The same bound is applied to every sliding window of an item, so
excerpts are detected at any offset. The filter has no false negatives, and the texts are not shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillstar.functions import alias_columns
from tillstar.llm.arrays import (
    balanced_slices,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    row_hashes,
    run_offsets,
    make_struct_array,
)
from tillstar.llm.documents import (
    DOC_KEY,
    select_with_key,
    pack_rows,
    split_by_key_bitmap,
)
from tillstar.llm.texts import (
    UNSPACED_PATTERN,
    broadcast_model,
    apply_text_udf,
    encode_utf8,
)
from tillstar.operators.relational import join_lookup, union_all
from tillstar.scratch import materialize, materialize_and_measure

MULTIPLIER = np.uint32(2654435761)
# Batch size limits for counting q-gram hits and for aligning bands.
HITS_AT_ONCE = 1 << 20
BANDS_AT_ONCE = 1 << 11

PASSAGES = "array<struct<item_start long, passage string, with_overhang string, is_short boolean>>"
MATCHES = (
    "array<struct<passage_id long, skipped long, start long, end long, edits long>>"
)


@dataclass(frozen=True)
class Decontaminator:
    """Searches full document texts for `benchmark` items (`item_id`, `text`), normalising case and whitespace.

    An item has leaked if any of its windows of `window_chars` matches, at any offset, or if one of its passages does.
    Items of at least twice `passage_chars` are split into passages of at least `passage_chars`; shorter items form a
    single passage. A window or passage matches if its edit distance (insertions, deletions and substitutions) is at
    most `edit_percent` of its length. If a full item matches, at least one of its passages does too. Items are
    broadcast in blocks of about `block_chars`, with one scan of the documents per block.

    Items shorter than `min_chars` must match exactly, and start and end on word boundaries. In scripts written
    without spaces, every position counts as a word boundary. Null and blank items never match.

    Null and empty documents are clean, as are all documents if the benchmark is empty. Duplicate rows get the same
    result, null ids are reported as null, and extra columns in either table are ignored.
    """

    benchmark: DataFrame
    edit_percent: int = 10
    gram_chars: int = 8
    passage_chars: int = 100
    min_chars: int = 30
    block_chars: int = 2_000_000
    window_chars: int = 50

    def leaks(self, docs: DataFrame) -> DataFrame:
        """Return the match with the fewest edits for each passage and document, breaking ties by earliest position.

        If the full passage does not match, the best window starting in it is reported instead, extended for as long as
        the text exactly matches the passage and its overhang (the remainder of the passage's last window).

        Columns: the document key, `item_id`, `item_start` (offset of the match in the normalised item), `start` and
        `end` (zero-based code point offsets in the original text, end exclusive) and `edits`.
        """
        passages, metrics = materialize_and_measure(
            self._passages(), chars=F.sum(length("with_overhang"))
        )
        num_blocks = max(1, math.ceil((metrics["chars"] or 0) / self.block_chars))
        unique_passages = passages.drop("item_id", "item_start").distinct()
        matches = union_all(
            self._search(
                docs,
                unique_passages.where(
                    pmod("passage_id", lit(num_blocks)) == block
                ).toArrow(),
            )
            for block in range(num_blocks)
        )
        leaks = materialize(matches).join(passages, "passage_id")
        item_start = (col("item_start") + col("skipped")).alias("item_start")
        return leaks.select(
            *DOC_KEY, "item_id", item_start, "start", "end", "edits"
        ).distinct()

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `contaminated`, `n_items` and `leaks` (at most one entry per passage) for each row."""
        leaks = sort_array(
            collect_list(struct("start", "end", "item_id", "item_start", "edits"))
        )
        leaks_by_doc = self.leaks(docs).groupBy(*DOC_KEY).agg(leaks.alias("leaks"))
        leaks = coalesce("leaks", array())
        num_items = F.size(array_distinct(leaks["item_id"])).cast("long")
        result_cols = alias_columns(
            contaminated=isnotnull("leaks"), n_items=num_items, leaks=leaks
        )
        return join_lookup(select_with_key(docs), leaks_by_doc, DOC_KEY).select(
            "doc_id", *result_cols
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows with all their columns."""
        contaminated_keys = materialize(self.leaks(docs).select(*DOC_KEY).distinct())
        candidates, clean = split_by_key_bitmap(pack_rows(docs), contaminated_keys)
        return clean.union(
            join_lookup(candidates, contaminated_keys, DOC_KEY, "left_anti")
        ).select("row.*")

    def _passages(self) -> DataFrame:
        passage_chars = self.passage_chars
        min_chars = self.min_chars
        overhang = self.window_chars - 1

        def split_items(items: pa.Array) -> pa.Array:
            normalised = _NormalisedTexts(items)
            lengths = np.diff(normalised.offsets) - 1
            counts = np.where(lengths > 0, np.maximum(lengths // passage_chars, 1), 0)
            item_idx = parent_indices(counts)
            passage_idx = concat_ranges(np.zeros_like(counts), counts)
            starts, stops = (
                lengths[item_idx] * i // counts[item_idx]
                for i in (passage_idx, passage_idx + 1)
            )
            text = normalised.chars.tobytes().decode("utf-32-le")
            base = normalised.offsets[item_idx]
            passages, with_overhang = (
                pa.array(
                    [
                        text[start:end]
                        for start, end in zip(base + starts, base + ends, strict=True)
                    ],
                    pa.string(),
                )
                for ends in (stops, np.minimum(stops + overhang, lengths[item_idx]))
            )
            is_short = lengths[item_idx] < min_chars
            structs = make_struct_array(
                item_start=starts,
                passage=passages,
                with_overhang=with_overhang,
                is_short=is_short,
            )
            return make_list_array(structs, counts)

        passages = inline(apply_text_udf(split_items, PASSAGES))
        passage_id = xxhash64("passage", "with_overhang", "is_short")
        return (
            self.benchmark.select("item_id", passages)
            .distinct()
            .withColumn("passage_id", passage_id)
        )

    def _search(self, docs: DataFrame, block: pa.Table) -> DataFrame:
        lengths = pc.utf8_length(block["passage"]).to_numpy().astype(np.int64)
        is_short = block["is_short"].to_numpy()
        budgets = np.where(is_short, 0, lengths * self.edit_percent // 100)
        # Short passages need a smaller q for the lemma to guarantee at least one shared q-gram.
        gram_sizes = np.minimum(self.gram_chars, lengths // (budgets + 1))
        indexes = []
        for q, short in sorted(
            set(zip(gram_sizes.tolist(), is_short.tolist(), strict=True))
        ):
            mask = (gram_sizes == q) & (is_short == short)
            indexes.append(
                (_WholeWordIndex if short else _QGramIndex)(
                    block.filter(mask), budgets[mask], q
                )
            )
        broadcast_indexes = broadcast_model(
            docs.sparkSession, (indexes, self._window_index(block))
        )
        matches = apply_text_udf(
            lambda texts: _best_matches(
                _NormalisedTexts(texts), *broadcast_indexes.value
            ),
            MATCHES,
        )
        return select_with_key(docs, matches.alias("matches")).select(
            *DOC_KEY, inline("matches")
        )

    def _window_index(self, block: pa.Table) -> "_WindowIndex | None":
        has_window = pc.greater_equal(
            pc.utf8_length(block["with_overhang"]), self.window_chars
        )
        block = block.filter(pc.and_not(has_window, block["is_short"]))
        block = pa.table(
            {"passage_id": block["passage_id"], "passage": block["with_overhang"]}
        )
        budget = self.window_chars * self.edit_percent // 100
        # Keep q small enough to guarantee q shared q-grams, since a single shared word would meet a lower threshold.
        q = min(self.gram_chars, (self.window_chars + 1) // (budget + 2))
        return _WindowIndex(block, self.window_chars, budget, q) if len(block) else None


def _code_points(texts: pa.Array, after: str = "") -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(
        str(encode_utf8(texts, after=after)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return chars, lengths_to_offsets(pc.utf8_length(texts).to_numpy() + len(after))


class _NormalisedTexts:
    """Texts as lower-case code points with one space after each word, plus a mapping to their original positions."""

    def __init__(self, texts: pa.Array):
        chars, self.original_offsets = _code_points(pc.utf8_lower(texts), after=" ")
        keep_mask = chars > 0x20
        keep_mask[1:] |= chars[:-1] > 0x20
        self.origins = np.flatnonzero(keep_mask)
        self.chars = np.maximum(chars[self.origins], 0x20)
        self.offsets = np.searchsorted(self.origins, self.original_offsets)


class _QGramIndex:
    """Hash index of passage q-grams. Collisions can only increase hit counts, so they cause no false negatives."""

    def __init__(self, passages: pa.Table, budgets: np.ndarray, q: int):
        self.ids = passages["passage_id"].to_numpy()
        self.budgets = budgets
        self.q = q
        self.chars, self.offsets = _code_points(passages["passage"].combine_chunks())
        self.lengths = np.diff(self.offsets)
        self.needed = self.lengths + 1 - q * (budgets + 1)
        self.most_edits = int(budgets.max())
        # A band is two adjacent bins of diagonals, so all diagonals of a match fall within one band.
        self.bin_width = self.most_edits + 1
        # Strict upper bound on the span of a match.
        self.reach = int(self.lengths.max()) + 2 * self.bin_width

        counts = self.lengths - q + 1
        positions = concat_ranges(self.offsets[:-1], counts)
        passage_idx = parent_indices(counts)
        self.bucket_bits = min(23, len(positions).bit_length() + 5)
        buckets = self._buckets(self.chars)[positions]
        order = np.argsort(buckets, kind="stable")
        self.bucket_offsets = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self.bucket_bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.bucket_offsets) > 0
        self.gram_passages = passage_idx[order].astype(np.int32)
        self.gram_places = (positions - self.offsets[passage_idx])[order].astype(
            np.int32
        )

    def matches(self, texts: _NormalisedTexts) -> Iterator[np.ndarray]:
        """Yield batches of (text index, passage id, edits, end, start, skipped), with positions in `texts.chars`.

        `skipped` is the offset of the match within the passage.
        """
        for bands, _ in self.bands(texts):
            yield from self._align(
                texts,
                np.column_stack([bands, np.zeros(len(bands), np.int64)]),
                self.lengths,
            )

    def bands(self, texts: _NormalisedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (text index, passage index, lowest diagonal) for bands that meet the q-gram threshold.

        Each batch comes with a boolean mask of the shared q-grams, indexed by band and position in the passage.
        """
        buckets = self._buckets(texts.chars)
        positions = np.flatnonzero(self.is_used[buckets])
        buckets = buckets[positions]
        bucket_starts = self.bucket_offsets[buckets]
        counts = self.bucket_offsets[buckets + 1] - bucket_starts
        # Add a gap between texts so that no band contains q-grams from more than one text.
        shifts = 2 * self.reach * np.arange(1, len(texts.offsets) + 1)
        shifted_pos = positions + np.repeat(
            shifts[:-1], np.diff(np.searchsorted(positions, texts.offsets))
        )
        num_bins = (len(texts.chars) + shifts[-1]) // self.bin_width + 2
        pos_bits = self.reach.bit_length()

        for chunk in balanced_slices(counts, HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + self.reach),
            )
            grams = concat_ranges(bucket_starts[chunk], counts[chunk])
            gram_pos = self.gram_places[grams]
            diagonals = np.repeat(shifted_pos[chunk], counts[chunk]) - gram_pos
            hit_keys = np.sort(
                (self.gram_passages[grams] * num_bins + diagonals // self.bin_width)
                << pos_bits
                | gram_pos
            )
            bin_keys = hit_keys >> pos_bits
            runs = run_offsets(bin_keys)
            bin_keys = bin_keys[runs[:-1]]
            hits = np.diff(runs)
            hits[:-1] += np.where(np.diff(bin_keys) == 1, hits[1:], 0)
            candidates = np.flatnonzero(hits >= self.needed[bin_keys // num_bins])
            for batch in _iter_band_batches(candidates):
                passages, min_bins = np.divmod(bin_keys[batch], num_bins)
                min_diagonals = min_bins * self.bin_width
                rows = (
                    np.searchsorted(
                        texts.offsets + shifts - self.reach, min_diagonals, "right"
                    )
                    - 1
                )
                is_shared = np.zeros((len(batch), self.reach), bool)
                is_shared[
                    parent_indices(hits[batch]),
                    hit_keys[concat_ranges(runs[batch], hits[batch])] % (1 << pos_bits),
                ] = True
                yield np.column_stack(
                    [rows, passages, min_diagonals - shifts[rows]]
                ), is_shared

    def _align(
        self, texts: _NormalisedTexts, bands: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Compute banded semi-global edit distance, one passage character at a time, vectorised across bands.

        The fourth column of `bands` is the start offset in the passage, and `lengths` is the number of characters to
        align per passage. A match passes through the band's first bin and deviates from it by at most its edit budget.
        Each dynamic programming cell stores `edits * width + the start column of its path`.
        """
        width = self.bin_width + 2 * self.most_edits
        columns = np.arange(width, dtype=np.int32)
        cells = np.tile(columns, (len(bands), 1))
        for prefix_len in range(1, int(lengths.max()) + 1):
            rows, passages, min_diagonals, skipped = bands.T
            text_start = texts.offsets[rows]
            text_end = texts.offsets[rows + 1] - 1
            origin = min_diagonals + skipped - self.most_edits
            pos = (origin + prefix_len - 1)[:, None] + columns
            expected = self.chars[
                self.offsets[passages] + skipped + prefix_len - 1, None
            ]
            mismatch = (
                (texts.chars.take(pos, mode="clip") != expected)
                | (pos < text_start[:, None])
                | (pos >= text_end[:, None])
            )
            prev_cells = cells
            cells = cells + mismatch * np.int32(width)
            np.minimum(cells[:, :-1], prev_cells[:, 1:] + width, out=cells[:, :-1])
            cells = (
                np.minimum.accumulate(cells - columns * width, axis=1) + columns * width
            )

            edits, start_col = np.divmod(cells.min(axis=1), width)
            in_budget = edits <= self.budgets[passages]
            is_done = lengths[passages] == prefix_len
            if (in_budget & is_done).any():
                ends = np.minimum(origin + prefix_len + cells.argmin(axis=1), text_end)
                starts = np.maximum(origin + start_col, text_start)
                yield np.column_stack(
                    [rows, self.ids[passages], edits, ends, starts, skipped]
                )[in_budget & is_done]
            bands = bands[in_budget & ~is_done]
            cells = cells[in_budget & ~is_done]
            if not len(bands):
                return

    def _buckets(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(chars) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= MULTIPLIER
        return hashes >> (32 - self.bucket_bits)


class _WholeWordIndex(_QGramIndex):
    """Finds exact passage matches that start and end on word boundaries."""

    def matches(self, texts: _NormalisedTexts) -> Iterator[np.ndarray]:
        for batch in super().matches(texts):
            ends, starts = batch[:, 3], batch[:, 4]
            yield batch[~(_splits_word(texts, starts) | _splits_word(texts, ends))]


class _WindowIndex(_QGramIndex):
    """Matches every sliding window of `size` characters in the passages, storing and looking up each q-gram once."""

    def __init__(self, passages: pa.Table, size: int, budget: int, q: int):
        super().__init__(
            passages.sort_by("passage_id"), np.full(len(passages), budget), q
        )
        self.size = size
        self.needed = np.full(len(passages), size + 1 - q * (budget + 1))

    def excerpts(self, texts: _NormalisedTexts, full_matches: np.ndarray) -> np.ndarray:
        """Return the best window match, extended both ways, for each (text, passage) pair not in `full_matches`."""
        return self._widened(
            texts,
            _select_min_edit_matches(
                self._windows(texts, row_hashes(full_matches[:, :2].T))
            ),
        )

    def _windows(
        self, texts: _NormalisedTexts, settled: np.ndarray
    ) -> Iterator[np.ndarray]:
        num_grams = self.size - self.q + 1
        sizes = np.full(len(self.ids), self.size)
        for bands, is_shared in self.bands(texts):
            is_unmatched = ~np.isin(
                row_hashes(np.stack([bands[:, 0], self.ids[bands[:, 1]]])), settled
            )
            bands = bands[is_unmatched]
            cum_hits = np.pad(is_shared[is_unmatched], ((0, 0), (1, 0))).cumsum(axis=1)
            band, skipped = np.nonzero(
                cum_hits[:, num_grams:] - cum_hits[:, :-num_grams]
                >= self.needed[bands[:, 1], None]
            )
            windows = np.column_stack([bands[band], skipped])[
                skipped + self.size <= self.lengths[bands[band, 1]]
            ]
            for batch in _iter_band_batches(windows):
                yield from self._align(texts, batch, sizes)

    def _widened(self, texts: _NormalisedTexts, matches: np.ndarray) -> np.ndarray:
        rows, ids, edits, ends, starts, skipped = matches.T
        passages = np.searchsorted(self.ids, ids)

        def count_equal_chars(
            text_pos: np.ndarray, passage_pos: np.ndarray, limits: np.ndarray, step: int
        ) -> np.ndarray:
            counts = np.zeros_like(limits)
            active = np.arange(len(limits))
            while len(active := active[counts[active] < limits[active]]):
                offset = step * counts[active]
                active = active[
                    texts.chars[text_pos[active] + offset]
                    == self.chars[passage_pos[active] + offset]
                ]
                counts[active] += 1
            return counts

        window_start = self.offsets[passages] + skipped
        suffix_len = self.lengths[passages] - skipped - self.size
        left = count_equal_chars(
            starts - 1,
            window_start - 1,
            np.minimum(starts - texts.offsets[rows], skipped),
            -1,
        )
        right = count_equal_chars(
            ends,
            window_start + self.size,
            np.minimum(texts.offsets[rows + 1] - 1 - ends, suffix_len),
            1,
        )
        return np.column_stack(
            [rows, ids, edits, ends + right, starts - left, skipped - left]
        )


def _splits_word(texts: _NormalisedTexts, positions: np.ndarray) -> np.ndarray:
    """Check whether the characters before and at each position are in one word. Position 0 wraps to the final space."""
    chars = pa.array(
        list(
            texts.chars[np.stack([positions - 1, positions])]
            .tobytes()
            .decode("utf-32-le")
        ),
        pa.string(),
    )
    is_word_char, is_unspaced = (
        pc.match_substring_regex(chars, regex)
        for regex in (r"[\pL\pM\pN]", UNSPACED_PATTERN)
    )
    return (
        pc.and_not(is_word_char, is_unspaced)
        .to_numpy(zero_copy_only=False)
        .reshape(2, -1)
        .all(axis=0)
    )


def _iter_band_batches(bands: np.ndarray) -> Iterator[np.ndarray]:
    return (
        bands[start : start + BANDS_AT_ONCE]
        for start in range(0, len(bands), BANDS_AT_ONCE)
    )


def _select_min_edit_matches(batches: Iterable[np.ndarray]) -> np.ndarray:
    """Return the earliest match with the fewest edits for each (text, passage) pair, sorted by that pair."""
    best = np.empty((0, 6), np.int64)
    for matches in batches:
        best = np.concatenate([best, matches])
        rows, passage_ids, edits, ends, starts, skipped = best.T
        best = best[np.lexsort([skipped, ends, starts, edits, passage_ids, rows])]
        best = best[np.diff(best[:, :2], axis=0, prepend=-1).any(axis=1)]
    return best


def _best_matches(
    texts: _NormalisedTexts,
    indexes: list[_QGramIndex],
    window_index: _WindowIndex | None,
) -> pa.ListArray:
    best = _select_min_edit_matches(
        batch for index in indexes for batch in index.matches(texts)
    )
    if window_index is not None:
        best = _select_min_edit_matches([best, window_index.excerpts(texts, best)])
    rows, passage_ids, edits, ends, starts, skipped = best.T
    base = texts.original_offsets[rows]
    start = texts.origins[starts] - base
    end = texts.origins[ends - 1] + 1 - base
    matches = make_struct_array(
        passage_id=passage_ids, skipped=skipped, start=start, end=end, edits=edits
    )
    return make_list_array(matches, np.bincount(rows, minlength=len(texts.offsets) - 1))
