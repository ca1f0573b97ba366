"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are deduplicated first. The chosen-path join then generates candidate
neighbourhoods from MinHash sketches alone. Only candidate texts are fetched again, to verify each edge on the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillstar.functions import alias_columns
from tillstar.llm.arrays import (
    list_sums,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    make_struct_array,
    union_groups,
)
from tillstar.llm.chosen_path import LINKS, ChosenPathForest
from tillstar.llm.documents import (
    DOC_KEY,
    key_order,
    select_with_key,
    pack_rows,
    split_by_key_bitmap,
)
from tillstar.llm.texts import WordBatch, apply_text_udf
from tillstar.operators.components import connected_components
from tillstar.operators.relational import join_lookup
from tillstar.scratch import materialize, materialize_and_measure, self_cleaning

SKETCH = "set_id long, n_shingles long, roots array<long>, signature binary"
# Fixed overhead added to each document's text size, which bounds the number of documents per block.
DOCUMENT_BYTES = 1000
# Counting a neighbourhood's shingles costs about as much as comparing it with this many blocks.
FEW_BLOCKS = 2


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose `shingle_words`-word shingle sets have Jaccard similarity of at least `forest.threshold`.

    ASCII letters are lower-cased. A text shorter than a shingle counts as one shingle; a text that is null or has no
    words has an empty set and matches nothing. Rows are compared by text regardless of id, so duplicate rows end up in
    the same group. Other columns are ignored, and empty input produces no rows. No task verifies more than about twice
    `block_bytes` of text at once.
    """

    forest: ChosenPathForest = ChosenPathForest()
    shingle_words: int = 5
    block_bytes: int = 3_000_000

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

        `component_id` is the lowest id in the row's connected component, and `kept` is true if that is the row's own id.
        Null ids sort last, so `component_id` is null only if no row in the group has an id.
        """
        rows = self._grouped(docs)
        min_ids = (
            rows.where("group is not null")
            .groupBy("group")
            .agg(F.min("doc_id").alias("lowest"))
        )
        component = coalesce("lowest", "doc_id")
        result_columns = alias_columns(
            component_id=component, kept=component.eqNullSafe(col("doc_id"))
        )
        return join_lookup(rows, min_ids, "group").select(
            "doc_id", "n_shingles", *result_columns
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the row with the lowest id in each group, with all its columns. Duplicate rows are reduced to one."""
        key_counts = self._grouped(docs).groupBy("group", *DOC_KEY).count()
        min_keys = (
            key_counts.where("group is not null")
            .groupBy("group")
            .agg(F.min(struct(*key_order())).alias("first"))
        )
        is_canonical = coalesce(struct(*key_order()) == col("first"), lit(True))
        flagged = join_lookup(key_counts, min_keys, "group").withColumn(
            "stays", is_canonical
        )
        duplicate_keys = materialize(
            flagged.where("not stays or count > 1").select(*DOC_KEY, "stays")
        )

        candidates, unaffected = split_by_key_bitmap(pack_rows(docs), duplicate_keys)
        candidates = join_lookup(candidates, duplicate_keys, DOC_KEY).where(
            "stays is not false"
        )
        deduplicated = candidates.groupBy(*DOC_KEY).agg(
            min_by("row", col("row").cast("string")).alias("row")
        )
        return unaffected.union(deduplicated).select("row.*")

    @self_cleaning
    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, `n_shingles` and `group`, which is null for an empty shingle set."""
        sketches = materialize(
            select_with_key(
                docs, apply_text_udf(self._sketch, SKETCH).alias("sketch")
            ).select(*DOC_KEY, "sketch.*")
        )
        representative = first(
            struct(*DOC_KEY, "n_shingles", "roots", "signature")
        ).alias("example")
        distinct_sets = materialize(
            sketches.where("n_shingles > 0")
            .groupBy("set_id")
            .agg(representative)
            .select("set_id", "example.*")
        )
        candidates = materialize(
            self.forest.neighbourhoods(distinct_sets).join(
                distinct_sets.drop("roots", "signature"), "set_id"
            )
        )
        prefiltered, _ = split_by_key_bitmap(select_with_key(docs, "text"), candidates)
        texts = join_lookup(prefiltered, candidates, DOC_KEY, "inner").drop(*DOC_KEY)
        components = self._confirmed(materialize(texts.dropDuplicates(["set_id"])))
        group = when(col("n_shingles") > 0, coalesce("component", "set_id")).alias(
            "group"
        )
        return join_lookup(sketches, components, "set_id").select(
            *DOC_KEY, "n_shingles", group
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Verify candidates by exact similarity within each neighbourhood and return (`set_id`, `component`).

        Each neighbourhood is split into blocks, and each block is compared with itself and the first block. This pass
        is linear and marks the members of the largest component as settled: pairs of settled members can be skipped.
        If many unsettled members remain, they are pruned by shared shingle counts. Only the rest are then compared
        with every block.
        """
        first_pass, max_blocks = self._in_blocks(
            candidates.withColumn("is_settled", lit(False))
        )
        components = self._components(_in_tiles(first_pass, open_blocks=lit(1)))
        if max_blocks <= 2:
            return components

        members = join_lookup(
            first_pass.where("blocks > 2").select(candidates.columns),
            components,
            "set_id",
        )
        component_sizes = (
            members.where("component is not null")
            .groupBy("neighbourhood", "component")
            .count()
        )
        largest = component_sizes.groupBy("neighbourhood").agg(
            expr("max_by(component, (count, component)) AS largest")
        )
        is_settled = coalesce(col("component") == col("largest"), lit(False))
        members = join_lookup(members, largest, "neighbourhood").withColumn(
            "is_settled", is_settled
        )
        pruned = self._narrowed(
            materialize(members.withColumn("weight", self._weight()).drop("text")),
            candidates,
        )
        second_pass, _ = self._in_blocks(
            join_lookup(candidates.select("set_id", "text"), pruned, "set_id", "inner")
        )
        return self._components(
            _in_tiles(second_pass, col("open_blocks")), known=components
        )

    def _narrowed(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members that cannot match and mark as many as possible `is_settled`, without losing any edge.

        Pages built from one template are similar but not duplicates, so no component settles them. However, an
        intersection contains only shingles that a set shares with another set, and their count bounds the size of the
        sets it can match. A set with too few to match the neighbourhood's smallest set has no edges. Sets with too few
        to match a set of their own size have no edges among themselves, so they replace the largest component as the
        settled members wherever their total weight is greater.
        """

        def sum_weight_where(condition: Column) -> Column:
            return F.sum(when(condition, col("weight")).otherwise(0))

        def can_match(size_column: str) -> Column:
            numerator, denominator = self._threshold_ratio()
            shared_count = col("n_shingles") - coalesce("private", lit(0))
            return shared_count * (numerator + denominator) >= numerator * (
                col("n_shingles") + col(size_column)
            )

        is_settled = col("is_settled")
        has_low_overlap = ~can_match("n_shingles")
        neighbourhood_stats = members.groupBy("neighbourhood").agg(
            *alias_columns(
                open=sum_weight_where(~is_settled), smallest=F.min("n_shingles")
            )
        )
        neighbourhood_stats, metrics = materialize_and_measure(
            neighbourhood_stats.where(col("open") > FEW_BLOCKS), crowds=count("*")
        )
        if not metrics["crowds"]:
            return members

        unshared_counts = self._private_counts(
            join_lookup(texts, neighbourhood_stats, "neighbourhood", "left_semi")
        )
        with_counts = join_lookup(
            join_lookup(members, neighbourhood_stats, "neighbourhood"),
            unshared_counts,
            "set_id",
        )
        candidates = materialize(
            with_counts.where(isnull("smallest") | can_match("smallest"))
        )
        strategies = candidates.groupBy("neighbourhood").agg(
            (sum_weight_where(has_low_overlap) > sum_weight_where(is_settled)).alias(
                "by_counts"
            )
        )
        new_is_settled = when(col("by_counts"), has_low_overlap).otherwise(is_settled)
        return materialize(
            join_lookup(candidates, strategies, "neighbourhood").withColumn(
                "is_settled", new_is_settled
            )
        )

    def _private_counts(self, members: DataFrame) -> DataFrame:
        """Return (`set_id`, `private`): the count of shingles unique to each set in its neighbourhood, omitting zeros."""

        def extract_shingles(texts: pa.Array) -> pa.ListArray:
            shingles, offsets = self._shingle_sets(texts)
            return make_list_array(shingles.view(np.int64), np.diff(offsets))

        sets = members.select(
            "neighbourhood",
            "set_id",
            apply_text_udf(extract_shingles, "array<long>").alias("shingles"),
        )
        shingles = sets.select(
            "neighbourhood", "set_id", explode("shingles").alias("shingle")
        )
        doc_freqs = shingles.groupBy("neighbourhood", "shingle").agg(
            *alias_columns(holders=count("*"), set_id=F.min("set_id"))
        )
        return (
            doc_freqs.where("holders = 1")
            .groupBy("set_id")
            .agg(count("*").alias("private"))
        )

    def _weight(self) -> Column:
        """Return the fraction of a block that a member occupies."""
        return least((octet_length("text") + DOCUMENT_BYTES) / self.block_bytes, lit(1))

    def _threshold_ratio(self) -> tuple[int, int]:
        return (
            Fraction(str(self.forest.threshold)).limit_denominator().as_integer_ratio()
        )

    def _in_blocks(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Assign each member a `block` out of `blocks`, and return the members and the maximum block count.

        Unsettled members go in the first `open_blocks` blocks.
        """
        unsettled_blocks, settled_blocks = (
            ceil(F.sum(when(col("is_settled") == state, self._weight()).otherwise(0)))
            for state in (False, True)
        )
        block_counts = members.groupBy("neighbourhood").agg(
            *alias_columns(
                open_blocks=unsettled_blocks, blocks=unsettled_blocks + settled_blocks
            )
        )
        block_counts, metrics = materialize_and_measure(
            block_counts.where("open_blocks > 0"), most=F.max("blocks")
        )
        open_blocks = col("open_blocks")
        set_hash = xxhash64("set_id")
        block = when(
            col("is_settled"), open_blocks + pmod(set_hash, col("blocks") - open_blocks)
        )
        with_counts = join_lookup(members, block_counts, "neighbourhood", "inner")
        return (
            with_counts.withColumn(
                "block", block.otherwise(pmod(set_hash, open_blocks))
            ),
            metrics["most"] or 0,
        )

    def _components(
        self, tiled: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        label = col("set_id") if known is None else coalesce("component", "set_id")
        tiles = tiled.select(
            "neighbourhood", "low", "high", label.alias("label"), "text"
        )
        edges = tiles.groupBy("neighbourhood", "low", "high").applyInArrow(
            lambda tile: self._link(tile), LINKS
        )
        # Materialize so that a task does not need one Python worker for this step and another for the next.
        edges = materialize(edges if known is None else edges.union(known))
        return materialize(connected_components(edges).toDF("set_id", "component"))

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct shingle hashes of each text as a flat array, and the per-text offsets."""
        words = WordBatch(pc.ascii_lower(texts))
        shingle_sizes = np.minimum(words.counts, self.shingle_words)
        counts = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
        shingle_starts = concat_ranges(words.offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        shingles = words.span_hashes(
            shingle_starts, shingle_starts + np.repeat(shingle_sizes, counts)
        )
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.zeros(len(shingles) + 1, bool)
        is_first[run_offsets(shingles)] = is_first[offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]

    def _sketch(self, texts: pa.Array) -> pa.StructArray:
        shingles, offsets = self._shingle_sets(texts)
        set_ids = list_sums(shingles.view(np.int64), offsets)
        return make_struct_array(
            set_id=set_ids,
            n_shingles=np.diff(offsets),
            **self.forest.sketch(shingles, offsets),
        )

    def _link(self, tile: pa.Table) -> pa.Table:
        """Return edges between labels, at most one per text, that give the same components as the tile's similar pairs."""
        shingles, offsets = self._shingle_sets(tile["text"].combine_chunks())
        _, shingle_ids, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # A shingle found in only one text is in no intersection, so most pairs can be pruned by counts alone.
        is_shared = doc_freqs[shingle_ids] > 1
        sizes = np.diff(offsets)
        shared_counts = list_sums(is_shared, offsets)
        shingle_ids = shingle_ids[is_shared]
        offsets = lengths_to_offsets(shared_counts)
        in_probe_set = np.zeros(len(doc_freqs), bool)
        numerator, denominator = self._threshold_ratio()
        labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
        roots = np.arange(len(labels))

        # Probe texts with the highest fraction of shared shingles first: they match the most texts, and pairs that
        # are already connected can be skipped.
        order = np.argsort(-shared_counts / sizes)
        for rank, probe in enumerate(order[:-1], 1):
            candidates = order[rank:][
                roots[label_indices[order[rank:]]] != roots[label_indices[probe]]
            ]
            min_overlap = -(
                -numerator
                * (sizes[probe] + sizes[candidates])
                // (numerator + denominator)
            )
            candidates, min_overlap = np.compress(
                np.minimum(shared_counts[probe], shared_counts[candidates])
                >= min_overlap,
                [candidates, min_overlap],
                axis=1,
            )
            if len(candidates):
                in_probe_set[
                    probe_shingles := shingle_ids[offsets[probe] : offsets[probe + 1]]
                ] = True
                in_intersection = in_probe_set[
                    shingle_ids[
                        concat_ranges(offsets[candidates], shared_counts[candidates])
                    ]
                ]
                in_probe_set[probe_shingles] = False
                matches = label_indices[
                    candidates[
                        list_sums(
                            in_intersection,
                            lengths_to_offsets(shared_counts[candidates]),
                        )
                        >= min_overlap
                    ]
                ]
                union_groups(
                    roots, np.full(len(matches), label_indices[probe]), matches
                )
        return pa.table({"a": labels[roots], "b": labels}).filter(
            labels[roots] != labels
        )


def _in_tiles(members: DataFrame, open_blocks: Column) -> DataFrame:
    """Replicate members into tiles (`low`, `high`) that pair each of the first `open_blocks` with every other block."""
    block = col("block")
    partner_blocks = sequence(
        lit(0), when(block < open_blocks, col("blocks")).otherwise(open_blocks) - 1
    )
    paired = members.withColumn("partner", explode(partner_blocks)).where(
        "partner != block or blocks = 1"
    )
    return paired.withColumns(
        {"low": least(block, "partner"), "high": greatest(block, "partner")}
    )
