"""Quality rules with thresholds that adapt to each language and source.

Quality signals are computed for every text, and each signal's distribution is summarised per language and source in a
quantile sketch with logarithmic buckets (Masson, Rim and Lee, "DDSketch", 2019). These sketches merge by adding counts,
so they are built map-side and do not depend on partitioning. The thresholds are Tukey fences around the quartiles.
Unlike a percentile cutoff, a fence rejects nothing in an entirely clean group, and is robust to outliers that make up
less than a quarter of the group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    first,
    greatest,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from tillstar.functions import alias_columns
from tillstar.llm.arrays import list_sums, make_struct_array
from tillstar.llm.texts import WHITE_SPACE, WordBatch, apply_text_udf
from tillstar.operators.relational import join_lookup, global_aggregate, stack_columns
from tillstar.scratch import materialize

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP = ("lang", "source")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that indicates poor quality when too high or, if `two_sided`, also when too low.

    `least_spread` is a lower bound on the interquartile range (IQR), which can be 0, e.g. if most texts have no symbols.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.6, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.04),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", least_spread=0.12),
)


def measure(docs: DataFrame, *passthrough: str | Column) -> DataFrame:
    """Return the `passthrough` columns and these counts over each full text, which are all 0 for a null or empty text:

    `n_words`; `word_chars` (code points in words); `n_symbols`; `n_lines` (non-blank lines); `n_dup_lines` (non-blank
    lines that duplicate an earlier one); and `n_repeat_words` (words in any trigram that occurs more than once).
    """
    counts = apply_text_udf(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines")),
    )
    return (
        docs.select(*passthrough, counts.alias("_counts"))
        .select("*", "_counts.*")
        .drop("_counts")
    )


@dataclass(frozen=True)
class QualityRules:
    """Filters texts by fixed base rules and per-group outlier thresholds.

    A text fails the base rules if it has under `min_words` words or over `max_repeat_percent` of them are in repeated
    trigrams. The rest are checked against thresholds `fence` IQRs beyond the quartiles of their language and source.
    A group with fewer than `min_group_docs` such texts falls back to the merged sketches of its language, then to those
    of the whole corpus. A null language or source is treated as a regular group. Duplicate rows are each counted and
    get the same result.
    """

    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    fence: float = 3.0
    min_words: int = 50
    max_repeat_percent: int = 50
    min_group_docs: int = 100
    relative_error: float = 0.01

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang`, `source`, the counts, `base_failed`, `broken_rules` and `kept` for each row.

        Texts are scanned once. Other columns are ignored, and empty input produces no rows.
        """
        doc_stats = materialize(measure(docs, "doc_id", *GROUP))
        return self.judge(doc_stats, self.limits(doc_stats))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return passing rows with all their columns, regardless of name. Texts are scanned twice, not materialized."""
        thresholds = self.limits(measure(docs, *GROUP))
        return (
            self.judge(measure(docs, *GROUP, struct("*").alias("row")), thresholds)
            .where("kept")
            .select("row.*")
        )

    def limits(self, doc_stats: DataFrame) -> DataFrame:
        """Return (`lang`, `source`, `limits`), where `limits` maps each signal name to its `low` and `high` thresholds."""
        sketches = materialize(self.sketches(doc_stats))
        has_enough_docs = col("docs") >= self.min_group_docs
        group_thresholds = self._fences(sketches, GROUP).select(
            *GROUP, when(has_enough_docs, col("limits")).alias("own")
        )
        language_thresholds = (
            self._fences(sketches, ["lang"])
            .where(has_enough_docs)
            .select("lang", col("limits").alias("shared"))
        )
        global_thresholds = global_aggregate(
            self._fences(sketches, []), first("limits")
        )
        thresholds = coalesce("own", "shared", global_thresholds).alias("limits")
        return materialize(
            join_lookup(group_thresholds, language_thresholds, "lang").select(
                *GROUP, thresholds
            )
        )

    def sketches(self, doc_stats: DataFrame) -> DataFrame:
        """Return (`lang`, `source`, `signal`, `value`, `docs`), counting texts within `relative_error` of each value."""
        gamma = (1 + self.relative_error) / (1 - self.relative_error)
        bucket_upper_bound = F.pow(lit(gamma), ceil(log(gamma, col("exact"))))
        bucket_value = when(
            col("exact") > 0, bucket_upper_bound * (1 - self.relative_error)
        ).otherwise(0.0)
        ratios = stack_columns(
            "signal", "exact", {signal.name: signal.value() for signal in self.signals}
        )
        signal_values = doc_stats.where(~self._base_failed()).select(*GROUP, ratios)
        return signal_values.groupBy(*GROUP, "signal", bucket_value.alias("value")).agg(
            F.count("*").alias("docs")
        )

    def judge(self, doc_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Add `base_failed`, `broken_rules` and `kept`. `broken_rules` is empty for groups without thresholds."""
        violations = []
        for signal in self.signals:
            value = signal.value()
            bounds = col("limits")[signal.name]
            is_outlier = (value > bounds["high"]) | (
                lit(signal.two_sided) & (value < bounds["low"])
            )
            violations.append(when(is_outlier, signal.name))
        result_columns = {
            "base_failed": self._base_failed(),
            "broken_rules": array_compact(array(*violations)),
        }
        flagged = (
            join_lookup(doc_stats, thresholds, GROUP)
            .withColumns(result_columns)
            .drop("limits")
        )
        return flagged.withColumn(
            "kept", ~col("base_failed") & (size("broken_rules") == 0)
        )

    def _base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def _fences(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the sketches by `keys` and compute each signal's Tukey fences.

        Each window partition holds one sketch, which has at most a few thousand buckets.
        """
        merged = sketches.groupBy(*keys, "signal", "value").agg(
            F.sum("docs").alias("docs")
        )
        window = Window.partitionBy(*keys, "signal")
        cdf = merged.withColumn(
            "share",
            F.sum("docs").over(window.orderBy("value")) / F.sum("docs").over(window),
        )
        q1, q3 = (
            F.min(when(col("share") >= quantile, col("value")))
            for quantile in (0.25, 0.75)
        )
        min_iqr = coalesce(
            *(
                when(col("signal") == signal.name, signal.least_spread)
                for signal in self.signals
            )
        )
        margin = self.fence * greatest(q3 - q1, min_iqr)
        bounds = struct(*alias_columns(low=q1 - margin, high=q3 + margin))
        by_signal = cdf.groupBy(*keys, "signal").agg(
            *alias_columns(limit=bounds, docs=F.sum("docs"))
        )
        thresholds = map_from_entries(collect_list(struct("signal", "limit")))
        return by_signal.groupBy(*keys).agg(
            *alias_columns(limits=thresholds, docs=F.max("docs"))
        )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts)
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    line_counts, distinct_line_counts = _count_lines(texts)
    return make_struct_array(
        n_words=words.counts,
        word_chars=list_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(IS_SYMBOL[words.data]), words.text_starts)
        ),
        n_dup_lines=line_counts - distinct_line_counts,
        n_repeat_words=_count_repeated_words(words),
        n_lines=line_counts,
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"row": pc.list_parent_indices(line_lists), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_ltrim(lines["line"], WHITE_SPACE), ""))
    distinct_lines = lines.group_by(["row", "line"], use_threads=False).aggregate([])
    return tuple(
        np.bincount(table["row"].to_numpy(), minlength=len(texts))
        for table in (lines, distinct_lines)
    )


def _count_repeated_words(words: WordBatch, ngram_size: int = 3) -> np.ndarray:
    ngram_starts = words.window_starts(ngram_size)
    row_salted_hashes = words.span_hashes(
        ngram_starts, ngram_starts + ngram_size
    ) + words.rows[ngram_starts].view(np.uint64)
    _, ngram_ids, occurrences = np.unique(
        row_salted_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        ngram_starts[occurrences[ngram_ids] > 1, None] + np.arange(ngram_size)
    ] = True
    return list_sums(is_repeated, words.offsets)
