"""Classify URLs without fetching them, using explicit rules first and then gradient-boosted trees on lexical features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tillstar.functions import alias_columns
from tillstar.llm.documents import unpack_rows, sampling_fraction, deterministic_uniform
from tillstar.scratch import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & col(
            "path"
        ).startswith(self.path)


def url_parts() -> dict[str, Column]:
    """Parse `url` into `host` (ASCII-lowercased), `path` and `suffix` (last host label). All are '' if '://' is missing."""
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"host": host, "path": path, "suffix": substring_index(host, ".", -1)}


def entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character. Scans the text once per distinct character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(F.replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def lexical_features() -> dict[str, Column]:
    """Return the model features derived from `url`, `host` and `path`, excluding suffix statistics."""
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, r"\."),
        "path_depth": count_matches(path, "/[^/]"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "host_marks": count_matches(host, "[^a-z0-9.]"),
        "entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
    }


@dataclass(frozen=True)
class UrlFilter:
    """URL classifier. `suffixes` holds each known suffix's block rate and frequency; `prior` is the overall block rate."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    prior: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        sample_rows: int = 100_000,
        trees: int = 20,
        depth: int = 4,
    ) -> "UrlFilter":
        """Train on `url` and the boolean label `blocked`, using a hash-based sample of at most `sample_rows` distinct rows.

        Rows with a null in either column are ignored. Unless both classes are present, no model is trained and every
        URL's score is the overall block rate, which is 0 for empty input.
        """
        valid_rows = labelled.select(
            "url", col("blocked").cast("double").alias("label")
        ).dropna()
        distinct_count = valid_rows.agg(approx_count_distinct("url")).first()[0]
        downsampled = valid_rows.where(
            deterministic_uniform("url")
            < sampling_fraction(sample_rows, distinct_count)
        ).distinct()
        sample = (
            downsampled.orderBy(deterministic_uniform("url"), "url", "label")
            .limit(sample_rows)
            .withColumns(url_parts())
        )
        sample, metrics = materialize_and_measure(
            sample, rows=count("*"), rate=avg("label")
        )
        prior = metrics["rate"] or 0.0
        smoothed_rate = (F.sum("label") + PRIOR_URLS * prior) / (
            count("*") + PRIOR_URLS
        )
        suffixes = sample.groupBy("suffix").agg(
            *alias_columns(
                suffix_rate=smoothed_rate, suffix_share=count("*") / metrics["rows"]
            )
        )
        untrained = cls(None, materialize(suffixes), prior)
        if prior in (0, 1):
            return untrained
        examples = materialize(
            untrained._with_features(sample).select("label", "features")
        )
        return replace(
            untrained,
            trees=GBTClassifier(maxIter=trees, maxDepth=depth, seed=0).fit(examples),
        )

    def judge(
        self, pages: DataFrame, rules: Sequence[UrlRule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify `url`, adding or overwriting `host`, `path`, `rule`, `verdict` and the model's `block_score`.

        `rules` should be a short list. The longest match wins, with ties broken by list order. If none matches, `rule` is
        null and scores above `threshold` are blocked. Null URLs are treated as empty. Rows are classified independently.
        """
        parsed = pages.select(struct("*").alias("row"), "url").withColumns(url_parts())
        if self.trees is None:
            scored, score = parsed, lit(self.prior)
        else:
            scored = self.trees.transform(self._with_features(parsed))
            score = vector_to_array("probability")[1]
        rules = sorted(rules, key=lambda rule: -len(rule.name))
        output_cols = {
            "host": col("host"),
            "path": col("path"),
            "rule": coalesce(
                *(when(rule.fits(), rule.name) for rule in rules),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(rule.fits(), rule.verdict) for rule in rules),
                when(score > threshold, BLOCK),
                lit(ALLOW),
            ),
            "block_score": score,
        }
        return unpack_rows(scored, **output_cols)

    def _with_features(self, parsed: DataFrame) -> DataFrame:
        # Safe to broadcast: the number of suffixes is bounded by the sample size.
        joined = parsed.join(broadcast(self.suffixes), "suffix", "left")
        suffix_stats = coalesce("suffix_rate", lit(self.prior)), coalesce(
            "suffix_share", lit(0.0)
        )
        values = (
            value.cast("double")
            for value in (*lexical_features().values(), *suffix_stats)
        )
        return joined.withColumn("features", array_to_vector(array(*values)))
