"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import random_text, table
from tillstar.functions import alias_columns
from tillstar.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlFilter,
    lexical_features,
    url_parts,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Each blocked URL differs in exactly one of host, query parameters or TLD."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        name, *path = random_text((seed, n), rng.randint(2, 5), "aeilnorst").split()
        host = [
            f"{rng.getrandbits(40):x}.test",
            f"{name}.test",
            f"{name}.spam",
            *[f"{name}.test"] * 3,
        ][n % 6]
        query_string = "&".join(
            f"{key}=1" for key in "abcdef"[: 6 if n % 6 == 1 else rng.randint(0, 2)]
        )
        rows.append((f"https://{host}/{'/'.join(path)}?{query_string}", n % 6 < 3))
    return rows


@pytest.fixture(scope="module")
def model(spark) -> UrlFilter:
    rows = generate_labelled_urls(0, 900)
    labelled = table(
        spark, [*rows, *rows[:9], (None, True), ("x", None)], LABELLED_URLS_SCHEMA
    )
    return UrlFilter.fit(labelled, sample_rows=600, trees=6)


def test_classifies_held_out_urls_accurately(spark, model):
    predictions = model.judge(
        table(spark, generate_labelled_urls(1, 600), LABELLED_URLS_SCHEMA)
    ).collect()
    assert (
        sum((row.verdict == BLOCK) == row.blocked for row in predictions) > 0.97 * 600
    )


def test_lexical_features_match_expected_values(spark):
    url = "http://A-1.b.test/x/y%20z/?p=1&&q=😀#f&g"
    row = (
        table(spark, [(url,)], "url string")
        .withColumns(url_parts())
        .select(*alias_columns(**lexical_features()))
        .first()
    )
    assert (row.host_length, row.host_depth, row.host_marks) == (10, 2, 1)
    assert (row.path_depth, row.parameters, row.escapes) == (2, 2, 1)
    assert (row.length, row.digit_ratio) == (len(url), 4 / len(url))
    assert row.entropy == pytest.approx(
        -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "shop.test", "/en/"),
        UrlRule(ALLOW, "www.shop.test", "/en/"),
    ]
    rules.append(UrlRule(BLOCK, "test"))
    long_path = "/" + "a" * 200_000
    expected = {
        "http://M.Shop.TEST/en/1?x#y": ("m.shop.test", "/en/1", "shop.test/en/", BLOCK),
        "http://a.www.shop.test/en/": (
            "a.www.shop.test",
            "/en/",
            "www.shop.test/en/",
            ALLOW,
        ),
        "http://myshop.test/en/": ("myshop.test", "/en/", "test/", ALLOW),
        "http://shop.test/EN/\n://b": ("shop.test", "/EN/\n://b", "test/", ALLOW),
        f"://test{long_path}": ("test", long_path, "test/", ALLOW),
        "http://É.test?/en/": ("É.test", "", None),
        "http://shop.test:80/en/": ("shop.test:80", "/en/", None),
        "shop.test/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = table(spark, [(url,) for url in expected] * 2, "url string")
    pages = pages.withColumns(
        {name: lit("own") for name in ("host", "features", "suffix")}
    )
    predictions = model.judge(pages, rules).collect()
    assert len(predictions) == 2 * len(expected)
    for row in predictions:
        model_verdict = BLOCK if row.block_score > 0.5 else ALLOW
        assert (row.host, row.path, row.rule, row.verdict) == (
            *expected[row.url],
            model_verdict,
        )[:4]
        assert row.features == row.suffix == "own"


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("http://a.test/", True)], BLOCK)]
)
def test_empty_or_single_class_training_data_falls_back_to_block_rate(
    spark, rows, verdict
):
    model = UrlFilter.fit(table(spark, rows, LABELLED_URLS_SCHEMA))
    assert (
        model.judge(table(spark, [("http://b.test/",)], "url string")).first().verdict
        == verdict
    )
    assert model.judge(table(spark, [], "url string")).count() == 0
