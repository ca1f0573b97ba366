from itertools import product

import pytest

from tests import builders
from tests.builders import collect_by_row_id, rows_of, sales
from tillstar.operators import catalogue, products
from tillstar.operators.relational import fill_null_strings


def sheet(spark, columns, *rows, **constants):
    return fill_null_strings(builders.products(spark, columns, *rows, **constants))


@pytest.fixture
def sold(spark):
    return sales(spark, "sku", ("A1-S",), ("A1-S",), ("B1-S",), ("B1-M",), ("xK.9y",))


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([("", ""), ("Red", "Top")], [("Red", "Top"), ("Red", "Top")]),
        ([("Red", ""), ("", "Top")], [("Red", ""), ("", "Top")]),
        ([("Red", "Top"), ("Blue", "")], [("Red", "Top"), ("Blue", "")]),
    ],
    ids=["complete donor", "no complete row", "conflict"],
)
def test_attributes_are_imputed_from_single_complete_row(spark, given, expected):
    imputed_df = products.impute_attributes(
        sheet(spark, "color category", *given, design_no="A1")
    )
    assert [
        row[1:] for row in rows_of(imputed_df, "row_id", "color", "category")
    ] == expected


def test_whitespace_counts_as_conflicting_attribute_value(spark):
    products_df = builders.products(
        spark,
        "design_no color",
        ("A1", "Red"),
        ("A1", " "),
        ("B1", "Red"),
        ("B1", None),
        ("B1", ""),
    )
    with pytest.raises(
        products.AttributeConflictError, match="1 design.*'A1'"
    ) as exc_info:
        products.check_attributes(products_df)
    assert rows_of(exc_info.value.conflicts) == [
        ("A1", "color", " ", 1, 2),
        ("A1", "color", "Red", 1, 2),
    ]


def test_sizes_absent_from_raw_products_default_to_free(spark, sold):
    products_df = builders.products(
        spark,
        "sku_code size",
        ("P", "M"),
        ("Q", " m"),
        ("R", "xxl"),
        ("A-RED-XS", "\t"),
        ("A-m", None),
    )
    assert collect_by_row_id(products.clean_products(products_df, sold), "size") == [
        "M",
        "M",
        "FREE",
        "FREE",
        "M",
    ]


def test_fill_size_from_sku_does_not_add_missing_size_column(spark):
    products_df = sheet(spark, "sku_code", ("A-S",)).drop("size")
    assert products.fill_size_from_sku(products_df).columns == products_df.columns


def test_sku_codes_are_uppercased_with_full_unicode_case_mapping(spark):
    normalized_df = products.normalize_products(
        sheet(spark, "sku_code size", ("\xa0weiß-s\n", "s")), ["S"]
    )
    assert rows_of(normalized_df, "sku_code", "size") == [("WEISS-S", "S")]


@pytest.mark.parametrize(
    ("given", "whole_table", "by_design"),
    [
        ([("A1", ""), ("B1", "")], ["A1-S", "B1-Top-Red-S"], ["A1-S", "B1-Top-Red-S"]),
        (
            [("B1", ""), ("A1", "")],
            ["B1-Top-Red-S", "A1-Top-Red-S"],
            ["B1-Top-Red-S", "A1-S"],
        ),
        (
            [("C1", "K"), ("C2", "K"), ("K.9", "")],
            ["K", "K", "xK.9y"],
            ["C1-Top-Red-S", "C2-Top-Red-S", "xK.9y"],
        ),
        (
            [("A1", ""), ("C1", "A1-S"), ("C2", "A1-S"), ("A.", "")],
            ["A1-Top-Red-S", "C1-Top-Red-S", "C2-Top-Red-S", "A.-Top-Red-S"],
            ["A1-S", "C1-Top-Red-S", "C2-Top-Red-S", "A.-Top-Red-S"],
        ),
    ],
    ids=[
        "failure last",
        "failure first",
        "no failure",
        "recovered code is a repeated one",
    ],
)
def test_repairs_missing_and_duplicate_sku_codes(
    spark, sold, given, whole_table, by_design
):
    products_df = sheet(
        spark, "design_no sku_code", *given, category="Top", color="Red", size="S"
    )
    assert (
        collect_by_row_id(products.repair_codes(products_df, sold), "sku_code")
        == whole_table
    )
    assert (
        collect_by_row_id(
            products.repair_codes_by_design(products_df, sold), "sku_code"
        )
        == by_design
    )


def test_empty_design_number_matches_every_sku(spark):
    matches_df = products.find_recovery_matches(
        sheet(spark, "design_no", (None,), ("AA",)),
        sales(spark, "sku", (None,), ("AAAA",)),
    )
    assert rows_of(matches_df, "design_no", "match_count", "recovered_sku") == [
        ("", 2, None),
        ("AA", 1, "AAAA"),
    ]


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def test_typo_candidates_are_exactly_the_codes_at_edit_distance_one(spark):
    skus = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("AB\U0001f4e6", repeat=length)
    ]
    known_skus = skus[::4]
    matches_df = catalogue.typo_matches(
        sales(spark, "sku", *zip(skus), ("A" * 50_000,)),
        builders.products(spark, "sku_code", *zip(known_skus)),
    )
    candidates = {
        sku: [code for code in known_skus if edit_distance(sku, code) == 1]
        for sku in skus
        if sku not in known_skus
    }
    expected = [
        (sku, 1, len(codes), min(codes, default=None))
        for sku, codes in (candidates | {"A" * 50_000: []}).items()
    ]
    assert rows_of(matches_df) == sorted(expected)


def test_typo_matching_handles_all_edit_types_in_long_codes(spark):
    code = "".join(f"{i:05d}" for i in range(10_000))
    typos = [code[:30_000] + edit + code[30_001:] for edit in ("", "X", "X0", "XX")]
    matches_df = catalogue.typo_matches(
        sales(spark, "sku", *zip(typos)), builders.products(spark, "sku_code", (code,))
    )
    assert {
        typos.index(row.sku): row.suggested_sku for row in matches_df.collect()
    } == {0: code, 1: code, 2: code, 3: None}
