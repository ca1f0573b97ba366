"""Validation, imputation and SKU code repair for the Product sheet.

A design is a product family and a SKU is one of its variants. The individual steps expect `fill_null_strings` to have
been applied. They distinguish empty values (exactly '') from blank values (empty or whitespace-only).
"""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    substring_index,
    transform,
    when,
)

from tillstar.functions import alias_columns, quoted
from tillstar.functions.rules import first_match
from tillstar.functions.text import is_blank, normalise_code, null_to_empty
from tillstar.operators.relational import (
    fill_null_strings,
    join_lookup,
    global_aggregate,
    stack_columns,
)
from tillstar.schemas import PRODUCT, ROW_ID
from tillstar.scratch import materialize, materialize_and_measure

log = logging.getLogger(__name__)

# Attributes shared by all variants of a design.
DESIGN_ATTRIBUTES = ("color", "category")

STANDARD_SIZES = ("XXS", "XS", "S", "M", "L", "XL", "XXL", "3XL", "4XL")
FREE_SIZE = "FREE"


class AttributeConflictError(ValueError):
    """Raised when designs have conflicting values for an attribute. `conflicts` lists every conflict."""

    EXAMPLES = 10

    def __init__(self, conflicts: DataFrame, design_count: int):
        example_rows = conflicts.orderBy("design_no", "attribute", "value").take(
            self.EXAMPLES
        )
        examples = ", ".join(
            f"{row.design_no!r} with {row.attribute} {row.value!r}"
            for row in example_rows
        )
        super().__init__(
            f"{design_count} design(s) have conflicting attributes, such as {examples}"
        )
        self.conflicts = conflicts


def find_attribute_conflicts(
    products: DataFrame,
    attributes: Sequence[str] = DESIGN_ATTRIBUTES,
    **extra_aggregates: Column,
) -> DataFrame:
    """Return one row per design, attribute and value where the attribute has multiple non-empty values.

    `extra_aggregates` are computed over the rows that have each value.
    """
    values = (
        products.select(
            "*",
            stack_columns("attribute", "value", {name: name for name in attributes}),
        )
        .where(col("value") != "")
        .groupBy("design_no", "attribute", "value")
        .agg(*alias_columns(row_count=count("*"), **extra_aggregates))
    )
    value_counts = values.groupBy("design_no", "attribute").agg(
        count("*").alias("value_count")
    )
    return join_lookup(
        values,
        value_counts.where(col("value_count") > 1),
        ["design_no", "attribute"],
        "inner",
    ).select(
        "design_no", "attribute", "value", "row_count", "value_count", *extra_aggregates
    )


def check_attributes(
    products: DataFrame, attributes: Sequence[str] = DESIGN_ATTRIBUTES
) -> None:
    """Raise `AttributeConflictError` if any design has multiple non-empty values for an attribute."""
    products = fill_null_strings(products.select("design_no", *attributes))
    conflicts = (
        products.groupBy("design_no")
        .agg(_has_conflict(attributes).alias("has_conflict"))
        .where("has_conflict")
    )
    if design_count := conflicts.count():
        raise AttributeConflictError(
            find_attribute_conflicts(products, attributes), design_count
        )


def _has_conflict(attributes: Sequence[str]) -> Column:
    values = [when(col(name) != "", col(name)) for name in attributes]
    return reduce(or_, (~F.min(value).eqNullSafe(F.max(value)) for value in values))


def _donor(attributes: Sequence[str]) -> Column:
    """Select the imputation donor: the design's first row with all attributes. Values are never mixed across rows."""
    is_complete = reduce(and_, (col(name) != "" for name in attributes))
    return F.min(when(is_complete, struct("row_id", *attributes)))


def select_design_donors(products: DataFrame) -> DataFrame:
    """Return each design's donor row for imputing color and category, with counts of the blank values."""
    counts = {
        "row_count": count("*"),
        "blank_colors": count_if(is_blank("color")),
        "blank_categories": count_if(is_blank("category")),
    }
    return (
        products.groupBy("design_no")
        .agg(*alias_columns(donor=_donor(DESIGN_ATTRIBUTES), **counts))
        .select(
            "design_no",
            col("donor.row_id").alias("donor_row_id"),
            "donor.color",
            "donor.category",
            *counts,
        )
    )


def fill_size_from_sku(products: DataFrame) -> DataFrame:
    """Fill blank sizes with the last '-'-delimited token of the SKU code. No-op if there is no `size` column."""
    if "size" not in products.columns:
        return products
    last_token = substring_index("sku_code", "-", -1)
    return products.withColumn(
        "size", when(is_blank("size"), last_token).otherwise(col("size"))
    )


def impute_attributes(
    products: DataFrame, attributes: Sequence[str] = DESIGN_ATTRIBUTES
) -> DataFrame:
    """Impute blank attributes from the design's donor row. Adds `has_conflict` and skips designs with conflicts."""
    designs = products.groupBy("design_no").agg(
        *alias_columns(
            _donor=_donor(attributes), has_conflict=_has_conflict(attributes)
        )
    )
    imputed_columns = {
        name: coalesce(
            when(is_blank(name) & ~col("has_conflict"), col("_donor")[name]), name
        )
        for name in attributes
    }
    return (
        join_lookup(products, designs, "design_no")
        .withColumns(imputed_columns)
        .drop("_donor")
    )


def find_recovery_matches(products: DataFrame, sales: DataFrame) -> DataFrame:
    """For each design with an empty code, count distinct sold SKUs containing its number and return any unique match.

    To avoid a cross join of designs and SKUs, each SKU is exploded into all substrings with the same length as one of
    those design numbers, and the substrings are equi-joined to the designs.
    """
    designs = (
        products.where(col("sku_code") == "")
        .groupBy("design_no")
        .agg(*alias_columns(empty_rows=count("*"), first_row_id=F.min("row_id")))
    )
    designs, stats = materialize_and_measure(
        designs, lengths=collect_set(F.length("design_no"))
    )
    substrings = (
        sales.select(null_to_empty("sku").alias("sku"))
        .distinct()
        .withColumn("length", explode(lit(stats["lengths"]).cast("array<int>")))
        .where(col("length") <= F.length("sku"))
        .select(
            "sku",
            explode(_distinct_substrings(col("sku"), col("length"))).alias("design_no"),
        )
    )
    matches = (
        join_lookup(substrings, designs.select("design_no"), "design_no", "left_semi")
        .groupBy("design_no")
        .agg(
            *alias_columns(
                match_count=count("*"),
                recovered_sku=when(count("*") == 1, F.min("sku")),
            )
        )
    )
    return designs.join(matches, "design_no", "left").fillna({"match_count": 0})


def _distinct_substrings(text: Column, length: Column) -> Column:
    starts = sequence(lit(1), F.length(text) - length + 1)
    return array_distinct(transform(starts, lambda start: text.substr(start, length)))


def first_unrecoverable_row_id(matches: DataFrame) -> Column:
    """Return the `row_id` of the first unrecoverable empty code, or null if all are recoverable."""
    return global_aggregate(
        matches.where(col("match_count") != 1), F.min("first_row_id")
    )


def filter_before_first_failure(matches: DataFrame) -> DataFrame:
    """Keep the designs that precede the first unrecoverable design in sheet order."""
    return matches.where(
        coalesce(col("first_row_id") < first_unrecoverable_row_id(matches), lit(True))
    )


def recover_codes(products: DataFrame, matches: DataFrame) -> DataFrame:
    """Fill empty codes with their design's `recovered_sku`. Adds `repair`, which is 'recovered' or 'kept'."""
    is_recoverable = (col("sku_code") == "") & col("recovered_sku").isNotNull()
    updates = {
        "sku_code": when(is_recoverable, col("recovered_sku")).otherwise(
            col("sku_code")
        ),
        "repair": when(is_recoverable, "recovered").otherwise("kept"),
    }
    joined = join_lookup(
        products, matches.select("design_no", "recovered_sku"), "design_no"
    )
    return joined.withColumns(updates).drop("recovered_sku")


def compose_codes(products: DataFrame, condition: Column) -> DataFrame:
    """Where `condition` holds, rewrite the code as design-category-color-size and set `repair` to 'composed'."""
    composed_code = concat_ws("-", "design_no", "category", "color", "size")
    return products.withColumns(
        {
            "sku_code": when(condition, composed_code).otherwise(col("sku_code")),
            "repair": when(condition, "composed").otherwise(col("repair")),
        }
    )


def _with_unusable_flag(products: DataFrame, original: DataFrame) -> DataFrame:
    """Add an `_unusable` flag for codes that are empty or duplicated in the `original` sheet."""
    duplicates = (
        original.groupBy("sku_code")
        .agg(count("*").alias("_copies"))
        .where(col("_copies") > 1)
    )
    is_unusable = (col("sku_code") == "") | col("_copies").isNotNull()
    return (
        join_lookup(products, duplicates, "sku_code")
        .withColumn("_unusable", is_unusable)
        .drop("_copies")
    )


def repair_codes(
    products: DataFrame, sales: DataFrame, original: DataFrame | None = None
) -> DataFrame:
    """Recover empty codes from sales in sheet order, stopping at the first unrecoverable design.

    A failure is taken to mean that the sheet's codes are unreliable, so all remaining empty codes and all duplicate
    codes are then composed from their attributes. If nothing fails, duplicate codes are left unchanged.

    `original` is the same sheet before attribute imputation. Searching it for empty codes avoids recomputing the
    imputation.
    """
    matches = materialize(
        find_recovery_matches(products if original is None else original, sales)
    )
    recovered = _with_unusable_flag(
        recover_codes(products, filter_before_first_failure(matches)), products
    )
    return compose_codes(
        recovered, col("_unusable") & first_unrecoverable_row_id(matches).isNotNull()
    ).drop("_unusable")


def repair_codes_by_design(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Recover empty codes independently per design, then compose the remaining empty codes and all duplicates."""
    recovered = recover_codes(
        _with_unusable_flag(products, products), find_recovery_matches(products, sales)
    )
    return compose_codes(recovered, col("_unusable") & (col("repair") == "kept")).drop(
        "_unusable"
    )


def normalize_products(
    products: DataFrame, valid_sizes: DataFrame | Sequence[str]
) -> DataFrame:
    """Trim and uppercase code and size. Sizes not in `valid_sizes` (a list or a DataFrame's `size`) become 'FREE'."""
    products = products.withColumns(
        {"sku_code": normalise_code("sku_code"), "size": normalise_code("size")}
    )
    if isinstance(valid_sizes, DataFrame):
        products = join_lookup(
            products,
            valid_sizes.select("size").distinct().withColumn("_valid", lit(True)),
            "size",
        )
    else:
        products = products.withColumn("_valid", col("size").isin(*valid_sizes))
    return products.withColumn(
        "size", when(col("_valid"), col("size")).otherwise(FREE_SIZE)
    ).drop("_valid")


def clean_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the product dimension by imputing, repairing and normalizing every row. Run `check_attributes` first.

    Valid sizes come from the raw sheet, so a size that only appears in lowercase becomes 'FREE'.
    Extra columns pass through in a struct to avoid name collisions with intermediate columns.
    """
    schema_columns = [
        name for name in products.columns if name in (ROW_ID.name, *PRODUCT.names)
    ]
    extra_columns = [
        quoted(name) for name in products.columns if name not in schema_columns
    ]
    sheet = fill_null_strings(products).select(
        *schema_columns, struct(*extra_columns).alias("further")
    )
    repaired = repair_codes(
        impute_attributes(fill_size_from_sku(sheet)), sales, original=sheet
    )
    cleaned = normalize_products(repaired, valid_sizes=sheet)
    return cleaned.select(*schema_columns, "further.*").select(
        *map(quoted, products.columns)
    )


def usable_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Run `clean_products` for reports where products are optional. On attribute conflicts, warn and return no rows."""
    try:
        check_attributes(products)
    except AttributeConflictError as error:
        log.warning("there are no usable products: %s", error)
        return products.limit(0)
    return clean_products(products, sales)


def clean_products_by_design(
    products: DataFrame, sales: DataFrame, valid_sizes: Sequence[str] = STANDARD_SIZES
) -> DataFrame:
    """Like `clean_products`, but isolates failures per design. Keeps the `has_conflict` and `repair` columns."""
    imputed = impute_attributes(fill_size_from_sku(fill_null_strings(products)))
    return normalize_products(repair_codes_by_design(imputed, sales), valid_sizes)


def find_sku_defects(products: DataFrame) -> DataFrame:
    """Return rows whose code is 'empty', a 'duplicate', or in 'collision' with another after normalization."""
    codes = (
        products.groupBy("sku_code")
        .agg(count("*").alias("copies"))
        .withColumn("normal", normalise_code("sku_code"))
    )
    normalized_counts = codes.groupBy("normal").agg(
        F.sum("copies").alias("sharing_rows")
    )
    defect = first_match(
        [
            (col("sku_code") == "", "empty"),
            (col("copies") > 1, "duplicate"),
            (col("sharing_rows") > 1, "collision"),
        ]
    )
    defective = (
        join_lookup(codes, normalized_counts, "normal")
        .withColumn("defect", defect)
        .where(col("defect").isNotNull())
    )
    return join_lookup(products, defective, "sku_code", "inner").select(
        "row_id", "sku_code", "design_no", "defect", "sharing_rows"
    )
