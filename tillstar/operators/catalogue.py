"""Match sold SKUs to the catalogue. Codes are compared after trimming and upper-casing; blanks never match."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    inline,
    lead,
    lit,
    overlay,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from tillstar.functions import alias_columns
from tillstar.functions.rules import first_match
from tillstar.functions.text import normalise_code, null_to_empty
from tillstar.functions.totals import total, sum_money
from tillstar.operators.relational import (
    fill_null_strings,
    get_first_row_per_key,
    join_lookup,
)
from tillstar.scratch import materialize

# Edit types for a deletion and an insertion. Substitutions use the character position as their edit type.
MISSING, EXTRA = -1, -2


def with_normalised_sku(df: DataFrame, code_col: str) -> DataFrame:
    """Normalise `code_col` into `sku` and drop rows where it is blank."""
    return df.withColumn("sku", normalise_code(code_col)).where(col("sku") != "")


def build_catalogue(products: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate products by normalised code (`sku`), taking `attributes` from the first row for each code."""
    normalised = with_normalised_sku(products, "sku_code")
    return (
        fill_null_strings(get_first_row_per_key(normalised, "sku", *attributes))
        if attributes
        else normalised.select("sku").distinct()
    )


def join_product_attributes(
    df: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Left join product attributes on the normalised `sku`; unmatched rows get nulls."""
    catalogue = build_catalogue(products, *attributes).withColumnRenamed("sku", "_code")
    return join_lookup(
        df.withColumn("_code", normalise_code("sku")), catalogue, "_code"
    ).drop("_code")


def unmatched_skus(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sold SKUs that have no exact catalogue match, with a `reason` of 'blank', 'spelling' or 'unknown'."""
    sku_totals = sales.groupBy(null_to_empty("sku").alias("sku")).agg(
        *alias_columns(
            row_count=count("*"),
            qty=total("qty"),
            amount=sum_money("amount"),
            last_sale_ts=F.max("sale_ts"),
        )
    )
    catalogue = build_catalogue(products).select(
        *alias_columns(code="sku", listed_as="sku")
    )
    reason = first_match(
        [(col("code") == "", "blank"), (col("listed_as").isNotNull(), "spelling")],
        "unknown",
    )
    return (
        join_lookup(
            sku_totals.withColumn("code", normalise_code("sku")), catalogue, "code"
        )
        .where(~col("sku").eqNullSafe(col("listed_as")))
        .select(
            "sku", reason.alias("reason"), "row_count", "qty", "amount", "last_sale_ts"
        )
    )


def typo_matches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each unknown sold SKU, count the catalogue codes at edit distance 1 and suggest the smallest of them.

    Both sides are expanded into 64-bit join keys. Codes at edit distance 1 share exactly one key, so the work is
    linear in code length. Codes are shuffled as hashed ids until the candidate pairs are verified.
    """
    code_id = xxhash64("sku").alias("code")
    catalogue = materialize(build_catalogue(products).select("sku", code_id))
    unmatched = materialize(
        with_normalised_sku(sales.groupBy("sku").count(), "sku")
        .groupBy("sku", code_id)
        .agg(F.sum("count").alias("row_count"))
        .join(catalogue, "sku", "left_anti")
    )
    catalogue_keys = _edit_keys(catalogue, shortened=MISSING, whole=EXTRA).toDF(
        "candidate", "key", "candidate_cut"
    )
    pairs = _edit_keys(unmatched, shortened=EXTRA, whole=MISSING).join(
        catalogue_keys, "key"
    )
    matches = (
        join_lookup(
            join_lookup(pairs, unmatched, "code"),
            catalogue.toDF("suggestion", "candidate"),
            "candidate",
        )
        .where(
            _delete_char_at("sku", "cut")
            == _delete_char_at("suggestion", "candidate_cut")
        )
        .groupBy("code")
        .agg(
            *alias_columns(
                candidate_count=count("*"), suggested_sku=F.min("suggestion")
            )
        )
    )
    return (
        unmatched.join(matches, "code", "left")
        .drop("code")
        .fillna({"candidate_count": 0})
    )


def _delete_char_at(code_col: str, position_col: str) -> Column:
    """Delete the character at a zero-based position, or return the code unchanged if the position is null."""
    return coalesce(overlay(code_col, lit(""), col(position_col) + 1, 1), code_col)


def _edit_keys(codes: DataFrame, shortened: int, whole: int) -> DataFrame:
    """Return (`code`, `key`, `cut`), where `key` hashes an edit type and the code with position `cut` deleted.

    For a substitution, deleting the same position from both codes gives the same string. For an insertion or deletion,
    one side's shortened code equals the other side's whole code. A string's hash is the XOR of its (position,
    character) hashes, so running XORs give the hash of every deletion variant without building the strings.
    """
    position, char = col("pos"), col("col")
    char_hash = xxhash64(position, char)
    shifted_hash = xxhash64(position - 1, char)
    running_window = Window.partitionBy("code").orderBy(position)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_hash = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
    variant_hash = prefix_hash.bitwiseXOR(
        bit_xor(shifted_hash).over(full_window)
    ).bitwiseXOR(bit_xor(shifted_hash).over(running_window))
    # Deleting any character in a run of identical ones gives the same variant, so only delete the last.
    is_run_end = ~char.eqNullSafe(lead(char).over(running_window))
    keys = array(
        _edit_key(position, variant_hash, position),
        when(is_run_end, _edit_key(lit(shortened), variant_hash, position)),
        when(
            position == 0,
            _edit_key(lit(whole), bit_xor(char_hash).over(full_window), lit(None)),
        ),
    )
    characters = codes.select("code", posexplode(split("sku", "")))
    return (
        characters.withColumn("keys", keys)
        .select("code", inline("keys"))
        .dropna(subset="key")
    )


def _edit_key(
    edit_type: Column, variant_hash: Column, deleted_position: Column
) -> Column:
    return struct(
        *alias_columns(key=xxhash64(edit_type, variant_hash), cut=deleted_position)
    )
