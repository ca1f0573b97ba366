"""Shared helpers for operators on document tables, which have an integer `doc_id` and a `text` column.

Per-document results are computed on narrow tables and joined back on `DOC_KEY`. The join key includes a hash of the
text, so rows with null or duplicate ids can still be distinguished and do not skew into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    isnull,
    lit,
    pmod,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillstar.functions import ColumnLike, as_column
from tillstar.llm.texts import WORD_PATTERN

DOC_KEY = ("doc_id", "text_hash")
# Size of the bitmap in `split_by_key_bitmap`, which stores at most one 16-byte row per 64 bits.
BITMAP_BITS = 1 << 27


def select_with_key(docs: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Select the `DOC_KEY` columns and the given columns."""
    return docs.select("doc_id", F.hash("text").alias("text_hash"), *columns)


def pack_rows(docs: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Like `select_with_key`, but also pack all input columns into a `row` struct to avoid column name collisions."""
    return select_with_key(docs, *columns, struct("*").alias("row"))


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those whose `DOC_KEY` may be in `keys` and those definitely absent.

    `keys` should be materialized. Membership is tested against a fixed-size bitmap, which saturates at hundreds of
    millions of keys and then puts more false positives in the first DataFrame.
    """
    bit_index = pmod(xxhash64(*DOC_KEY), lit(BITMAP_BITS))
    word = shiftright(bit_index, 6).alias("word")
    bit = (bit_index % 64).cast("int")
    bitmap = keys.groupBy(word).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("bits")
    )
    joined = rows.select("*", word).join(broadcast(bitmap), "word", "left")
    is_bit_set = getbit("bits", bit).eqNullSafe(1)
    return joined.where(is_bit_set).select(rows.columns), joined.where(
        ~is_bit_set
    ).select(rows.columns)


def unpack_rows(rows: DataFrame, /, **updates: ColumnLike) -> DataFrame:
    """Expand the `row` struct into columns, adding or replacing those given in `updates`."""
    row = col("row")
    for name, value in updates.items():
        row = row.withField(name, as_column(value))
    return rows.select(row.alias("row")).select("row.*")


def key_order() -> list[Column]:
    """Return sort columns that order documents by id, nulls last."""
    return [isnull("doc_id").alias("unnamed"), *map(col, DOC_KEY)]


def word_count(text: ColumnLike) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def deterministic_uniform(*values: ColumnLike) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is stable across retries and reruns."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(1 << 53)


def sampling_fraction(sample_size: int, estimated_count: int) -> float:
    """Return a fraction that oversamples modestly, to yield at least `sample_size` values with high probability."""
    return 1.5 * (sample_size + 20) / max(estimated_count, 1)
