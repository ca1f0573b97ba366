"""String cleaning for codes and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    greatest,
    lit,
    ltrim,
    regexp_replace,
    size,
    split,
    try_element_at,
    upper,
)

from tillstar.functions import ColumnLike

# Characters with the Unicode White_Space property. By default, Spark's trim removes only the ASCII space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: ColumnLike) -> Column:
    return coalesce(text, lit(""))


def strip(text: ColumnLike) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def remove_whitespace(text: ColumnLike) -> Column:
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def is_blank(text: ColumnLike) -> Column:
    """Check whether `text` is null, empty or only whitespace."""
    return ltrim(null_to_empty(text), lit(WHITE_SPACE)) == ""


def normalise_code(code: ColumnLike) -> Column:
    """Trim and uppercase a code, returning '' if it is null or blank."""
    return upper(strip(null_to_empty(code)))


def address_part(address: ColumnLike, position_from_end: int) -> Column:
    """Return a trimmed token of a comma-separated address, or null if there are too few tokens.

    Counting from the end, 1 is the country, 2 the state and 3 the town.
    """
    return strip(try_element_at(split(address, ","), lit(-position_from_end)))


def address_city(address: ColumnLike) -> Column:
    """Return the part of the address before the state, preserving internal commas."""
    tokens = split(address, ",")
    return strip(
        array_join(F.slice(tokens, 1, greatest(size(tokens) - 2, lit(0))), ",")
    )
