"""Normalization of free-text attributes."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, upper

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def clean_lower(text: Column | str) -> Column:
    """Trim and lowercase text. Blank values become null."""
    return lower(trim_to_null(text))


def clean_upper(text: Column | str) -> Column:
    """Trim and uppercase text. Blank values become null."""
    return upper(trim_to_null(text))
