"""Surrogate keys, and a compact binary key encoding that reduces shuffle size."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    substr,
    substring,
    unhex,
    when,
)

# The placeholder for a null id and the separator between key parts. Persisted keys depend on both.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"

_DIGEST, _VERBATIM = b"\x00", b"\x01"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 hash of the columns cast to strings.

    The key is never null and depends only on these columns, so fact tables need no key lookup.
    """
    parts = [
        coalesce(col(column).cast("string"), lit(NULL_TOKEN)) for column in columns
    ]
    return md5(concat_ws(SEPARATOR, *parts))


def packed(column: str) -> Column:
    """Encode a string column as binary, preserving equality and nulls but not sort order.

    Hex digests do not benefit from shuffle compression, so they are packed to half their length. Other strings keep
    their original bytes. A leading tag byte identifies the encoding.
    """
    text = col(column).cast("string")
    digest = concat(lit(_DIGEST), unhex(text))
    verbatim = concat(lit(_VERBATIM), text.cast("binary"))
    return when(text.rlike(r"\A[0-9a-f]{32}\z"), digest).otherwise(verbatim)


def unpacked(column: str) -> Column:
    """Decode a `packed` column back to its original string."""
    tag = substring(column, 1, 1)
    payload = substr(column, lit(2))
    return when(tag == lit(_DIGEST), lower(F.hex(payload))).otherwise(
        payload.cast("string")
    )


def while_packed(
    columns: Collection[str], step: Callable[..., DataFrame], *frames: DataFrame
) -> DataFrame:
    """Run `step(*frames)` with the given string columns `packed`, then unpack them in the result.

    `step` may only pass these columns through or use them as grouping or join keys.
    """

    def convert_columns(df: DataFrame, convert: Callable[[str], Column]) -> DataFrame:
        return df.withColumns(
            {name: convert(name) for name in df.columns if name in columns}
        )

    return convert_columns(
        step(*(convert_columns(df, packed) for df in frames)), unpacked
    )
