"""Parsing raw show keys.

A raw key is valid when, after trimming spaces, it is one or more ASCII digits
that fit a signed 64-bit integer (leading zeros allowed).  Anything else,
including signs, decimals and empty text, parses to NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"


def parse_show_key(raw: Column | str) -> Column:
    """The 64-bit key a raw key denotes, or NULL when it is not a whole number."""
    trimmed = F.trim(F.col(raw) if isinstance(raw, str) else raw)
    return F.when(trimmed.rlike(DIGITS), trimmed.try_cast("bigint")).cast("bigint")
