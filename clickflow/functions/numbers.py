"""Strict parsing of integer text: ASCII digits that fit a signed 64-bit integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(text, sign: str = "-") -> Column:
    """The value of ``text`` as a bigint, or NULL unless it is strictly an integer literal.

    ``sign`` lists the sign characters allowed in front of the digits: ``"-"`` accepts an
    optional minus, ``"+-"`` either sign and ``""`` none.  Blanks, decimals, exponents and
    non-ASCII digits are rejected, and values beyond 64 bits give NULL.
    """
    text = _col(text)
    pattern = f"^[{sign}]?[0-9]+\\z" if sign else "^[0-9]+\\z"
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def is_int64(text, sign: str = "-") -> Column:
    """True when ``text`` strictly parses under :func:`parse_int64`."""
    return F.coalesce(parse_int64(text, sign).isNotNull(), F.lit(False))
