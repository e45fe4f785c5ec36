"""Splitting rules for delimited text, as native column expressions.

Lines are cut at every occurrence of a one-character separator and *trailing* empty pieces
are dropped, while leading and inner empty pieces stay.  An empty line gives one empty
piece, and a line made only of separators gives none.  Spark's ``split`` keeps trailing
empty pieces, so the rule strips the trailing separators before splitting.  Patterns anchor
with ``\\z`` (the very end of the text): Java's ``$`` would also match before a final line
terminator such as a trailing carriage return.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_dropping_trailing(text, sep: str) -> Column:
    """Pieces of ``text`` cut at ``sep``, trailing empty pieces dropped ('' gives [''])."""
    text = _col(text)
    quoted = re.escape(sep)
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted))
    )


def split_words(text) -> Column:
    """Words of a line cut at single blanks (U+0020); tabs and other white space stay inside words."""
    return split_dropping_trailing(text, " ")


def split_list(text) -> Column:
    """Elements of a comma-packed id list, exactly as written, repeats kept."""
    return F.split(_col(text), ",")


def strip_trailing(text, sep: str = " ") -> Column:
    """``text`` without trailing occurrences of ``sep``."""
    return F.rtrim(_col(text), F.lit(sep))


def with_column_once(df, name: str, expr: Column):
    """``df`` plus column ``name`` = ``expr``, evaluated exactly once per row.

    Catalyst inlines a projected expression into every later filter that uses it, so a
    costly split referenced by several validity checks would run once per reference.  A
    generator output is never inlined: exploding a one-element array yields the value once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
