"""Plain text files: one row per line, and delimited-text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TEXT = "\\N"


def read_text_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Scan the text files at ``path``: one row per line, ``value`` without the terminator.

    Only ``line_sep`` ends a line, so carriage returns, tabs and blanks inside a line are kept.
    """
    return spark.read.option("lineSep", line_sep).text(path)


def _field(c, sep: str, null_text: str):
    text = F.col(c).cast("string")
    needs_quotes = (text == "") | text.contains('"') | text.contains(sep) | text.rlike("[\\r\\n]")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    lost = text.contains("\n") | (text == null_text)
    error = F.raise_error(F.lit(f"column {c} holds a line feed or the NULL mark {null_text}, which delimited text cannot keep"))
    return F.when(lost, error.cast("string")).when(text.isNull(), F.lit(null_text)).when(needs_quotes, quoted).otherwise(text)


def format_delimited(df: DataFrame, sep: str = "\t", null_text: str = NULL_TEXT) -> DataFrame:
    """One text line per row: every column as text, joined by ``sep``.

    NULL becomes ``null_text``; a field is wrapped in double quotes (inner quotes doubled)
    only when it is empty or holds a quote, the separator or a line break, so an empty
    string and NULL stay distinct and blanks are kept as they are.  Text that the layout cannot
    keep (a line feed, or exactly ``null_text``) fails the write and names the column.
    """
    return df.select(F.concat_ws(sep, *[_field(c, sep, null_text) for c in df.columns]).alias("value"))


def write_delimited_text(df: DataFrame, path: str, sep: str = "\t", mode: str = "overwrite") -> None:
    """Write ``df`` as headerless delimited text that the warehouse tables read back exactly.

    Formatting with ``concat_ws`` keeps leading and trailing blanks and empty strings, which
    the CSV writer would trim or quote.
    """
    format_delimited(df, sep).write.mode(mode).text(path)
