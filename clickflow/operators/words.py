"""Word counts over text lines.

Words are cut at single blanks with trailing empty pieces dropped (see
:func:`clickflow.functions.text.split_words`); they are compared exactly, so case,
punctuation and Unicode form all matter.  Counting is a plain aggregation that Spark
combines map-side, so a very frequent word or a line of thousands of words stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import split_words


def explode_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word of each line, with the ``keep`` columns copied."""
    return lines.select(*keep, F.explode(split_words("value")).alias("word"))


def word_count(lines: DataFrame) -> DataFrame:
    """One row per distinct word with its number of occurrences.  Output: word, count."""
    return explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def timed_word_count(lines: DataFrame, interval_seconds: int) -> DataFrame:
    """Words counted within fixed arrival-time intervals.  Output: batch_start, word, count."""
    start = F.window("arrival_time", f"{interval_seconds} seconds").start
    return (explode_words(lines.withColumn("batch_start", start), "batch_start")
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count")))
