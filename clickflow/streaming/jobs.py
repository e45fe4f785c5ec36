"""Streaming jobs over replayed or live sources.

Every job takes a streaming DataFrame and a work folder, and writes its result either to a
file sink (append-only outputs, exactly once through the sink's own log) or, through
``foreachBatch``, to a state table from :mod:`clickflow.streaming.state` that is rewritten
idempotently per batch.  Each query has its own checkpoint folder, so a restarted query
resumes where it stopped, and a batch that is delivered again rewrites the same partitions.

Aggregations without a watermark keep every key in the state store, as the totals must
never drop late rows; pass ``watermark`` to bound state when late rows may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numbers import parse_int64
from clickflow.operators import words
from clickflow.streaming.replay import run_to_end
from clickflow.streaming.state import IncrementTable, LatestTable


def _start(stream: DataFrame, checkpoint: str, output_mode: str,
           handler: Callable[[DataFrame, int], None] | None = None, sink_path: str | None = None,
           available_now: bool = True, processing_time: str | None = None):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    return writer.start()


def to_file_sink(stream: DataFrame, sink_path: str, checkpoint: str, wait: bool = True,
                 processing_time: str | None = None):
    """Append a stream to Parquet files (exactly once through the sink's metadata log).

    By default the query processes what is available and stops; ``processing_time`` (for
    example ``"3 seconds"``) keeps it running on a fixed trigger interval instead.
    """
    q = _start(stream, checkpoint, "append", sink_path=sink_path, processing_time=processing_time)
    if wait:
        run_to_end(q)
    return q


def upsert_latest(stream: DataFrame, table: LatestTable, checkpoint: str,
                  output_mode: str = "update", wait: bool = True,
                  processing_time: str | None = None):
    """Write each batch's updated rows of a streaming aggregation into ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
    q = _start(stream, checkpoint, output_mode, handler=handle, processing_time=processing_time)
    if wait:
        run_to_end(q)
    return q


def add_increments(stream: DataFrame, table: IncrementTable,
                   per_batch: Callable[[DataFrame], DataFrame], checkpoint: str, wait: bool = True,
                   processing_time: str | None = None):
    """Write ``per_batch(batch)`` of every micro-batch as that batch's increments."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(per_batch(batch), batch_id)
    q = _start(stream, checkpoint, "append", handler=handle, processing_time=processing_time)
    if wait:
        run_to_end(q)
    return q


# --- Word and number streams --------------------------------------------------------------

def running_word_counts(lines: DataFrame) -> DataFrame:
    """Running total per word since the start (emit with output mode ``complete``)."""
    return words.word_count(lines)


def sliding_word_counts(lines: DataFrame, length: str = "9 seconds", slide: str = "6 seconds",
                        start: str = "3 seconds", watermark: str | None = None) -> DataFrame:
    """Words per sliding arrival-time window; windows end on multiples of the slide."""
    if watermark:
        lines = lines.withWatermark("arrival_time", watermark)
    w = F.window("arrival_time", length, slide, start)
    return (words.explode_words(lines.withColumn("_w", w), "_w")
            .groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "word", "count"))


def strict_integer(value: Column) -> Column:
    """An optional sign and ASCII digits, no blanks, fitting 64 bits; otherwise NULL."""
    return parse_int64(value, sign="+-")


def sliding_sums(lines: DataFrame, length: str = "9 seconds", slide: str = "3 seconds",
                 start: str = "0 seconds", watermark: str | None = None) -> DataFrame:
    """Sum and count of the integer lines per sliding arrival-time window."""
    if watermark:
        lines = lines.withWatermark("arrival_time", watermark)
    nums = lines.select("arrival_time", strict_integer(F.col("value")).alias("n")).where("n IS NOT NULL")
    w = F.window("arrival_time", length, slide, start)
    return (nums.groupBy(w.alias("_w"))
            .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_values"))
            .select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    "total", "n_values"))


def doubled_lines(lines: DataFrame) -> DataFrame:
    """Each line's text repeated twice, with no parsing or trimming."""
    return lines.select("line_id", "arrival_time", F.repeat("value", 2).alias("doubled"))
