"""Ingest of the raw visit log: text lines into the typed 13-column visit table.

A line is cut at every separator and trailing empty pieces are dropped.  It is valid when at
least 13 pieces remain and the five numeric fields are strict 64-bit integer literals (an
optional '-' and ASCII digits, nothing trimmed).  Pieces beyond the 13th are ignored.
Invalid lines go to a quarantine table with a reason: ``too_few_fields`` or ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.numbers import parse_int64
from clickflow.functions.text import split_dropping_trailing, with_column_once
from clickflow.schemas import VISIT_ACTION, VISIT_NUMERIC_FIELDS

N_FIELDS = len(VISIT_ACTION.fields)


def _parsed(lines: DataFrame, sep: str) -> DataFrame:
    pieces = split_dropping_trailing(F.col("value"), sep)
    parsed = with_column_once(lines.select("line_no", "value"), "_p", pieces)
    fields = []
    for i, field in enumerate(VISIT_ACTION.fields):
        raw = F.get(F.col("_p"), i)
        if field.name in VISIT_NUMERIC_FIELDS:
            fields.append(parse_int64(raw).alias(field.name))
        else:
            fields.append(raw.alias(field.name))
    typed = parsed.select("line_no", "value", F.size("_p").alias("_n"), *fields)
    numbers_ok = F.lit(True)
    for name in VISIT_NUMERIC_FIELDS:
        numbers_ok = numbers_ok & F.col(name).isNotNull()
    reason: Column = (F.when(F.col("_n") < N_FIELDS, "too_few_fields")
                      .when(~numbers_ok, "bad_number"))
    return typed.withColumn("reason", reason).drop("_n")


def parse_visit_log(lines: DataFrame, sep: str = "_", strict: bool = False) -> DataFrame:
    """All lines with their parsed fields and a ``reason`` (NULL for valid lines).

    With ``strict=True`` the job fails on the first invalid line it meets.
    """
    parsed = _parsed(lines, sep)
    if strict:
        parsed = parsed.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid visit-log line "), F.col("line_no").cast("string"),
                                   F.lit(": "), F.col("reason"))))
            .cast("string"))
    return parsed


def valid_visits(parsed: DataFrame) -> DataFrame:
    """Valid lines as typed visit rows: line_no plus the 13 fields, sentinels kept."""
    return parsed.where(F.col("reason").isNull()).select(
        "line_no", *[f.name for f in VISIT_ACTION.fields])


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their reason: line_no, value, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def ingest_visit_log(lines: DataFrame, visits_path: str, quarantine_path: str,
                     sep: str = "_", strict: bool = False) -> None:
    """Write valid rows to ``visits_path`` and rejected lines to ``quarantine_path`` (Parquet).

    Both outputs are complete overwrites, so a rerun after a failure gives the same tables.
    """
    parsed = parse_visit_log(lines, sep, strict)
    valid_visits(parsed).write.mode("overwrite").parquet(visits_path)
    if not strict:
        rejected_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    else:
        rejected_lines(parsed).limit(0).write.mode("overwrite").parquet(quarantine_path)
