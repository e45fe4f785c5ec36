"""Functions callable by name from SQL.

Scalar functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``), so they are
inlined into the plan and run as native, code-generated expressions.  The truncated-mean
aggregate keeps its running state native as well: callers aggregate partial sums and counts
with built-in ``sum``/``count`` (combined map-side), and the registered aggregate only merges
those partial states and finishes the mean, so it never sees raw rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

NAME_LABEL = "Name："  # label put before user names; the colon is full-width (U+FF1A)
CONSTANT_AGE = 18


def register_name_label(spark: SparkSession, name: str = "name_label") -> str:
    """``name_label(username)``: the label followed by the name; NULL names read 'null'."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(username STRING) RETURNS STRING "
              f"RETURN concat('{NAME_LABEL}', coalesce(username, 'null'))")
    return name


def register_constant_age(spark: SparkSession, name: str = "constant_age") -> str:
    """``constant_age(age)``: the constant age, whatever the argument holds (NULL included)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age BIGINT) RETURNS INT "
              f"RETURN {CONSTANT_AGE}")
    return name


@F.pandas_udf(LongType())
def _merge_truncated_mean(partial_sums: pd.Series, partial_counts: pd.Series) -> float:
    total = sum(int(x) for x in partial_sums.dropna())
    n = sum(int(x) for x in partial_counts.dropna())
    if n == 0:
        return None
    quotient = abs(total) // n
    return quotient if total >= 0 else -quotient


def register_truncated_mean(spark: SparkSession, name: str = "merge_truncated_mean") -> str:
    """Register the aggregate ``name(partial_sum, partial_count)``.

    It merges partial (sum, count) states and returns the mean truncated toward zero, or
    NULL when the total count is zero.  Arithmetic is exact (Python integers).
    """
    spark.udf.register(name, _merge_truncated_mean)
    return name
