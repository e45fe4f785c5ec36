"""Top-k helpers: global top-k with a dense position, and top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``, numbered 1..k in ``rank_col``.

    The limit runs first (a bounded take-ordered per partition, then a merge of at most
    ``k`` rows per partition), so the numbering window only ever sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order))).orderBy(rank_col)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", ties: bool = False) -> DataFrame:
    """Rows of ``df`` ranked within each group under ``order``, keeping ranks up to ``k``.

    With ``ties=False`` each group keeps at most ``k`` rows numbered 1..k; with ``ties=True``
    ranks follow SQL ``rank()`` (ties share a rank and leave gaps), so a group may keep more.
    A rank filter over a window lets Spark cut each group to ``k`` rows before the shuffle
    (a partial window group limit), so a large group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)
