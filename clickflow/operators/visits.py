"""Conform the raw visit table to a typed form: sentinels become NULL, lists become arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import split_list

ABSENT_ID = -1
ABSENT_TEXT = "null"
LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def normalize_visit_actions(actions: DataFrame) -> DataFrame:
    """One row per input row with sentinels turned into NULLs and id lists into arrays."""
    out = []
    for name in actions.columns:
        c = F.col(name)
        if name in ("click_category_id", "click_product_id"):
            out.append(F.when(c != ABSENT_ID, c).alias(name))
        elif name == "search_keyword":
            out.append(F.when(c != ABSENT_TEXT, c).alias(name))
        elif name in LIST_COLUMNS:
            out.append(F.when(c != ABSENT_TEXT, split_list(c)).alias(name))
        else:
            out.append(c)
    return actions.select(*out)
