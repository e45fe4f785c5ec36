"""Hot-category reports over the visit-action log.

A visit row may record a click (``click_category_id`` not -1), an order or a payment
(comma-packed category lists, the text ``null`` when absent).  Category ids are compared as
text: a click id becomes its decimal text, and list elements are taken exactly as written.

Two counting rules exist:

* ``precedence`` -- a row counts as one kind only: a click, else an order, else a payment.
* ``independent`` -- clicks, orders and payments are counted separately, so one row may feed
  all three measures.

Both are computed in one scan and one aggregation: every row is expanded to its
(kind, category) pairs and the three measures are conditional counts, which Spark combines
map-side before the shuffle, so a hot category or session never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import split_list
from clickflow.operators.ranking import top_k, top_k_per_group

ABSENT_ID = -1
ABSENT_LIST = "null"
KINDS = ("click", "order", "pay")


def is_click() -> Column:
    return F.col("click_category_id") != ABSENT_ID


def has_order() -> Column:
    return F.col("order_category_ids") != ABSENT_LIST


def has_pay() -> Column:
    return F.col("pay_category_ids") != ABSENT_LIST


def action_kind() -> Column:
    """'click', else 'order', else 'pay', else NULL (the row is ignored)."""
    return (F.when(is_click(), "click")
            .when(has_order(), "order")
            .when(has_pay(), "pay"))


def classify_actions(actions: DataFrame) -> DataFrame:
    """Label each row with its kind under the precedence rule and the category ids it carries.

    Rows of no kind are dropped; a row with both a click and an order is a click only.
    Output: session_id, action_time, page_id, kind, category_ids (array of text ids).
    """
    kind = action_kind()
    ids = (F.when(is_click(), F.array(F.col("click_category_id").cast("string")))
           .when(has_order(), split_list("order_category_ids"))
           .when(has_pay(), split_list("pay_category_ids")))
    return (actions
            .select("session_id", "action_time", "page_id",
                    kind.alias("kind"), ids.alias("category_ids"))
            .where(F.col("kind").isNotNull()))


def _kind_groups() -> Column:
    """The three (kind, category ids) groups of a row; a group is NULL when absent."""
    return F.array(
        F.struct(F.lit("click").alias("kind"),
                 F.when(is_click(), F.array(F.col("click_category_id").cast("string"))).alias("ids")),
        F.struct(F.lit("order").alias("kind"),
                 F.when(has_order(), split_list("order_category_ids")).alias("ids")),
        F.struct(F.lit("pay").alias("kind"),
                 F.when(has_pay(), split_list("pay_category_ids")).alias("ids")))


def _action_pairs(actions: DataFrame, mode: str) -> DataFrame:
    """One row per (kind, category_id) contribution of each visit row.

    Built from generators only (no lambda functions), so the whole expansion stays inside
    generated code.
    """
    if mode == "precedence":
        ids = (F.when(is_click(), F.array(F.col("click_category_id").cast("string")))
               .when(has_order(), split_list("order_category_ids"))
               .when(has_pay(), split_list("pay_category_ids")))
        groups = actions.select(action_kind().alias("kind"), ids.alias("ids")).where("kind IS NOT NULL")
    elif mode == "independent":
        groups = actions.select(F.inline(_kind_groups()))
    else:
        raise ValueError(f"unknown counting mode {mode!r}; use 'precedence' or 'independent'")
    return groups.select("kind", F.explode("ids").alias("category_id"))


def category_action_counts(actions: DataFrame, mode: str = "precedence") -> DataFrame:
    """Click, order and payment counts for every category, without a limit.

    Output: category_id (text), click_count, order_count, pay_count (bigint); one row per
    category with at least one count.
    """
    pairs = _action_pairs(actions, mode)
    return pairs.groupBy("category_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in KINDS])


def hot_category_order() -> list[Column]:
    """Clicks, orders, payments descending, then the category id ascending as text."""
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def hot_categories(actions: DataFrame, n: int = 10, mode: str = "precedence",
                   complete: bool = False) -> DataFrame:
    """The ``n`` hottest categories, ranked 1..n.

    ``mode`` picks the counting rule; ``complete=True`` keeps only categories that were
    clicked, ordered and paid for (all three counts above zero) before ranking.
    """
    counts = category_action_counts(actions, mode)
    if complete:
        counts = counts.where((F.col("click_count") > 0) & (F.col("order_count") > 0)
                              & (F.col("pay_count") > 0))
    return top_k(counts, hot_category_order(), n).select(
        "category_id", "click_count", "order_count", "pay_count",
        F.col("rank").cast("int").alias("rank"))


def explode_category_ids(actions: DataFrame) -> DataFrame:
    """One row per element of the order and payment category lists, with its 1-based position.

    Both lists are expanded whether or not the row is also a click.
    Output: session_id, action_time, kind ('order' or 'pay'), category_id, position.
    """
    lists = F.array(
        F.struct(F.lit("order").alias("kind"),
                 F.when(has_order(), split_list("order_category_ids")).alias("ids")),
        F.struct(F.lit("pay").alias("kind"),
                 F.when(has_pay(), split_list("pay_category_ids")).alias("ids")))
    return (actions.select("session_id", "action_time", F.inline(lists))
            .select("session_id", "action_time", "kind", F.posexplode("ids").alias("_i", "category_id"))
            .select("session_id", "action_time", "kind", "category_id",
                    (F.col("_i") + 1).cast("int").alias("position")))


def click_rows(actions: DataFrame) -> DataFrame:
    return actions.where(is_click())


def category_session_click_counts(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session) over all click rows, repeats included."""
    return (click_rows(actions)
            .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def clicks_on_categories(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Click rows whose category (as text) is in ``categories.category_id``.

    ``categories`` must be small by construction (a top-n list); it is broadcast, so the
    visit log is filtered where it is read and never shuffled for the match.
    """
    keys = F.broadcast(categories.select(F.col("category_id").alias("_category")))
    text_id = F.col("click_category_id").cast("string")
    return (click_rows(actions)
            .join(keys, text_id == F.col("_category"), "left_semi"))


def category_top_sessions(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each of the ``n`` hottest categories, the ``k`` sessions that clicked it most.

    Sessions are ordered by clicks descending, then session_id ascending; rank is 1..k.
    The hot list is shared with every task through a broadcast join (it holds ``n`` rows),
    and each category keeps only its top ``k`` sessions per partition before the shuffle.
    """
    top = hot_categories(actions, n).select("category_id")
    counts = (clicks_on_categories(actions, top)
              .groupBy(F.col("click_category_id").cast("string").alias("category_id"), "session_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    ranked = top_k_per_group(counts, ["category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], k)
    return ranked.select("category_id", "session_id", "click_count",
                         F.col("rank").cast("int").alias("rank"))


def top_category_filter_audit(actions: DataFrame, n: int = 10) -> DataFrame:
    """Rows before and after filtering the log to clicks on the ``n`` hottest categories.

    One scan of the log for both counts: the hot list is broadcast into a left join that
    marks matching clicks, and both counts are taken in the same aggregation.
    """
    top = F.broadcast(hot_categories(actions, n)
                      .select(F.col("category_id").alias("_category"), F.lit(True).alias("_hit")))
    text_id = F.when(is_click(), F.col("click_category_id").cast("string"))
    marked = actions.select(text_id.alias("_id")).join(top, F.col("_id") == F.col("_category"), "left")
    return marked.agg(F.count(F.lit(1)).alias("rows_before"),
                      F.count("_hit").alias("rows_after"))
