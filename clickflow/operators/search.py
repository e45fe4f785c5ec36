"""What searches lead to, and which search terms are misspelt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators.traffic import search_term
from clickflow.operators.visits import ABSENT_TEXT

MINUTE = 16  # length of the 'yyyy-MM-dd HH:mm' prefix of action_time
#: A correction has this many times the searches of the term to correct.
MORE_SEARCHES = 10
#: Terms below this length may be one edit away from their correction, others two.
SHORT_TERM = 6
#: Longest term that is found by the texts which deletions leave; longer ones share a segment.
LONGEST_DELETED = 24


def order_last_search(actions: DataFrame) -> DataFrame:
    """Each order with the last search at or before its time in its session.

    Of several searches at that time, the last in byte order counts.  Times are text, compared
    as such.  Output: session_id, order_time, order_product_ids, search_time, search_keyword;
    the last two are NULL without such a search.

    Sessions are searched minute by minute, and the last search of each minute is then carried
    on to the session's later minutes, so a session with a large share of all rows is spread
    over many tasks.
    """
    ordered = F.coalesce(F.col("order_product_ids") != ABSENT_TEXT, F.lit(False))
    searched = F.coalesce(F.col("search_keyword") != ABSENT_TEXT, F.lit(False))
    minute = ["session_id", "minute"]
    rows = actions.where(ordered | searched).select(
        "session_id", F.substring("action_time", 1, MINUTE).alias("minute"), "action_time", "order_product_ids",
        ordered.alias("ordered"), F.when(searched, F.struct(F.col("action_time").alias("time"), "search_keyword")).alias("search"))
    # The greatest (time, keyword) up to an order is its last search; rows of equal time see each other.
    within = Window.partitionBy(*minute).orderBy("action_time")
    orders = rows.withColumn("search", F.max("search").over(within)).where("ordered")
    earlier = Window.partitionBy("session_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(*minute).agg(F.max("search").alias("last"))
               .select(*minute, F.max("last").over(earlier).alias("carried")).where("carried IS NOT NULL"))
    last = F.coalesce("search", "carried")
    return orders.join(carried, minute, "left").select(
        "session_id", F.col("action_time").alias("order_time"), "order_product_ids",
        last["time"].alias("search_time"), last["search_keyword"].alias("search_keyword"))


def _deletions(texts: str) -> str:
    """SQL for all texts that deleting one character of one of ``texts`` leaves."""
    return (f"array_distinct(flatten(transform({texts}, t -> transform(sequence(1, greatest(length(t), 1)), "
            "i -> concat(substring(t, 1, i - 1), substring(t, i + 1))))))")


def _segments(length: str, shifts: str) -> str:
    """SQL for the three segments of a term of ``length`` characters, as found in ``term`` at each shift."""
    return (f"flatten(transform(sequence(0, 2), s -> transform({shifts}, d -> concat_ws(' ', 's', {length}, s, "
            f"substring(term, greatest(1, 1 + s * ({length} div 3) + d), {length} div 3)))))")


def _keys(correct: bool) -> Column:
    """Texts that a term shares with every term in reach.

    If two terms are n edits apart, deleting up to n characters of each can leave the same
    text.  For long terms that gives too many texts; but two edits leave one of three segments
    whole, at most two places further on.
    """
    one = _deletions("array(term)")
    tagged = "transform(array_union({}, {}), t -> concat('{} ', t))"
    up_to_one = tagged.format("array(term)", one, 1)
    up_to_two = tagged.format(f"array_union(array(term), {one})", _deletions(one), 2)
    size = "length(term)"
    if not correct:
        return F.expr(f"CASE WHEN {size} < {SHORT_TERM} THEN {up_to_one} WHEN {size} <= {LONGEST_DELETED} THEN {up_to_two} "
                      f"ELSE {_segments(size, 'array(0)')} END")
    every = _segments("n", "sequence(-2, 2)")
    return F.expr(f"""concat(
        CASE WHEN {size} <= {SHORT_TERM} THEN {up_to_one} ELSE array() END,
        CASE WHEN {size} BETWEEN {SHORT_TERM - 2} AND {LONGEST_DELETED + 2} THEN {up_to_two} ELSE array() END,
        CASE WHEN {size} >= {LONGEST_DELETED - 1}
             THEN array_distinct(flatten(transform(sequence({size} - 2, {size} + 2), n -> {every}))) ELSE array() END)""")


def search_term_corrections(actions: DataFrame) -> DataFrame:
    """Search terms with a much more frequent term one or two edits away.

    An edit inserts, deletes or replaces one character.  Output: term, searches, correction,
    correction_searches, edits.  The correction has the fewest edits, then the most searches,
    then comes first in byte order.

    Terms meet only where they share a key, so no term is compared with all others.
    """
    terms = (actions.where(F.col("search_keyword") != ABSENT_TEXT).groupBy("search_keyword").count()
             .groupBy(search_term("search_keyword").alias("term")).agg(F.sum("count").alias("searches"))
             .where("term <> ''"))
    wrong = terms.select("term", "searches", F.explode(_keys(correct=False)).alias("key"))
    right = (terms.where(F.col("searches") >= MORE_SEARCHES)
             .select(F.col("term").alias("correction"), F.col("searches").alias("correction_searches"),
                     F.explode(_keys(correct=True)).alias("key")))
    pairs = (wrong.join(right, "key").where(F.col("correction_searches") >= MORE_SEARCHES * F.col("searches"))
             .select("term", "searches", "correction", "correction_searches").distinct()
             .withColumn("edits", F.levenshtein("term", "correction", 2)))
    near = pairs.where((F.col("edits") >= 1) & ((F.col("edits") == 1) | (F.length("term") >= SHORT_TERM)))
    best = F.min(F.struct("edits", (-F.col("correction_searches")).alias("fewer"), "correction")).alias("best")
    return (near.groupBy("term", "searches").agg(best)
            .select("term", "searches", "best.correction", (-F.col("best.fewer")).alias("correction_searches"), "best.edits"))
