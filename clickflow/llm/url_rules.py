"""Judge URLs by allow and block rules with a sort-merge range join.

A URL's key is its host with the labels reversed, a slash, and the path.  All keys that a rule
fits start with the rule's own key, so a rule covers an interval of the sorted keys, and two
rules' intervals are nested or apart.  One sweep over rules and URLs in key order keeps a stack
of the rules that are open, a column per level; the innermost one that covers a key decides.

The sweep runs in ranges of keys side by side.  What a range leaves open is handed on through a
table with one row per range, so a host with a large share of all URLs is spread over ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickflow.llm.common import keep_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Order of events at the same key: a rule opens, URLs are looked up, a rule closes.
OPENS, ASKS, CLOSES = 0, 1, 2


def url_host(url: Column) -> Column:
    """The host in lower-case letters; empty without one."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def _innermost(asked: DataFrame, rules: DataFrame) -> DataFrame:
    """``asked`` (key, ...) with the innermost rule whose key starts it, as struct ``found``.

    ``rules`` holds distinct keys.
    """
    spark = asked.sparkSession
    others = [c for c in asked.columns if c != "key"]
    event = lambda df, kind, step, key: df.select(
        key.alias("key"), F.lit(kind).alias("kind"), F.lit(step).alias("step"), F.struct(*rules.columns).alias("own"))
    k = F.col("key")
    events = (event(rules, OPENS, 1, k).unionByName(event(rules, CLOSES, -1, F.concat(k, F.unhex(F.lit("FF")))))
              .unionByName(asked.withColumns({"kind": F.lit(ASKS), "step": F.lit(0)}), allowMissingColumns=True))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ["key", "kind", *others]
    swept = keep_table(spark, events.repartitionByRange(ranges, *ordered).withColumn("range", F.spark_partition_id()), "ranges")

    # One row per range from here on, so an unpartitioned window holds few rows.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    open_before = swept.groupBy("range").agg(F.sum("step").alias("left")).select(
        "range", F.coalesce(F.sum("left").over(before), F.lit(0)).alias("open_before"))
    here = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    levelled = keep_table(spark, swept.join(F.broadcast(open_before), "range").withColumn(
        "level", F.col("open_before") + F.sum("step").over(here)).drop("open_before", "step"), "levels")
    deepest = levelled.where(F.col("kind") == OPENS).agg(F.max("level")).first()[0] or 0
    if not deepest:
        return asked.withColumn("found", F.lit(None).cast(rules.select(F.struct("*").alias("s")).schema["s"].dataType))

    opened = lambda n: F.when((F.col("kind") == OPENS) & (F.col("level") == n), F.col("own"))
    handed_on = levelled.groupBy("range").agg(
        *(F.max_by(opened(n), F.when(opened(n).isNotNull(), F.col("key"))).alias(f"s{n}") for n in range(1, deepest + 1))).select(
        "range", *(F.last(f"s{n}", True).over(before).alias(f"before{n}") for n in range(1, deepest + 1)))
    stack = levelled.join(F.broadcast(handed_on), "range").select(
        "key", "kind", *others, *(F.coalesce(F.last(opened(n), True).over(here), F.col(f"before{n}")).alias(f"s{n}")
                                  for n in range(1, deepest + 1)))
    covers = lambda n: F.when(F.startswith(F.col("key"), F.col(f"s{n}.key")), F.col(f"s{n}"))
    return stack.where(F.col("kind") == ASKS).select(
        "key", *others, F.coalesce(*(covers(n) for n in range(deepest, 0, -1))).alias("found"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Apply ``rules`` (host, path, verdict) to the url of every row of ``pages`` (page_id, url).

    A rule fits its host and all subdomains, where the URL's path starts with the rule's path.
    The longest fitting rule wins, of equally long ones that with the longer host.  Returns
    page_id, host, path, rule (host and path of the rule, or null) and verdict (the rule's, or
    ``otherwise``).

    A null URL, or one without ``://``, has empty host and path and fits no rule.  Of rules with
    equal host and path, ``block`` wins.  Rules with a null field are ignored, rule hosts are
    lower-cased.  Repeated pages stay repeated; other columns are ignored.
    """
    host = F.translate("host", _UPPER, _LOWER)
    rules = (rules.dropna(subset=["host", "path", "verdict"]).where(F.col("host") != "")
             .groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict"))
             .select(_key(_labels(F.col("host")), F.col("path")).alias("key"),
                     F.concat("host", "path").alias("rule"), "verdict",
                     F.size(_labels(F.col("host"))).alias("labels")))
    depths = sorted(r.labels for r in rules.select("labels").distinct().collect())
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = _labels(F.col("host"))
    known = F.array(*(F.when(F.size(labels) >= n, F.lit(n)) for n in depths)).cast("array<int>")
    asked = (split.select("host", "path").where(F.col("host") != "").distinct()
             .withColumn("depth", F.explode(F.array_compact(known)))
             .withColumn("key", _key(F.slice(labels, F.lit(1), F.col("depth")), F.col("path"))))
    best = (_innermost(asked, rules).where(F.col("found").isNotNull()).groupBy("host", "path")
            .agg(F.max_by("found", F.struct(F.length("found.rule"), "depth")).alias("found")))
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
