"""Near-duplicate documents by SimHash fingerprints, linked by the pigeonring principle.

Lay the 64 bits of two fingerprints out as a ring of eight bytes.  If they differ in at most d
bits, then from some byte on, every chain of 1 to 8 consecutive bytes differs in no more than
its share of the budget: length * d / 8 bits.  For d up to 3 this means that two bytes in a row
are equal and the three after them differ in at most one bit, so two of those three are equal
too.  Four equal bytes at known places make a join key; the chain budgets then discard most
pairs before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickflow.llm.common import fresh_name, keep_table
from clickflow.llm.components import connected_components

SEED = 42
RING = 8


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Each bit is 1 if it is set in over half of the shingles' 64-bit hashes; no words give 0."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 50_000):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + 50_000], stops[at:at + 50_000])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``; the fingerprint is a signed 64-bit integer."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


def _chain(start: int, length: int) -> int:
    """Signed mask of ``length`` consecutive bytes of the ring from byte ``start`` on."""
    mask = sum(0xFF << 8 * ((start + i) % RING) for i in range(length))
    return mask - (1 << 64) if mask >> 63 else mask


def _within_budgets(difference: Column, start: int, max_distance: int) -> Column:
    checks = [F.bit_count(difference.bitwiseAND(F.lit(_chain(start, n)))) <= n * max_distance // RING
              for n in range(2, RING + 1)]
    kept = checks[0]
    for check in checks[1:]:
        kept = kept & check
    return kept


def link_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b), a < b, that connect all fingerprints within ``max_distance`` bits.

    ``prints`` holds distinct fingerprints.  ``max_distance`` may be 0 to 3, for which the keys
    of the module's description lose no pair.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("the keys are exact for distances of 0 to 3 bits")
    p = F.col("fingerprint")
    keys = []
    for start in range(RING):
        for left_out in (2, 3, 4):
            held = _chain(start, 5) & ~_chain(start + left_out, 1)
            keys.append(F.struct(F.lit(3 * start + left_out - 2).cast("byte").alias("place"),
                                 p.bitwiseAND(F.lit(held)).alias("held")))
    keyed = prints.select(p, F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    start = (F.col("a.place") / 3).cast("int")
    budgets = F.lit(False)
    for i in range(RING):
        budgets = budgets | ((start == i) & _within_budgets(difference, i, max_distance))
    return (a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.held") == F.col("b.held"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & budgets)
            .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Texts whose fingerprints differ in at most ``max_distance`` bits are linked;
    component_id is the smallest doc_id that a chain of links reaches.  Null, empty and blank
    texts have fingerprint 0 and are linked like any other.  Repeated rows stay repeated; a
    null doc_id is never a component's id unless the component has no other.  Other columns
    are ignored.

    Documents are grouped by fingerprint before any comparison, so a thousand copies cost as
    much as one, and pairs of copies are never formed.
    """
    spark = docs.sparkSession
    prints = keep_table(spark, add_fingerprints(docs, shingle_words), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(link_fingerprints(groups.select("fingerprint"), max_distance))
    member = groups.join(linked, groups["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """``docs`` without near-duplicates: exactly one row of each group stays, with all columns unchanged.

    It is the row with the smallest doc_id.  Rows are told apart by a key of their own, so neither
    repeated nor missing doc_ids make a unique text go or a copy stay.
    """
    row, kept_row = fresh_name(docs, "row"), fresh_name(docs, "kept_row")
    keyed = keep_table(docs.sparkSession, docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    groups = near_duplicate_groups(keyed.select(F.col(row).alias("doc_id"), "text"), shingle_words, max_distance)
    ids = keyed.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = (groups.join(ids, groups["doc_id"] == ids["row"]).groupBy("component_id").agg(F.min(order).alias("first"))
             .select(F.col("first.row").alias(kept_row)))
    return keyed.join(first, F.col(row) == F.col(kept_row), "left_semi").drop(row)
