import random
import re

import xxhash
from pyspark.sql import Row

from clickflow.llm import simhash


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    """(label of each position) by repeated relabelling over all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_equals_the_definition():
    rng = random.Random(5)
    texts = [None, "", " \t", "One", "ÀB cd", *(" ".join(rng.choices(["Ab", "é", "x y", "\x1c", "q\n", "zz"], k=rng.randrange(1, 60))) for _ in range(60))]
    for text in texts:
        assert simhash.fingerprint(text, 3) == plain_fingerprint(text, 3), repr(text)


def test_links_connect_exactly_the_pairs_within_reach(spark):
    rng = random.Random(2)
    prints = {0, (1 << 64) - 1}
    while len(prints) < 260:  # chains of fingerprints that differ in one to five random bits
        base = rng.choice([*prints, rng.getrandbits(64)])
        for bit in rng.sample(range(64), rng.randrange(1, 6)):
            base ^= 1 << bit
        prints.add(base)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for distance in (0, 1, 3):
        links = simhash.link_fingerprints(spark.createDataFrame(signed, "fingerprint long"), distance)
        got = {tuple(r) for r in links.distinct().collect()}
        assert got == {(a, b) for a, in signed for b, in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_groups_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(9)
    base = [" ".join(rng.choices("abcdefghijk", k=200)) for _ in range(4)]
    texts = [b.replace("a", rng.choice("abcd"), rng.randrange(3)) for b in base * 12] + [None, "", "x"]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()}
    label = plain_components([plain_fingerprint(t, 3) for _, t in rows], 3)
    members = {}
    for (doc_id, _), group in zip(rows, label):
        members.setdefault(group, []).append(doc_id)
    assert got == {d: min(ids) for ids in members.values() for d in ids}
    assert simhash.near_duplicate_groups(odd_docs, 3, 3).count() == odd_docs.count()
    assert simhash.near_duplicate_groups(no_docs, 3, 3).count() == 0
    kept = simhash.keep_one_per_group(odd_docs, 3, 3)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7]


def test_one_row_per_group_whatever_the_ids(spark):
    # Made-up texts: a copy shares its id with a unique text, copies lack an id, and a row is repeated.
    copied, unique, nameless, repeated = (" ".join(random.Random(i).choices("abcdefghijk", k=200)) for i in range(4))
    rows = [(2, copied), (1, copied), (2, unique), (None, nameless), (None, nameless), (3, repeated), (3, repeated)]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3).collect()
    assert sorted(map(str, kept)) == sorted(str(Row(doc_id=i, text=t)) for i, t in [(1, copied), (2, unique), (None, nameless), (3, repeated)])
