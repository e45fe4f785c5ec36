import math
import random
import re
from collections import Counter

import pytest

from clickflow.llm import lexical_search
from clickflow.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, queries, k):
    """Score every document for every query."""
    counts = [(i, Counter(terms_of(text))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("cells, together", [(600, 6000), (8_000_000, 12)])
def test_equals_scoring_everything(spark, monkeypatch, cells, together):
    monkeypatch.setattr(lexical_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(lexical_search, "TERMS_TOGETHER", together)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 3)
    monkeypatch.setattr(lexical_search, "SIMILAR_GROUPS", 5)
    rng = random.Random(8)
    words = ["The", "the", "İs", "été", "x9", "中文", "a_b", "z" * 300, "7"] + [f"w{i}" for i in range(40)]
    pick = lambda n: " ".join(words[min(int(rng.expovariate(.12)), len(words) - 1)] for _ in range(n))
    docs = [(i, pick(rng.randrange(1, 40))) for i in range(300)]
    docs += [(i, "w1 w2, w3! w3") for i in range(300, 400)]  # copies, so many ties
    docs += [(7, docs[7][1]), (None, "w1 w2"), (400, None), (401, ""), (402, "-- !"), (403, "w5 " * 20_000)]
    queries = [(i, pick(12)) for i in range(9)] + [(9, None), (10, "nowhere"), (11, "w1"), (12, "w5 w5 W5")]
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*q, 0) for q in queries], "item_id long, text string, rank int")
    got = search_documents(table, asked, 10)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, queries, 10)


def test_odd_queries_and_empty_tables(spark, odd_docs, no_docs):
    asked = spark.createDataFrame([(1, "same"), (1, "long"), (None, "row")], "item_id long, text string")
    got = search_documents(odd_docs, asked, 5).collect()
    assert sorted({(r.item_id or 0, r.doc_id) for r in got}) == [(0, 5), (1, 5), (1, 7)] and len(got) == 5
    assert search_documents(no_docs, asked, 5).count() == 0
    assert search_documents(odd_docs, asked.limit(0), 5).count() == 0
