import math
import random

from clickflow.llm import topk


def brute_force(rows, queries, k):
    usable = {i: [math.floor(256 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in usable:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 7)
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.0, 0.5, -0.25, rng.uniform(-1, 1)]) for _ in range(8)]) for i in range(200)]
    rows += [(i, rows[7][1]) for i in range(200, 260)]  # one frequent vector, so many ties
    rows += [(300, None), (350, [1.0, None]), (400, [float("nan")]), (450, [float("inf")] * 8), (500, []), (501, [0.5])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    got = topk.top_k(df, df.where("vec_id % 50 = 0"), 5, 256)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, range(0, 501, 50), 5)
    few = df.where("vec_id < 3")
    assert sorted(map(tuple, topk.top_k(few, few, 5, 256).collect())) == brute_force(rows[:3], range(3), 5)
    assert topk.top_k(df.limit(0), df.limit(0), 5, 256).count() == 0


def test_null_ids_and_repeated_rows(spark):
    big = 2 ** 53
    rows = [(big + i, [float(i), 1.0]) for i in range(1, 8)]
    queries = [rows[0], rows[0], (None, [9.0, 9.0]), (big + 1, [-1.0, 0.0])]
    candidates = spark.createDataFrame(rows + [rows[6], (None, [99.0, 99.0]), (None, None)], "vec_id long, embedding array<double>")
    got = topk.top_k(candidates, spark.createDataFrame(queries, candidates.schema), 3, 1).collect()
    assert sorted(map(tuple, got)) == sorted(
        [(big + 1, n + 1, big + i, i + 1) for n, i in enumerate([7, 7, 6])]
        + [(big + 1, n + 1, big + i, -i) for n, i in enumerate([2, 3, 4])])
