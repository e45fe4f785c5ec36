import random
from collections import Counter

import pytest

from clickflow.llm import repeats


def plain(rows, window):
    """(doc_id, kept text, n_words, n_removed) by comparing all windows of all texts."""
    split = [[w.decode() for w in repeats.words_of(t)] for _, t in rows]
    seen = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, split):
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("group_pieces", [5000, 3])
def test_equals_comparison_of_all_windows(spark, monkeypatch, group_pieces):
    monkeypatch.setattr(repeats, "GROUP_PIECES", group_pieces)
    rng = random.Random(7)
    words = ["a", "b", "é", "The", "the", "x,", "\x1c", *(f"w{i}" for i in range(400))]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = [text(n) for n in (8, 11, 12, 13, 30, 80)]
    rows = []
    for i in range(120):
        parts = [text(rng.randrange(0, 40)), rng.choice(shared), text(rng.randrange(0, 20)), rng.choice([*shared, ""])]
        rows.append((i, "\n".join(parts)))
    rows += [(200, None), (201, ""), (202, " \t"), (203, "a " * 60), (204, "a b " * 11), (205, rows[3][1]), (205, rows[3][1]),
             (None, text(12)), (206, shared[3]), (207, "z " * 11 + "end")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = sorted(map(tuple, repeats.remove_repeats(docs, 12).collect()), key=repr)
    assert got == plain(rows, 12)


def test_thousands_of_equal_rows_without_an_id(spark):
    words = [f"w{i}" for i in range(300)]
    copies = spark.range(4000).selectExpr("cast(null as long) as doc_id").crossJoin(
        spark.createDataFrame([(" ".join(words),)], "text string"))
    single = spark.createDataFrame([(1, " ".join(["new", *words[:20], "start", *words[250:]]))], "doc_id long, text string")
    got = repeats.remove_repeats(copies.union(single), 35).groupBy("doc_id", "text", "n_removed").count().collect()
    assert {tuple(r) for r in got} == {(None, "", 300, 4000), (1, "new " + " ".join([*words[:20], "start"]), 50, 1)}


def test_odd_rows_and_short_windows(odd_docs, no_docs):
    assert repeats.remove_repeats(odd_docs, 35).count() == odd_docs.count()
    assert repeats.remove_repeats(no_docs, 35).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(no_docs, 7)
