import random
import tracemalloc

import numpy as np

from clickflow.llm import decontaminate


def edit_distance_inside(passage, text):
    """Fewest edits that turn ``passage`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(text, n, rng):
    for _ in range(n):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "#", text[at] + "#"]) + text[at + 1:]
    return text


def test_alignment_equals_full_edit_distance():
    rng = random.Random(4)
    for _ in range(200):
        passage = "".join(rng.choices("abc", k=rng.randrange(1, 14)))
        text = "".join(rng.choices("abc", k=rng.randrange(1, 20)))
        codes = [decontaminate.normalised(t) for t in (passage, text)]
        got = decontaminate.align(*codes, -len(passage), len(text))[0]
        assert got == edit_distance_inside(passage, text), (passage, text)


def test_finds_all_copies_within_the_budget_and_no_others():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(80)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(12)]
    index = decontaminate.PassageIndex.build(items, 0.08)
    for _ in range(150):
        i, passage = rng.choice(items)
        budget = int(index.budgets[i])
        n = rng.randrange(0, 2 * budget + 2)
        text = " ".join(rng.choices(words, k=40)) + " " + edited(passage, n, rng).upper() + "\n" + " ".join(rng.choices(words, k=20))
        true = edit_distance_inside(passage, " ".join(text.lower().split()))  # the amount of white space doesn't count
        found = [f for f in index.find(text) if f[0] == i]
        assert bool(found) == (true <= budget), (n, true, budget, found)
        if found:
            assert found[0][3] == true
    assert not index.find(" ".join(rng.choices(words, k=2000)))


def test_tables_with_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    benchmark = spark.createDataFrame([(1, "The same row twice, word for word."), (1, "The same row twice, word for word."),
                                       (2, None), (3, ""), (4, "one"), (5, "never to be seen in any text")],
                                      "item_id long, text string")
    expected = [(5, 1, 0, 34, 0)] * 2
    assert [tuple(r) for r in decontaminate.find_leaks(odd_docs, benchmark).collect()] == expected
    kept = decontaminate.drop_leaked(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 2
    monkeypatch.setattr(decontaminate, "PASSAGE_BLOCK", 20)  # several passes
    assert [tuple(r) for r in decontaminate.find_leaks(odd_docs, benchmark).collect()] == expected
    assert decontaminate.drop_leaked(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontaminate.find_leaks(no_docs, benchmark).count() == 0


def test_white_space_and_rulers_make_no_difference():
    passage = "The river crosses three countries\nand seven old towns, before it --------------- reaches the northern sea."
    index = decontaminate.PassageIndex.build([(1, passage)], 0.0)
    indented = "\n        ".join(passage.replace("-" * 15, "-" * 40).split())
    (found,) = index.find(f"Before.\n\n\n   {indented}   After.")
    assert found == (1, 13, 13 + len(indented), 0)
    assert not index.find(indented.replace("seven", "eight"))


def test_long_runs_and_patterns_stay_small(monkeypatch):
    code = [(i, f"def f{i}():\n" + " " * 40 + f"return {i}  # " + "-" * 60 + "0" * 50 + " = - = - = - = - = -") for i in range(60)]
    index = decontaminate.PassageIndex.build(code, 0.08)
    tracemalloc.start()
    for sign in [" ", "-", "0", "\n ", "= - "]:
        index.find(sign * (1_000_000 // len(sign)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 500e6
    monkeypatch.setattr(decontaminate, "PAIRS_TOGETHER", 100)
    assert [f[0] for f in index.find("x = 1\n" + code[7][1]) if f[3] == 0] == [7]


def test_short_passages_are_left_out(spark):
    docs = spark.createDataFrame([(1, "So he asked: What is it? Nobody knew.")], "doc_id long, text string")
    short = spark.createDataFrame([(1, "What is it?")], "item_id long, text string")
    assert decontaminate.find_leaks(docs, short).count() == 0
    assert decontaminate.find_leaks(docs, short, least_chars=10).count() == 1
