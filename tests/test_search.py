import random
from collections import Counter

import pytest

from clickflow.operators import search
from clickflow.plans import shop
from clickflow.schemas import VISIT_ACTION
from tests.helpers import assert_same_rows, data_dir, duck_rows


def _row(session, time, keyword="null", orders="null"):
    return (time[:10], 7, session, 1, time, keyword, -1, -1, orders, orders, "null", "null", 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_last_search_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(shop.order_last_search(spark, folder), duck_rows(folder, shop.ORDER_LAST_SEARCH_SQL))


def test_order_last_search_rules(spark):
    # Made-up sessions: searches at the order's own second, in an earlier hour, and in another session.
    rows = [_row("a", "2026-03-01 10:00:00", "Lamp"), _row("a", "2026-03-01 10:00:00", " lamp"),
            _row("a", "2026-03-01 12:30:00", orders="1"), _row("a", "2026-03-01 12:30:00", orders="1"),
            _row("a", "2026-03-01 12:30:01", "mat", "2"), _row("a", "2026-03-01 12:30:02", "later"),
            _row("b", "2026-03-01 12:30:00", orders="3"), _row("b", "2026-03-01 12:31:00", None, "4"), _row("b", "2026-03-01 12:32:00", "x")]
    got = search.order_last_search(spark.createDataFrame(rows, VISIT_ACTION))
    day = "2026-03-01 "
    assert_same_rows(got, [("a", day + "12:30:00", "1", day + "10:00:00", "Lamp")] * 2
                     + [("a", day + "12:30:01", "2", day + "12:30:01", "mat"),
                        ("b", day + "12:30:00", "3", None, None), ("b", day + "12:31:00", "4", None, None)])


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def plain_corrections(searches):
    """Compare every term with every other."""
    out = []
    for term, n in searches.items():
        near = [(edits_between(term, other), -m, other.encode(), other) for other, m in searches.items()
                if other != term and m >= 10 * n and abs(len(term) - len(other)) <= 2]
        near = [x for x in near if x[0] <= (1 if len(term) < 6 else 2)]
        if near:
            edits, m, _, other = min(near)
            out.append((term, n, other, -m, edits))
    return out


def test_corrections_equal_comparing_all_terms(spark):
    rng = random.Random(2)
    words = ["a", "b", "中", "灯", "中文", "lamp", "mats", "table", "tables", "garden chair", "桌子和椅子们", "é" * 7,
             "a very long search for a small wooden table", "x" * 23, "y" * 24, "z" * 25, "w" * 26, "q" * 27, "abc" * 40]
    searches = Counter({w: rng.choice([1, 15, 40, 200]) for w in words})
    for _ in range(500):
        term = rng.choice(words)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(term) + 1)
            term = rng.choice([term[:at] + rng.choice("abm中") + term[at:], term[:at] + term[at + 1:], term[:at] + "e" + term[at + 1:]])
        if term.strip() == term and term:
            searches[term] += rng.choice([1, 1, 2, 12])
    rows = [_row("s", "2026-03-01 10:00:00", t) for t, n in searches.items() for _ in range(n)] + [_row("s", "2026-03-01 10:00:00", " ")] * 99
    expected = plain_corrections(searches)
    assert len(expected) > 100 and {e[4] for e in expected} == {1, 2}
    assert_same_rows(search.search_term_corrections(spark.createDataFrame(rows, VISIT_ACTION)), expected)
    assert search.search_term_corrections(spark.createDataFrame([], VISIT_ACTION)).count() == 0
