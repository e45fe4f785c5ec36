import random
from collections import Counter
from itertools import combinations

import pytest

from clickflow.operators.sequences import frequent_page_sequences
from clickflow.schemas import VISIT_ACTION
from clickflow.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir


def _row(session, time, page):
    return (time[:10], 7, session, page, time, "null", -1, -1, "null", "null", "null", "null", 1)


def plain_sequences(rows, least_share):
    """List every sequence that each session contains."""
    sessions = {}
    for session, time, page in rows:
        sessions.setdefault(session, []).append((time, page))
    counts = Counter()
    for visits in sessions.values():
        pages = [page for _, page in sorted(visits)]
        counts.update({c for n in range(1, 5) for c in combinations(pages, n)})
    return [(list(s), n, n / len(sessions)) for s, n in counts.items() if n >= least_share * len(sessions)]


def test_equals_plain_enumeration(spark):
    rng = random.Random(3)
    time = lambda: f"2026-03-01 {rng.randrange(9, 12):02d}:{rng.randrange(3):02d}:{rng.randrange(20):02d}"
    rows = [(f"s{s}", time(), rng.choice([1, 1, 2, 3, 5, 8, 90])) for s in range(60) for _ in range(rng.randrange(1, 14))]
    rows += [("crawler", time(), rng.choice([1, 2, 3])) for _ in range(60)]  # long enough to be shortened
    rows += [("again", "2026-03-01 10:00:00", 5)] * 6  # equal visits, one after the other
    df = spark.createDataFrame([_row(*r) for r in rows], VISIT_ACTION)
    for share in (0.05, 0.25):
        assert_same_rows(frequent_page_sequences(df, share), plain_sequences(rows, share))
    assert frequent_page_sequences(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_plain_enumeration_on_stored_sessions(spark, scale):
    actions = read_table(spark, data_dir(scale), "visit_actions")
    short = actions.groupBy("session_id").count().where("count <= 25")
    actions = actions.join(short, "session_id", "left_semi")  # plain enumeration can't list longer ones
    rows = [tuple(r) for r in actions.select("session_id", "action_time", "page_id").collect()]
    assert_same_rows(frequent_page_sequences(actions, 0.03), plain_sequences(rows, 0.03))
