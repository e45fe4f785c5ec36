import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickflow.session import new_work_folder
from clickflow.streaming.merged_state import MergedState

SCHEMA = "dt string, k string, count long"


def batch(spark, number):
    """Made-up increments: every batch adds to one common key, one of its own and one without a day."""
    return spark.createDataFrame([("d1", "x", 1), (f"d{number}", f"k{number}", number), (None, "x", 2)], SCHEMA)


def totals(state, spark, before=None, where=None):
    return {(r.dt, r.k): r["count"] for r in state.read_latest(spark, before, where).collect()}


def expected(batches):
    out = {("d1", "x"): len(batches), (None, "x"): 2 * len(batches)} if batches else {}
    for b in batches:
        out[f"d{b}", f"k{b}"] = b
    return out


def test_a_batch_reads_few_folders_and_retries_change_nothing(spark):
    path, schema = new_work_folder(spark, "t-merged"), StructType.fromDDL(SCHEMA)
    state = MergedState(path, schema, ["dt", "k"], fan_in=3)
    most = 0
    for b in range(28):
        state.write_batch(batch(spark, b), b, mark=10 * b)
        if b in (0, 8, 13, 26):
            before = totals(state, spark, before=b)
            state = MergedState(path, schema, ["dt", "k"], fan_in=3)  # a new process retries the batch
            assert totals(state, spark, before=b) == before == expected(range(b))
            state.write_batch(batch(spark, b), b, mark=10 * b)
            assert totals(state, spark) == expected(range(b + 1))
        manifest = state.manifest_before(spark, b + 1)
        assert manifest.mark == 10 * b
        assert [f.first for f in manifest.folders] == [0] + [f.last + 1 for f in manifest.folders[:-1]]
        most = max(most, len(manifest.folders))
    assert most == 6  # two folders on each of the levels 0, 1 and 2, after 26 batches
    assert totals(state, spark) == expected(range(28))
    assert totals(state, spark, where=F.col("dt") == "d5") == {("d5", "k5"): 5}


def test_other_aggregates_and_empty_state(spark):
    state = MergedState(new_work_folder(spark, "t-merged-max"), StructType.fromDDL("k string, n long"), ["k"], F.max, fan_in=2)
    assert state.read_latest(spark).count() == 0
    for b, n in enumerate([3, 5, 4]):
        state.write_batch(spark.createDataFrame([("a", n)], "k string, n long"), b)
    state.write_batch(spark.createDataFrame([], "k string, n long"), 7)  # batch numbers may have gaps
    assert [tuple(r) for r in state.read_latest(spark).collect()] == [("a", 5)]
    with pytest.raises(ValueError):
        MergedState("x", state.schema, ["k"], fan_in=1)
