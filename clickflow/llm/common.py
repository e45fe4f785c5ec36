"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clickflow.session import new_work_folder


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep_table(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Every later use reads the same rows, also after executors were lost, and the work before
    it is not repeated.
    """
    path = new_work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def filter_texts(docs: DataFrame, make_test: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes a test, with all columns unchanged.

    ``make_test`` runs once per task and returns the test.  Rows are judged where they are
    scanned: no shuffle, and repeated rows or repeated ids need no care.
    """
    text = next(i for i, c in enumerate(docs.columns) if c.lower() == "text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in batches:
            yield batch.filter(pa.array([test(t.as_py()) for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
