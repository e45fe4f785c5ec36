"""Turn a folder of raw documents into packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents, so a lost executor costs one stage at most
and every stage works on all that the one before kept.

    python corpus_pipeline.py /data/warehouse /data/training/sequences
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm import decontaminate, jobs, packing, personal_data, quality, simhash
from clickflow.llm.common import keep_table
from clickflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model, learned from ``docs``, rejects."""
    return quality.keep_good(docs, quality.learn_quality(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, jobs.SHINGLE_WORDS, jobs.MAX_DISTANCE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark table."""
    return decontaminate.drop_leaked(docs, read_table(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by surrogates."""
    return personal_data.pseudonymise(docs, jobs.surrogate_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and cut them into sequences of power-of-two length."""
    return packing.pack_documents(docs, jobs.tokenizer_definition(), jobs.END_OF_DOCUMENT, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep_table(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)


if __name__ == "__main__":
    from clickflow.session import build_session

    run(build_session(), sys.argv[1]).write.partitionBy("length").parquet(sys.argv[2])
