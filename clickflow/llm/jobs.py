"""Complete corpus jobs: each reads a folder of tables and returns its whole result."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickflow.llm import (clustering, decontaminate, language, lexical_search, packing, personal_data, quality, repeats,
                           sentence_pieces, simhash, topk, url_rules)
from clickflow.sources.tables import read_table

#: (host, path, verdict): which parts of the crawl to use.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SHINGLE_WORDS, MAX_DISTANCE = 3, 3
REPEAT_WORDS = 35
SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(v).alias(n) for v, n in zip(rule, ("host", "path", "verdict")))) for rule in URL_RULES))))
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules)


def surrogate_key(spark: SparkSession) -> str:
    """The session setting ``clickflow.surrogates.key``.

    Without one, a random key is drawn and surrogates differ from run to run.
    """
    return spark.conf.get("clickflow.surrogates.key", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their personal data replaced by surrogates."""
    return personal_data.pseudonymise(read_table(spark, folder, "documents"), surrogate_key(spark))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner-product matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5, scale=256)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    held_out marks the other quarter, on which the accuracy can be measured.
    """
    docs = read_table(spark, folder, "documents")
    held_out = language.is_held_out(F.col("doc_id"))
    model = language.learn_filter(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DISTANCE)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a benchmark passage in the documents, with its place and edits."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document and whether it should be kept."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.learn_quality(docs))


def tokenizer_definition(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into power-of-two token sequences, with a checksum per piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_definition(),
                                    END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of every document after passages repeated anywhere are cut."""
    cut = repeats.remove_repeats(read_table(spark, folder, "documents"), REPEAT_WORDS)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def piece_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """The content of a SentencePiece model; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's token ids, and a digest of the text they decode to."""
    coded = sentence_pieces.encode_and_decode(read_table(spark, folder, "documents"), piece_model())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "agrees")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its distance to the centroid, and how compact the clusters are."""
    members, clusters = clustering.cluster_vectors(read_table(spark, folder, "embeddings"), k=40, rounds=5,
                                                   scale=256, dimensions=64, seed=2)
    summary = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.col("total_inertia").alias("inertia"),
                              F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, by rare common words."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)
