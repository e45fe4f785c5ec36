"""Cut tokenised documents into sequences of power-of-two length.

A document of n tokens is cut along the binary digits of n: full pieces of the maximum
length first, then one piece for each set bit of the rest.  Each piece is a training sequence
of its own, so no sequence holds text of two documents and none needs padding.  Pieces of
equal length form a bucket; a batch taken from one bucket has one shape.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")
#: Words that a Python worker keeps with their token ids; later and longer ones are encoded each time.
CACHED_WORDS, CACHED_LENGTH = 1_200_000, 32


def piece_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Powers of two, longest first, that add up to ``n_tokens``."""
    full, rest = divmod(n_tokens, max_length)
    bits = [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]
    return [max_length] * full + bits


class WordTokenizer(dict):
    """Token ids of whole texts, as unsigned 32-bit integers.

    For a tokenizer that never joins characters across a blank or a line feed, a text's ids
    are those of its blank-separated words in order.  The dictionary holds the ids of the short
    words seen so far; a text without blanks is one long word and isn't kept.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(definition)


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, max_length: int = 2048) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut them into power-of-two sequences.

    ``tokenizer_json`` is the content of a tokenizer definition whose pre-tokenizer drops white
    space; ``end_id`` closes each document.  ``max_length`` must be a power of two.

    Returns one row per piece: doc_id, start (tokens of the document before it), length,
    ids (little-endian unsigned 32-bit token ids), doc_tokens, sequence_id and offset (always
    0, as a piece fills its sequence).  The lowest four bits of sequence_id are the bucket,
    log2 of the length.  A null or empty text gives one piece with only the end id.  Repeated
    rows give repeated pieces under new sequence ids; other columns are ignored.  The work is
    one pass over the scan without a shuffle, so long or frequent texts need no special care.
    """
    if max_length & (max_length - 1) or not 0 < max_length < 1 << 16:
        raise ValueError("max_length must be a power of two below 65,536")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = array("I", [end_id]).tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = tokenizer.encode(text or "") + end
                    start = 0
                    for length in piece_lengths(len(ids) // 4, max_length):
                        rows.append((doc_id, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4))
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long")
    bucket = F.log2("length").cast("long")
    return pieces.select("*", (F.monotonically_increasing_id() * 16 + bucket).alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))
