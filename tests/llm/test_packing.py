import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickflow.llm.packing import WordTokenizer, pack_documents, piece_lengths

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def definition():
    with open(VOCABULARY, encoding="utf-8") as f:
        return f.read()


def test_lengths_are_the_binary_digits():
    for n in [1, 2, 3, 2047, 2048, 2049, 5000, 4096]:
        lengths = piece_lengths(n, 2048)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(x & (x - 1) == 0 for x in lengths) and len(set(lengths) - {2048}) == len([x for x in lengths if x < 2048])


def test_word_cache_gives_the_tokenizers_own_ids(definition):
    plain = Tokenizer.from_file(VOCABULARY)
    signs = ["a", "B", "é", "é", "́", " ", "\n", "\t", "\r", "\x1c", " ", " ", "'s", "'LL", "7", "٣", "ß",
             "İ", "中", "\U0001F600", "<|endoftext|>", "<|end", "oftext|>", "...", "\x00", "Σ"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    ours = WordTokenizer(definition)
    for text in texts:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_words_are_encoded_but_not_kept(definition):
    ours, line = WordTokenizer(definition), "中文文本没有空格" * 200
    ids = ours.encode(f"short {line} short")
    assert np.frombuffer(ids, "<u4").tolist() == ours.tokenizer.encode(f"short {line} short", add_special_tokens=False).ids
    assert set(ours) == {"short"}


def test_pieces_rebuild_each_document(spark, odd_docs, no_docs, definition):
    plain = Tokenizer.from_file(VOCABULARY)
    rows = pack_documents(odd_docs, definition, end_id=1, max_length=256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) and {r.offset for r in rows} == {0}
    assert all(r.sequence_id & 15 == r.length.bit_length() - 1 for r in rows)
    for doc in odd_docs.collect():
        own = sorted((r.start, r.sequence_id, r.ids) for r in rows if r.doc_id == doc.doc_id)
        copies = 2 if doc.doc_id == 5 else 1
        ids = np.frombuffer(b"".join(x[2] for x in own[::copies]), "<u4").tolist()
        assert ids == plain.encode(doc.text or "", add_special_tokens=False).ids + [1]
    assert pack_documents(no_docs, definition, 1).count() == 0
    with pytest.raises(ValueError):
        pack_documents(no_docs, definition, 1, max_length=1000)
