import os
import random

import numpy as np
import pytest

from clickflow.llm import sentence_pieces
from clickflow.llm.sentence_pieces import MergeVocabulary, encode_and_decode

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
#: Parts of made-up texts: blanks in runs, signs outside the vocabulary, and names of special pieces.
SIGNS = ["a", "the", "ing", " ", "  ", "     ", "▁", "\n", "\t", "\x00", "中", "文", "梦", "é", "é", "ß", "😀", "﷽",
         "<s>", "</s>", "<unk>", "<0x0A>", "...", "/", "http", "İ", "٣"]


@pytest.fixture(scope="module")
def model():
    with open(MODEL, "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def vocabulary(model):
    return MergeVocabulary(model)


def check(vocabulary, texts):
    expected = vocabulary.library.encode(texts, add_bos=True, add_eos=True)
    for text, ours, theirs in zip(texts, vocabulary.encode(texts), expected, strict=True):
        assert ours.tolist() == theirs, repr(text[:80])


def test_ids_equal_the_librarys(vocabulary):
    rng = random.Random(5)
    check(vocabulary, ["".join(rng.choices(SIGNS, k=rng.randrange(50))) for _ in range(3000)])
    check(vocabulary, [""])


def test_long_runs_without_a_cut_equal_the_librarys(vocabulary, monkeypatch):
    rng = random.Random(6)
    texts = ["a" * 5000, " " * 3001, "\n" * 999, "中文梦" * 2000, "".join(rng.choices("abcdeinrst", k=20_000))]
    check(vocabulary, texts)
    monkeypatch.setattr(sentence_pieces, "SHORT_AGENDA", 1)  # every agenda is a heap now
    vocabulary._forget()
    check(vocabulary, ["".join(rng.choices(SIGNS, k=30)) for _ in range(500)])


def test_forgets_words_when_there_are_too_many(vocabulary, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "KNOWN_CHARS", 10)
    for text in ["one two three four", "two three", "five one"]:
        check(vocabulary, [text])
        assert vocabulary.number.chars <= 10


def test_documents_are_encoded_and_decoded(spark, odd_docs, no_docs, model, vocabulary, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "CHARS_TOGETHER", 50)
    rows = encode_and_decode(odd_docs, model).collect()
    expected = [(d.doc_id, vocabulary.library.encode(d.text or "", add_bos=True, add_eos=True), d.text or "")
                for d in odd_docs.collect()]
    assert sorted(((r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in rows), key=repr) == sorted(expected, key=repr)
    assert all(r.agrees for r in rows)
    assert encode_and_decode(no_docs, model).count() == 0
