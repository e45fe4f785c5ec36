import os

import numpy as np
from pyspark.sql import functions as F

from clickflow.llm import jobs, language


def test_trigrams_surround_letters_and_ignore_case():
    assert language.trigrams("Ab!")[0].tolist() == language.trigrams("aB?")[0].tolist()
    assert len(language.trigrams("12 !")[0]) == 0
    assert len(language.trigrams("\U00020000")[0]) == 1 and len(language.trigrams("\U0001F600")[0]) == 0


def test_filter_returns_all_languages_of_a_trigram():
    codes = np.arange(1000, dtype=np.int64) * 7919
    model = language.LanguageFilter.build(["a", "b"], {"a": codes[:600], "b": codes[400:]})
    assert model.hits(codes[400:600]).tolist() == [200, 200]
    only_a = model.hits(codes[:400])
    assert only_a[0] == 400 and only_a[1] < 20


def test_more_languages_than_one_filter_holds():
    # Made-up languages: each writes with its own three letters.
    alphabet = [chr(c) for c in range(0x4E00, 0x4E00 + 3 * 150)]
    texts = {f"l{i:03}": "".join(alphabet[3 * i:3 * i + 3]) * 5 for i in range(150)}
    model = language.LanguageFilter.build(sorted(texts), {name: np.unique(language.trigrams(t)[0]) for name, t in texts.items()})
    assert len(model.filters) == 3
    assert all(model.identify(text)[0] == name for name, text in texts.items())


def test_accuracy_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = jobs.document_languages(spark, folder).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(odd_docs, no_docs):
    model = language.learn_filter(odd_docs)
    got = [tuple(r) for r in language.identify_languages(odd_docs, model).collect()]
    assert len(got) == odd_docs.count() and all(0 <= s <= 1 for _, _, s in got)
    assert {i for i, lang, _ in got if lang == "und"} == {1, 2, 3}
    empty = language.learn_filter(no_docs)
    assert {r.lang_pred for r in language.identify_languages(odd_docs, empty).collect()} == {"und"}
