import os
import random

import numpy as np

from clickflow.llm import jobs, quality


def test_rule_reliabilities_are_recovered():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.8
    patterns = {}
    for g in good:
        vote = "".join(str(2 if rng.random() < (0.95 if g else 0.3) else 0) for _ in range(4))
        patterns[vote] = patterns.get(vote, 0) + 1
    found = quality.pattern_posteriors(patterns)
    assert found["2222"] > 0.98 and found["0000"] < 0.01 and quality.pattern_posteriors({}) == {}


def test_agrees_with_hand_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    n = {(r.quality, r.keep): r["count"] for r in jobs.document_quality(spark, folder).join(labels, "doc_id")
         .groupBy("quality", "keep").count().collect()}
    assert n.get((1, False), 0) < 0.002 * n[1, True]
    assert n.get((0, True), 0) < 0.03 * n[0, False]


def test_rules_see_stuttering_and_forgive_one_number():
    # Made-up texts.
    stutter = quality.votes(quality.measures(" ".join(w for w in "many words of all kinds stand here and go on".split() for _ in range(5))))
    assert stutter[-1] == str(quality.BAD)
    for short in ("Call 555-0100-2233-4455 today.", "Yes.", "A long text has many words. " * 3):
        assert str(quality.BAD) not in quality.votes(quality.measures(short)), short


def test_scripts_without_blanks_are_not_rejected(spark):
    # Made-up texts: a third clean Chinese, a few clean Thai, clean English, and few of symbols and capitals.
    rng = random.Random(3)
    say = lambda words, n, gap: gap.join(rng.choices(words.split(), k=n))
    chinese = "我们 今天 城市 历史 学习 图书馆 经济 发展 孩子 河流 文化 春天 老师 研究 音乐 ， 。 的 在 是 和"
    thai = "วันนี้ โรงเรียน หนังสือ แม่น้ำ เมือง อาหาร ครู เด็ก ดนตรี ประวัติศาสตร์"
    english = "today our town has long studied the history of rivers while children and teachers read music books in spring quietly"
    rows = [("zh", say(chinese, 80, "")) for _ in range(200)] + [("th", say(thai, 60, "")) for _ in range(20)]
    rows += [("en", say(english, 15, " ")) for _ in range(320)] + [("bad", say("$$$ BUY!!! ### NOW>>> @@@ WIN$$$ %%%", 40, " ")) for _ in range(20)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    kept = {r.lang: r["count"] for r in quality.keep_good(docs, quality.learn_quality(docs)).groupBy("lang").count().collect()}
    assert kept == {"zh": 200, "th": 20, "en": 320}


def test_word_length_counts_characters():
    # Made-up Greek text of long words: over 15 bytes, but not over 15 characters, a word.
    assert quality.measures("δημοκρατία επικοινωνία πανεπιστήμιο")["odd_length"] == 0.0
    assert quality.measures("x" * 40)["odd_length"] == 1.0


def test_copies_enter_the_sample_in_proportion(spark, monkeypatch):
    # Made-up texts: each of ten is a tenth of all rows.
    drawn, draw = [], quality.draw_rows
    monkeypatch.setattr(quality, "draw_rows", lambda texts, share: drawn.append(draw(texts, share)) or drawn[-1])
    docs = spark.range(10_000).selectExpr("id AS doc_id", "concat('copied text number ', id % 10) AS text")
    quality.learn_quality(docs, training_rows=1000)
    counts = [r["count"] for r in drawn[0].groupBy("text").count().collect()]
    assert len(counts) == 10 and all(70 < n < 170 for n in counts)


def test_odd_rows(odd_docs, no_docs):
    model = quality.learn_quality(odd_docs)
    got = quality.score_quality(odd_docs, model).collect()
    assert len(got) == odd_docs.count() and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.score == 0} >= {1, 2, 3}
    assert quality.keep_good(odd_docs, model).columns == odd_docs.columns
    empty = quality.learn_quality(no_docs)
    assert quality.score_quality(no_docs, empty).count() == 0
    assert empty.score("any text") == 0.5
