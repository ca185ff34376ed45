import math

from pyspark.sql import functions as F

from lexiscreen.llm.language import UNKNOWN, has_letter, keep_identified, language_of, train_language_model
from lexiscreen.storage import table


def test_held_out_accuracy(spark, sf01):
    docs = table(spark, sf01, "documents").withColumn("held", F.col("doc_id") % 4 == 2)
    model = train_language_model(docs.filter("not held"))
    rows = docs.filter("held").select("lang", language_of(model, F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.p.score <= 1 for r in rows)


def test_odd_texts(spark, sf001, odd_docs):
    model = train_language_model(table(spark, sf001, "documents"))
    rows = odd_docs.select("text", language_of(model, F.col("text")).alias("p")).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.p.lang_pred == UNKNOWN) == (not letters) and math.isfinite(r.p.score)
    kept = keep_identified(odd_docs, model)
    assert kept.columns == odd_docs.columns and kept.count() == sum(r.p.lang_pred != UNKNOWN for r in rows)


def test_without_anything_to_learn_from(odd_docs, no_docs):
    model = train_language_model(no_docs)
    assert {r.p.lang_pred for r in odd_docs.select(language_of(model, F.col("text")).alias("p")).collect()} == {UNKNOWN}
    one = train_language_model(odd_docs)
    assert one.predict(["a cat"]) == (["en"], [1.0])
    assert keep_identified(no_docs, one).count() == 0


def test_number_signs_are_no_letters():
    assert [has_letter(t) for t in ["½", "² ① 7_", "½a", "é", "字", ""]] == [False, False, True, True, True, False]
