from pyspark.sql import Window
from pyspark.sql import functions as F

import corpus_pipeline
from lexiscreen.storage import store, table


def test_stages_keep_the_columns_and_clean_documents(spark, sf01):
    docs = table(spark, sf01, "documents")
    columns, left = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, sf01))
        assert docs.dtypes == columns, name
        assert 0.6 * left < docs.count() <= left, name
        left = docs.count()
    assert docs.select("text").distinct().count() == left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == left


def test_texts_in_unlearned_languages_go(spark, sf01):
    finnish = "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."
    russian = "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью."
    docs = table(spark, sf01, "documents")
    others = docs.limit(2).withColumns({"doc_id": -F.row_number().over(Window.orderBy("doc_id")).cast("long"), "lang": F.lit(None).cast("string")})
    others = others.withColumn("text", F.when(F.col("doc_id") == -1, finnish * 2).otherwise(russian))
    kept = {r.doc_id for r in corpus_pipeline.identify_language(spark, docs.unionByName(others), sf01).select("doc_id").collect()}
    clean = {r.doc_id for r in table(spark, sf01, "labels").filter("quality = 1").collect()}
    assert clean <= kept and not kept & {-1, -2}


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
        docs.count()
