"""Human review labels: consensus, rule precision, misses and a learned scorer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.functions import text as T
from lexiscreen.operators import detect as D


def review_label_consensus(reviews: DataFrame) -> DataFrame:
    """One majority label per lower-cased name; ties and unlabelled names get NULL."""
    norm = T.lower(F.col("name_value"))
    agg = reviews.groupBy(norm.alias("norm")).agg(
        F.count("label").alias("n_reviews"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_offensive"),
    )
    half = F.col("n_reviews") / 2
    label = F.when(F.col("n_offensive") > half, 1).when(F.col("n_offensive") < half, 0)
    return agg.withColumn("label", F.when(F.col("n_reviews") > 0, label).cast("int"))


def screened_alone(norms: DataFrame, m: D.Matcher) -> DataFrame:
    """Each distinct norm screened as one field: (norm, reason) with reason NULL when clean."""
    values = norms.select("norm").distinct()
    hits = D.screen_values(values, m).select("norm", "reason")
    return values.join(hits, "norm", "left")


def review_precision(consensus: DataFrame, m: D.Matcher) -> DataFrame:
    labelled = consensus.filter(F.col("label").isNotNull())
    outcome = screened_alone(labelled, m)
    joined = labelled.join(outcome, "norm")
    agg = joined.groupBy(F.coalesce(F.col("reason"), F.lit("CLEAN")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_names"), F.count(F.when(F.col("label") == 1, 1)).alias("n_offensive")
    )
    return agg.withColumn("share", F.col("n_offensive") / F.col("n_names"))


def missed_offensive_names(consensus: DataFrame, fields: DataFrame, m: D.Matcher) -> DataFrame:
    offensive = consensus.filter(F.col("label") == 1)
    missed = offensive.join(screened_alone(offensive, m).filter(F.col("reason").isNull()), "norm", "left_semi")
    counts = fields.groupBy("norm").agg(F.count(F.lit(1)).alias("n_in_delivery"))
    return missed.join(counts, "norm", "left").select(
        "norm", "n_reviews", "n_offensive", F.coalesce(F.col("n_in_delivery"), F.lit(0)).cast("bigint").alias("n_in_delivery")
    )


# --- Learned scorer ---------------------------------------------------------

HOLDOUT_MOD = 5
NUM_FEATURES = 1 << 16


def _features(df: DataFrame) -> DataFrame:
    """Character 1- to 3-grams of the padded name, and its length."""
    from pyspark.ml.feature import HashingTF

    padded = F.concat(F.lit("^"), F.col("norm"), F.lit("$"))
    chars = F.split(padded, "")
    grams = F.flatten(
        F.array(
            chars,
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(chars) - 1, F.lit(1))), lambda i: F.concat(F.element_at(chars, i), F.coalesce(F.element_at(chars, i + 1), F.lit("")))),
            F.transform(F.sequence(F.lit(1), F.greatest(F.size(chars) - 2, F.lit(1))), lambda i: F.concat(F.element_at(chars, i), F.coalesce(F.element_at(chars, i + 1), F.lit("")), F.coalesce(F.element_at(chars, i + 2), F.lit("")))),
        )
    )
    tokens = F.concat(grams, F.array(F.concat(F.lit("#len"), F.length("norm").cast("string"))))
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    return tf.transform(df.withColumn("tokens", tokens))


def learn_name_classifier(
    spark: SparkSession,
    reviews: DataFrame,
    names: DataFrame,
    model_path: str | None = None,
) -> tuple[DataFrame, dict]:
    """Train on reviews with review_id % 5 != 0, evaluate on the rest, score every name.

    Returns the scores (norm, p_offensive, predicted) of ``names`` (column
    ``norm``) and a report with held-out AUC and accuracy. When ``model_path``
    is given the model is saved there with its training date.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    labelled = reviews.filter(F.col("label").isNotNull()).select(
        "review_id", T.lower(F.col("name_value")).alias("norm"), F.col("label").cast("double").alias("label")
    )
    train = _features(labelled.filter(F.col("review_id") % HOLDOUT_MOD != 0))
    held = _features(labelled.filter(F.col("review_id") % HOLDOUT_MOD == 0))
    lr = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
    model = lr.fit(train)

    scored_held = model.transform(held)
    n_held = scored_held.count()
    report: dict = {"trained_at": dt.datetime.now(dt.UTC).isoformat(), "n_train": train.count(), "n_held_out": n_held}
    if n_held > 0:
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored_held)
        acc = scored_held.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        report.update({"held_out_auc": auc, "held_out_accuracy": acc})
    if model_path is not None:
        model.write().overwrite().save(f"{model_path}/model")
        spark.createDataFrame([(k, str(v)) for k, v in report.items()], "key string, value string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{model_path}/report")

    scored = model.transform(_features(names.select("norm").distinct()))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("norm", p.alias("p_offensive"), (p >= 0.5).cast("int").alias("predicted")), report
