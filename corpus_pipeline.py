"""Turn the ``documents`` table into training sequences, stage by stage.

Each stage takes all documents that the one before kept and returns them with
the columns of ``documents``; the last one returns packed token sequences.
Between stages the documents are written to the shared folder and read back, so
a stage never repeats the work of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.llm.language import keep_identified, train_language_model
from lexiscreen.llm.near_copies import drop_near_copies
from lexiscreen.llm.packing import pack
from lexiscreen.llm.quality import keep_good
from lexiscreen.llm.queries import tokenizer_file
from lexiscreen.llm.repeats import remove_repeats
from lexiscreen.storage import store, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the languages of the table's ``lang``; those in others and those without text or letters go.

    Held-out clean documents of 20 words or more have a familiarity above 0.5, most in unlearned languages below 0.45.
    """
    return keep_identified(docs, train_language_model(docs), min_familiarity=0.45)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return drop_near_copies(docs, shingle=4, distance=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that occur elsewhere; one with nothing else goes."""
    cleaned = remove_repeats(docs, min_words=35).filter("cut.n_removed < cut.n_words or cut.n_words = 0")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 1024 ids, as the pieces of documents they hold."""
    return pack(docs, tokenizer_file(), capacity=1024, end_id=0)


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
