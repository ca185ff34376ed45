"""Each operator applied to a whole ``documents`` table, with the parameters of a production run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscreen.llm.bpe import decode_ids, encode_texts
from lexiscreen.llm.divergence import divergence_report
from lexiscreen.llm.language import language_of, train_language_model
from lexiscreen.llm.mixing import mix_sources
from lexiscreen.llm.near_copies import near_copy_groups
from lexiscreen.llm.ngrams import score_texts, train
from lexiscreen.llm.packing import pack
from lexiscreen.llm.phrases import compare_with_edits
from lexiscreen.llm.quality import quality_report, split_words
from lexiscreen.llm.repeats import remove_repeats
from lexiscreen.llm.sharding import shard_documents
from lexiscreen.llm.token_files import read_ids, write_ids
from lexiscreen.storage import new_folder, table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language_model(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and the smallest id among its near copies."""
    groups = near_copy_groups(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words that occur elsewhere, as a digest of the words left."""
    cleaned = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"), min_words=35)
    words = F.array_join(split_words(F.coalesce("text", F.lit(""))), " ")
    return cleaned.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 equal shards, and its shard if there were 25."""
    return shard_documents(table(spark, data_dir, "documents"), shards=24).withColumn("law", F.lit("key"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's phrase fingerprint, compared with that of an edited form and of the next document."""
    found = compare_with_edits(table(spark, data_dir, "documents"))
    digests = ["edited_sha256", "fingerprint", "edited_fingerprint"]
    return found.withColumns({c: F.lower(F.hex(c)) for c in digests})


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a trigram model of nine tenths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = train(docs.filter("not held_out"), order=3)
    return score_texts(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the quality rules."""
    return quality_report(table(spark, data_dir, "documents"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in windows of 1024, with the checksum of each piece's ids."""
    return pack(table(spark, data_dir, "documents"), tokenizer_file(), capacity=1024, end_id=0).drop("ids")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded and decoded, with digests of its ids and of the decoded text."""
    path = tokenizer_file()
    return decode_ids(encode_texts(table(spark, data_dir, "documents"), path), path).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to compressed files and read back, with their checksum."""
    folder = new_folder(spark, "token-ids")
    write_ids(table(spark, data_dir, "documents"), folder, tokenizer_file(), end_id=2)
    return read_ids(spark, folder).drop("ids")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's words differ from those of its language's other sources."""
    return divergence_report(table(spark, data_dir, "documents"), top=200)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix half as large again as the corpus takes of each document, at most twice its words."""
    mixed = mix_sources(table(spark, data_dir, "documents"), weights=[3, 1, 2], share=1.5, passes=2, shards=24)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda words, draw: words + draw["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")
