"""Deliveries screened in other forms: every field, text columns, part files, and names emptied."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from bruteforce import Screener
from golden import GOLDEN_TERMS
from lexiscreen.functions import text as T
from lexiscreen.functions.rules import RuleSettings
from lexiscreen.operators import detect as D
from lexiscreen.plans import context as C
from lexiscreen.plans import delivery as DL
from lexiscreen.sources import lexicon as LX
from lexiscreen.sources import records as R


@pytest.fixture(scope="module")
def matcher(spark):
    return D.build_matcher(LX.terms_from_values(spark, GOLDEN_TERMS))


def test_every_field_equals_a_direct_reading(spark, matcher):
    # Made-up record lines: hits before, at and after a symbols-only field, and none at all.
    texts = ["007,ann,2025-03-01,idiot", "008,idiot,2025-03-01", "2025-03-01,idiot", "009,ann,bo", "", ",,sc*m,,idiot,#$%&!", "idiot"]
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate([*texts, texts[1]])], "src_file string, line_no long, line string")
    screener = Screener(GOLDEN_TERMS)

    def expected(line):
        for i, value in enumerate(line.split(",")):
            _, reason, pattern = screener.screen(value, "")
            if reason:
                return 1, i, reason, pattern
        return 0, None, None, None

    got = {r.line_no: (r.flag, r.field_index, r.reason, r.pattern) for r in DL.screen_all_fields(lines, matcher).collect()}
    assert got == {i: expected(t) for i, t in enumerate([*texts, texts[1]])}


def test_fields_of_symbols_only_are_found_in_the_line(spark):
    lines = ["a,12345,12-45,#####", "12345", "#$%&!", "é----,-----\r", "----,\n----,b", "", ",,", "a,-----x,😀----,c"]
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    fields = R.split_line(F.col("line"))
    for least in (3, 5, 8):
        first = F.array_position(F.transform(fields, lambda v: T.symbols_only(F.lower(v), least)), True)
        expected = F.when(first > 0, F.array_join(F.concat(F.slice(fields, 1, first.cast("int") - 1), F.array(F.lit(""))), ",")).otherwise(F.col("line"))
        rows = df.select(T.before_symbols_only(F.col("line"), least), expected).collect()
        assert all(got == want for got, want in rows)


def test_every_field_is_screened_with_the_edited_least_length(spark):
    m = D.build_matcher(LX.terms_from_values(spark, GOLDEN_TERMS), RuleSettings(symbols_only_min_len=8))
    lines = spark.createDataFrame([("f", 1, "a,-----,--------")], "src_file string, line_no long, line string")
    assert DL.screen_all_fields(lines, m).first().field_index == 2


def test_part_files_keep_line_numbers_over_blocks(spark, scratch):
    os.makedirs(f"{scratch}/src_file=feed%2Fa")
    os.makedirs(f"{scratch}/src_file=feed%2Fb")
    a, b = [f"{i},x\ry" if i % 3 else "" for i in range(500)], ["one", "", "two"]
    with open(f"{scratch}/src_file=feed%2Fa/part", "w", newline="") as f:
        f.write("\n".join(a))
    with gzip.open(f"{scratch}/src_file=feed%2Fb/part.gz", "wt", newline="") as f:
        f.write("\n".join(b) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = {(r.src_file, r.line_no): r.line for r in R.read_record_text(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {("feed/a", i + 1): t for i, t in enumerate(a)} | {("feed/b", i + 1): t for i, t in enumerate(b)}


def test_records_of_part_files_are_stored_without_their_lines(spark, scratch, monkeypatch):
    with open(f"{scratch}/part", "w") as f:
        f.write("1,,,,,ann,,lee,more\n\n2,,,,,bo")
    stored, store = [], R.store
    monkeypatch.setattr(R, "store", lambda df: stored.append(df.columns) or store(df))
    got = R.read_text_records(spark, scratch)
    assert [tuple(r)[1:] for r in got.sort("line_no").collect()] == [(1, "1", "ann", "lee", 9), (2, "", "", "", 1), (3, "2", "bo", "", 6)]
    assert not any("line" in columns for columns in stored)


def test_redacted_lines(spark, sf001, scratch):
    lines, m = C.table(spark, sf001, "person_lines"), C.term_matcher(spark, sf001)
    redacted = DL.redact_delivery(lines, m, f"{scratch}/redacted")
    flagged = DL.screen_lines(lines, m).filter("flag = 1").select("src_file", "line_no")
    emptied = redacted.filter("n_emptied > 0")
    assert sorted(emptied.select("src_file", "line_no").collect()) == sorted(flagged.collect())
    assert emptied.count() > 0 and redacted.count() == lines.count()
    assert DL.redact_names(redacted, m).filter("n_emptied > 0").count() == 0
    both = redacted.select("src_file", "line_no", F.col("line").alias("new"), "n_emptied").distinct().join(lines, ["src_file", "line_no"])
    commas = lambda c: F.length(c) - F.length(F.replace(F.col(c), F.lit(","), F.lit("")))
    assert both.filter((commas("new") != commas("line")) | (F.col("n_emptied") == 0) & (F.col("new") != F.col("line"))).count() == 0
    assert spark.read.option("lineSep", "\n").text(f"{scratch}/redacted").count() == lines.count()
