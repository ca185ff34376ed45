from pyspark.sql import functions as F

from golden import GOLDEN_CASES, GOLDEN_TERMS
from lexiscreen.operators import detect as D
from lexiscreen.sources import lexicon as LX

FIELDS = [("first", "first_name"), ("last", "last_name")]


def _cases(spark):
    return spark.createDataFrame([c[:3] for c in GOLDEN_CASES], "case_no int, first_name string, last_name string")


def _screen(spark, terms=GOLDEN_TERMS, records=None):
    m = D.build_matcher(LX.terms_from_values(spark, terms))
    return D.screen_fields(records if records is not None else _cases(spark), FIELDS, m)


def test_golden_cases(spark):
    got = {r.case_no: (r.reason, r.field) for r in _screen(spark).collect()}
    for case_no, _, _, reason, field in GOLDEN_CASES:
        assert got[case_no] == (reason, field), case_no


def test_one_row_per_record_and_flag(spark):
    out = _screen(spark)
    assert out.count() == len(GOLDEN_CASES)
    assert out.filter((F.col("flag") == 1) != F.col("reason").isNotNull()).count() == 0


def test_independent_of_partitioning_and_term_order(spark):
    base = sorted(tuple(r) for r in _screen(spark).collect())
    shuffled = _cases(spark).repartition(7, "first_name")
    again = sorted(tuple(r) for r in _screen(spark, list(reversed(GOLDEN_TERMS)), shuffled).collect())
    assert base == again


def test_reported_pattern_prefers_lowercased_form(spark):
    # Made-up names: both forms match, and only the squashed form matches.
    recs = spark.createDataFrame([(1, "scum i.d.i.o.t", ""), (2, "i.d.i.o.t", "")], "case_no int, first_name string, last_name string")
    got = {r.case_no: r.pattern for r in _screen(spark, records=recs).collect()}
    assert got[1] == r"\bscum\b"
    assert got[2] == r"\bidiot\b"


def test_accented_letters_are_word_boundaries(spark):
    recs = spark.createDataFrame([(1, "éscum", "")], "case_no int, first_name string, last_name string")
    assert _screen(spark, records=recs).first().reason == "REGEXP"


def test_messages(spark):
    from lexiscreen.plans import delivery as DL
    out = {r.value: r.message for r in DL.details(_screen(spark)).collect()}
    assert out["#$%&!"] == "#$%&! contains profanity ( ONLY SYMBOLS ): #$%&!"
    assert out["idiot"] == r"idiot contains profanity ( REGEXP ):\bidiot\b"
    assert out["sc*m"] == "sc*m contains profanity ( TRANSPOSITION/SYMBOLS/VOWELS )"


def test_plan_has_no_python_evaluation(spark):
    plan = _screen(spark)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
