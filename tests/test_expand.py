from pyspark.sql import functions as F

from golden import GOLDEN_COUNTS, GOLDEN_TERMS
from lexiscreen.operators import detect as D
from lexiscreen.operators import expand as X
from lexiscreen.plans import context as C
from lexiscreen.plans import queries as Q
from lexiscreen.sources import lexicon as LX


def _lexicon(spark, terms=GOLDEN_TERMS):
    return X.classify_terms(LX.terms_from_values(spark, terms))


def test_counts_per_term(spark):
    rows = {r.term: r for r in X.expansion_counts(_lexicon(spark)).collect()}
    for term, exp in GOLDEN_COUNTS.items():
        r = rows[term]
        got = (r.n_one_vowel, r.n_all_vowels, r.n_symbol, r.n_symbol_swap, r.n_swap, r.n_mask,
               r.n_lookalike, r.n_lookalike_swap, r.n_obfuscation, r.leet)
        assert got == exp, term
    assert sum(r.n_obfuscation for r in rows.values()) == 1585


def test_pattern_set_size_and_forms(spark):
    ps = X.pattern_set(_lexicon(spark))
    assert ps.count() == 27
    pats = {(r.term, r.pattern) for r in ps.collect()}
    assert ("idiot", r"\bidiot\b") in pats
    assert ("half-wit", r"\bhalf\-wit\b") in pats
    assert (".*moron.*", ".*moron.*") in pats


def test_classes_and_stems(spark):
    lex = {r.term: (r.stem, r.term_class) for r in _lexicon(spark, ["a.*b", ".*x", "y.*", "p-q", "plain words"]).collect()}
    assert lex["a.*b"] == ("ab", "punctuated")
    assert lex[".*x"] == ("x", "wildcard")
    assert lex["y.*"] == ("y", "wildcard")
    assert lex["p-q"] == ("p-q", "punctuated")
    assert lex["plain words"] == ("plain words", "plain")


def test_examples(spark):
    lex = _lexicon(spark)
    one = {(r.term, r.body) for r in X.drop_one_vowel(LX.terms_from_values(spark, ["idiot"])).collect()}
    assert one == {("idiot", "diot"), ("idiot", "idit")}
    assert ("scum", "sc*m") in {(r.term, r.variant) for r in X.symbol_variants(lex).collect()}
    assert ("scum", "s*cm") in {(r.term, r.variant) for r in X.symbol_swap_variants(lex).collect()}
    swaps = {r.variant for r in X.swap_variants(lex).filter(F.col("term") == "stupid").collect()}
    assert swaps == {"sutpid", "stpuid"}
    looks = {r.variant for r in X.lookalike_variants(lex).filter(F.col("term") == "idiot").collect()}
    assert looks == {"!d!ot", "idi0t", "idio+"}
    assert "st**id" in {r.variant for r in X.mask_variants(lex).filter(F.col("term") == "stupid").collect()}


def test_gate_uses_context_for_short_bodies(spark):
    rows = X.gate_short_variants(LX.terms_from_values(spark, ["stupid", "worthless"])).collect()
    by_body = {r.body: r for r in rows}
    assert by_body["stpid"].gated and by_body["stpid"].pattern.startswith(r"\b(mother|mothered|")
    assert not by_body["wrthless"].gated and by_body["wrthless"].pattern == r"\bwrthless\b"


def test_term_list_cleaning(spark):
    # Made-up term lines with carriage returns, case variants, a blank and a broken wildcard.
    rows = [("v", 1, "Blorsk\r"), ("v", 2, "blorsk"), ("v", 3, ""), ("v", 4, ".*"), ("v", 5, ".*gr(ub.*"),
            ("v", 6, " blorsk"), ("v", 7, "sk.*ab")]
    lines = spark.createDataFrame(rows, "list_version string, line_no bigint, term string")
    problems = {r.line_no: r.problem for r in LX.validate_term_list(lines).collect()}
    assert problems == {1: None, 2: "repeated", 3: "empty_stem", 4: "empty_stem", 5: "invalid_pattern", 6: None, 7: None}
    terms = {r.term for r in LX.read_term_list(lines, "v").collect()}
    assert terms == {"blorsk", " blorsk", "sk.*ab"}


def test_missing_version_fails(spark):
    lines = spark.createDataFrame([("v", 1, "")], "list_version string, line_no bigint, term string")
    for version in ("v", "absent"):
        try:
            LX.read_term_list(lines, version)
        except LX.LexiconError:
            continue
        raise AssertionError("an unusable term list must fail")


def test_an_edited_list_is_expanded_anew_under_its_old_name(spark, scratch):
    """Term lists made up for the test: the second one changes a single term of the same version."""
    def write(folder, terms):
        rows = [("2025-04", i, t) for i, t in enumerate(terms, 1)]
        spark.createDataFrame(rows, "list_version string, line_no long, term string").write.mode("overwrite").parquet(f"{scratch}/{folder}/term_lines.parquet")
        return f"{scratch}/{folder}"

    folder = write("lists", ["stupid", "worthless"])
    first = Q.expand_lexicon(spark, folder)
    assert first.inputFiles() == Q.expand_lexicon(spark, folder).inputFiles()
    old = C.term_matcher(spark, folder)
    write("lists", ["stupid", "useless"])
    second = Q.expand_lexicon(spark, folder)
    assert {r.term for r in second.select("term").distinct().collect()} == {"stupid", "useless"}
    names = spark.createDataFrame([("worthless",), ("useless",)], "norm string")
    hits = [{r.norm for r in D.screen_values(names, m).collect()} for m in (old, C.term_matcher(spark, folder))]
    assert hits == [{"worthless"}, {"useless"}]
    # Screening reads the stored expansion.
    assert sorted(C.stored_expansion(spark, folder).inputFiles()) == sorted(second.inputFiles())
