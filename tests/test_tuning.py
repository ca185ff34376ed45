"""Tuning jobs against direct readings: every pair of words, the list without a term, every piece of every name."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from bruteforce import PUNCT, WS, Screener
from pyspark.sql import functions as F

from lexiscreen.functions.rules import DEFAULT_RULES
from lexiscreen.operators import detect as D
from lexiscreen.operators import expand as X
from lexiscreen.operators import tuning as TU
from lexiscreen.plans import context as C
from lexiscreen.plans import queries as Q
from lexiscreen.sources import lexicon as LX


def squash(norm):
    return "".join(c for c in norm if c not in PUNCT and c not in WS)


def words(norm):
    return {w for w in re.split("[" + re.escape(WS) + "]+", norm) if w} | {squash(norm)}


def one_edit(a, b):
    """Whether at most one insertion, deletion, replacement or swap of neighbours turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    if len(a) < len(b):
        return a[i:] == b[i + 1 :]
    return a[i + 1 :] == b[i + 1 :] or a[i : i + 2] == b[i : i + 2][::-1] and a[i + 2 :] == b[i + 2 :]


# Names made up for the test: each kind of edit at the start, in the middle and at the end, two edits, and odd values.
MADE_UP = [
    "skunge", "kunge", "skung", "sknge", "xskunge", "skungex", "skuxnge", "xkunge", "skungx", "skxnge", "ksunge", "skuneg", "sknuge",
    "skgnue", "sunkge", "m.u.d. .b.r.a.i.n", "mud brian", "mudbrains", "xx skunge1 yy", "", " ", "é", "skungé", "straße", "strasse",
    "a" * 3000, "skunge" * 300, "aabba", "abbaa", "ababa", "aabbaa", "🙂kunge", "!!!", "12345",
]


def test_near_misses_equal_a_comparison_of_all_pairs(spark):
    terms = ["skunge", "mud brain", ".*aabba.*", "abab", "strasse", "skung", "mu-dbrain"]
    lexicon = X.classify_terms(LX.terms_from_values(spark, terms))
    verdicts = spark.createDataFrame([(n, "REGEXP" if i % 7 == 3 else None, i) for i, n in enumerate(MADE_UP)], "norm string, reason string, n_fields long")
    stems = {t: t.replace(".*", "") for t in terms}
    expected = {
        (norm, term, i) for i, norm in enumerate(MADE_UP) if i % 7 != 3
        for term, stem in stems.items() if len(stem) >= 5 and any(one_edit(w, stem) for w in words(norm))
    }
    found = [tuple(r) for r in TU.near_miss_names(verdicts, lexicon).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 20
    assert TU.near_miss_names(verdicts.filter("false"), lexicon).count() == 0


def test_near_miss_names_of_a_delivery(spark, sf01):
    verdicts = Q.screen_distinct_values(spark, sf01).filter("reason is null").collect()
    stems = [(r.term, r.stem) for r in Q.classify_terms(spark, sf01).collect() if len(r.stem) >= 5]
    expected = {(v.norm, t, v.n_fields) for v in verdicts for w in [words(v.norm)] for t, s in stems if any(one_edit(x, s) for x in w)}
    assert {tuple(r) for r in Q.near_miss_names(spark, sf01).collect()} == expected


def test_removal_impact_equals_screening_without_the_term(spark, sf001):
    raw = [r.term for r in spark.read.parquet(f"{sf001}/term_lines.parquet").filter("list_version = '2025-04'").collect()]
    lines = [(r.first_name, r.last_name) for r in Q.read_records(spark, sf001).collect()]
    names = [(r.norm, r.label) for r in Q.review_label_consensus(spark, sf001).filter("label is not null").collect()]
    found = {r.term: (r.n_lines, r.n_acceptable, r.n_offensive) for r in Q.term_removal_impact(spark, sf001).collect()}
    assert set(found) == {r.term for r in Q.read_term_list(spark, sf001).collect()}
    full = Screener(raw)
    lines = [x for x in lines if full.screen(*x)[0]]
    names = [x for x in names if full.screen(x[0], None)[0]]
    assert sum(n for n, _, _ in found.values()) <= len(lines)
    # Terms on which most depends, and some on which nothing does.
    order = sorted(found, key=lambda t: (-sum(found[t]), t))
    for term in [*order[:8], *order[-4:]]:
        less = Screener([t for t in raw if t.removesuffix("\r").lower() != term])
        clean = Counter(label for norm, label in names if not less.screen(norm, None)[0])
        assert found[term] == (sum(not less.screen(*x)[0] for x in lines), clean[0], clean[1]), term
    assert sum(map(sum, found.values())) > 0


def test_unused_terms_have_no_lines(spark, sf01):
    impact = Q.term_removal_impact(spark, sf01)
    assert impact.join(Q.unused_terms(spark, sf01), "term").filter("n_lines > 0").count() == 0


def one_by_one(sets):
    """The ranking by its definition: take the best term, remove its lines, and start again."""
    out, left = [], dict(sets)
    while left:
        counts = Counter()
        for terms, n in left.items():
            counts.update({t: n for t in terms})
        term = min(counts, key=lambda t: (-counts[t], t))
        out.append((len(out) + 1, term, counts[term], counts[term] + (out[-1][3] if out else 0)))
        left = {terms: n for terms, n in left.items() if term not in terms}
    return out


@pytest.mark.parametrize("seed", range(4))
def test_ranking_equals_taking_the_best_term_one_by_one(spark, seed):
    draw = random.Random(seed)
    sets = {tuple(sorted(draw.sample("abcdefghijklé", draw.choice([1, 2, 2, 3, 5])))): draw.randint(1, 6) for _ in range(25)}
    found = TU.rank_by_added_lines(spark.createDataFrame([(list(k), n) for k, n in sets.items()], "terms array<string>, n long")).collect()
    assert sorted(tuple(r)[:4] for r in found) == one_by_one(sets)


def test_ranking_of_nothing(spark):
    assert TU.rank_by_added_lines(spark.createDataFrame([], "terms array<string>, n long")).count() == 0


def test_ranked_terms_of_a_delivery(spark, sf01):
    m = C.term_matcher(spark, sf01, "2025-04")
    terms = defaultdict(set)
    for r in D.term_hits(Q._field_values(spark, sf01), m).collect():
        terms[r.norm].add(r.term)
    lines = {(r.src_file, r.line_no): set() for r in Q.read_records(spark, sf01).collect()}
    for r in Q.prepare_fields(spark, sf01).select("src_file", "line_no", "norm").collect():
        lines[r.src_file, r.line_no] |= terms[r.norm]
    expected = one_by_one(Counter(tuple(sorted(s)) for s in lines.values() if s))
    found = sorted(Q.rank_terms_by_added_lines(spark, sf01).collect())
    assert [tuple(r)[:4] for r in found] == expected and found[-1].share == 1
    assert found[0].n_added == max(r.n_lines for r in Q.term_hit_counts(spark, sf01).collect())


@pytest.mark.parametrize("edit, name, old, new", [
    ({"gate_max_len": 2}, "stpid", None, "REGEXP"),
    ({"context_words": ("mister",)}, "holy stpid", "REGEXP", None),
    ({"context_words": ("mister",)}, "mister stpid", None, "REGEXP"),
    ({"vowels": ("a",)}, "wrthlss", "REGEXP", None),
    ({"symbols": ("~",)}, "st~pid", None, "TRANSPOSITION/SYMBOLS/VOWELS"),
    ({"masks": ("~~",)}, "st~~id", None, "TRANSPOSITION/SYMBOLS/VOWELS"),
    ({"masks": ()}, "st--id", "TRANSPOSITION/SYMBOLS/VOWELS", None),
    ({"lookalikes": (("p", "9"),)}, "stu9id", None, "TRANSPOSITION/SYMBOLS/VOWELS"),
    ({"symbol_min_letters": 5}, "sc*m", "TRANSPOSITION/SYMBOLS/VOWELS", None),
    ({"edit_min_len": 7}, "sutpid", "TRANSPOSITION/SYMBOLS/VOWELS", None),
    ({"leet_min_stem": 5}, "mr $c@m", "LEET SPEAK", None),
    ({"leet_min_field": 8}, "mr $c@m", "LEET SPEAK", None),
    ({"obfuscation_min_len": 7}, "sutpid", "TRANSPOSITION/SYMBOLS/VOWELS", None),
    ({"symbols_only_min_len": 9}, "12-345", "ONLY SYMBOLS", None),
])
def test_each_rule_value_changes_the_verdict(spark, edit, name, old, new):
    terms = LX.terms_from_values(spark, ["stupid", "worthless", "scam"])
    records = spark.createDataFrame([("f", 1, "k", "ann", name), ("f", 1, "k", "ann", name), ("f", 2, "k", "ann", "lee")], "src_file string, line_no long, rec_key string, first_name string, last_name string")
    default, edited = D.build_matcher(terms), D.build_matcher(terms, rules=replace(DEFAULT_RULES, **edit))
    changed = [tuple(r) for r in TU.compare_verdicts(records, default, edited).collect()]
    assert changed == [("f", 1, "k", "last" if old else None, old, "last" if new else None, new)]


def test_settings_exchanged_exchange_the_columns(spark, sf01):
    assert Q.compare_rule_settings(spark, sf01, new=DEFAULT_RULES).count() == 0
    there = {tuple(r) for r in Q.compare_rule_settings(spark, sf01).collect()}
    back = {tuple(r) for r in Q.compare_rule_settings(spark, sf01, old=Q.FEWER_CONTEXT_WORDS, new=DEFAULT_RULES).collect()}
    assert there and {(*r[:3], *r[5:], *r[3:5]) for r in there} == back


def pieces(norm):
    return {norm[i:j] for i in range(len(norm)) for j in range(i + 4, len(norm) + 1) if norm[i:j].isalpha()}


def test_proposals_equal_a_direct_search(spark):
    """Names made up for the test, with pieces that are shared, nested, repeated in a name, and held by acceptable ones."""
    missed = ["grommelzap", "xgrommelq", "a grommel", "zapzapzap", "ozapzapo", "1zapzap1", "éàüößx", "yéàüöß", "éàüö-", "kind", "kinds", "kindly", "ab"]
    acceptable = ["kind man", "rommel", ""]
    lines = [("g.r.o.m.m.e.l", ""), ("Grommel", "grommel"), ("lee", "zapzap"), ("stupid", "grommel"), (None, "kindly"), ("x", "y"), ("éàüö", "ZAPZAP")]
    m = D.build_matcher(LX.terms_from_values(spark, ["stupid"]))
    records = spark.createDataFrame(lines * 2, "first_name string, last_name string")
    tables = [spark.createDataFrame([(n,) for n in t], "norm string") for t in (missed, acceptable)]
    found = {tuple(r) for r in TU.propose_wildcard_terms(records, *tables, m).collect()}

    counts = Counter(p for n in missed for p in pieces(n))
    good = {p: n for p, n in counts.items() if n >= 3 and not any(p in a for a in acceptable)}
    kept = {p: n for p, n in good.items() if not any(p != q and p in q and good[q] == n for q in good)}
    clean = [[(n or "").lower() for n in pair] for pair in lines if "stupid" not in pair]
    assert kept and found == {(p, n, 2 * sum(any(p in x or p in squash(x) for x in pair) for pair in clean)) for p, n in kept.items()}
    assert TU.propose_wildcard_terms(records, tables[0].filter("false"), tables[1], m).count() == 0
