import re
from collections import Counter, defaultdict

from lexiscreen.llm.divergence import divergence_report
from pyspark.sql import functions as F

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def direct_report(rows, top):
    """The report of rows (lang, source, text), counted document by document."""
    counts, holders, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [lower(t) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holders[lang].items() if n >= 3]
        sources = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in ("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[1], x[0].encode()))[:top]):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def test_report_equals_a_direct_count(spark):
    """Made-up texts whose chunks share terms in all ways: across documents, within one, and by several terms in a chunk."""
    words = ["Ape", "ape,", "(APE)", "bee-fly", "bee", "fly!", "été", "x y", "123", " ", "dog.cat/dog", "\x1fape"]
    rows = [
        (["en", "de", None][i % 3], ["a", "b", "é", None, ""][i % 5], " \t".join(words[(i * k + k * k) % len(words)] for k in range(i % 9)))
        for i in range(90)
    ]
    rows += [("en", "a", None), ("xx", "a", "once"), ("xx", "b", "Once upon"), ("yy", "only", ""), ("en", "long", "ape " * 30000)]
    rows += [("rare", "a", "hen hen,"), ("rare", "a", "Hen."), ("rare", "b", "egg egg. egg,"), ("rare", "b", "HEN egg"), ("rare", "c", " ")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    found = [tuple(r) for r in divergence_report(docs, top=3).collect()]
    assert len(found) == len(set(found)) and set(found) == direct_report(rows, 3)


def test_odd_tables(spark, odd_docs, no_docs):
    rows = [tuple(r) for r in odd_docs.select("lang", "source", "text").collect()]
    renamed = odd_docs.withColumns({c: F.lit("old") for c in ("grp", "chunk", "n", "place", "term")})
    assert {tuple(r) for r in divergence_report(renamed).collect()} == direct_report(rows, 200)
    assert divergence_report(no_docs).count() == 0
