import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscreen.llm.elias_fano import KeyFile, KeyTable, OpenKeys, SuccessorTable, rows_by_file
from lexiscreen.llm.ngrams import ADDED, DISCOUNT, score_texts, token_hashes, train
from lexiscreen.llm.queries import document_scores
from lexiscreen.storage import table


@pytest.mark.parametrize("spread", [1, 3, 1000, 1 << 40])
def test_keys_are_found_and_others_are_not(tmp_path, spread):
    rng = np.random.default_rng(spread)
    keys = np.unique(np.concatenate([rng.integers(-spread * 5000, spread * 5000, 5000), rng.integers(0, 3000, 2000)]))
    files = [KeyFile.write(str(tmp_path), str(i), part, part * 2) for i, part in enumerate(np.array_split(keys, 3))]
    found = KeyTable(str(tmp_path), files[::-1])
    asked = np.concatenate([keys, rng.integers(-spread * 6000, spread * 6000, 5000), keys + 1, keys - 1])
    place = {int(k): i for i, k in enumerate(keys)}
    numbers = found.find(asked)
    assert numbers.tolist() == [place.get(int(k), -1) for k in asked]
    assert found.values(numbers, "<i8", -7).tolist() == [2 * int(k) if int(k) in place else -7 for k in asked]


def test_rows_are_dealt_to_files_in_one_pass():
    file = np.array([2, -1, 0, 2, 5, 0])
    assert [(i, rows.tolist()) for i, rows in rows_by_file(file, 6)] == [(0, [2, 5]), (2, [0, 3]), (5, [4])]
    assert not list(rows_by_file(file[:0], 6))


def test_an_only_successor_is_read_once(tmp_path, monkeypatch):
    read, low_part = [], OpenKeys.low_part
    monkeypatch.setattr(OpenKeys, "low_part", lambda self, i: read.append(len(i)) or low_part(self, i))
    contexts = np.arange(4000)
    words = contexts % 16
    file = KeyFile.write_offsets(str(tmp_path), "level", 0, 3999, (contexts << 4 | words).view(np.uint64), 4, np.arange(8000).astype("<u2"))
    number, own, left = SuccessorTable(str(tmp_path), [file]).look_up(contexts, words)
    assert number.tolist() == own.tolist() == contexts.tolist() and left.tolist() == (contexts + 4000).tolist()
    assert sum(read) == 4000


def test_words_alike_at_both_ends_have_hashes_of_their_own():
    words = {a + b * n + c for a in "ab\0" for b in "ab`\0" for c in "abc\0" for n in range(40)}
    hashes, lengths = token_hashes([" ".join(words), "", "\tAb\x0bCD ab\x85 \xff"])
    assert lengths.tolist() == [len(words) + 1, 1, 5] and len(set(hashes[: len(words) + 1].tolist())) == len(words) + 1
    assert hashes[len(words)] == hashes[len(words) + 1] == hashes[-1]
    assert hashes[-5:-1].tolist() == [token_hashes([w])[0][0] for w in ("ab", "cd", "ab\x85", "\xff")]


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class DirectModel:
    def __init__(self, texts, order):
        self.order = order
        split = [tokens(t) for t in texts]
        self.count = Counter(tuple(t[i : i + n]) for t in split for n in range(1, order + 1) for i in range(len(t) - n + 1))
        self.total, self.kinds = sum(map(len, split)), sum(len(k) == 1 for k in self.count)
        self.kept = {k: c for k, c in self.count.items() if len(k) > 1}
        self.taken = Counter()
        for k, c in self.kept.items():
            self.taken[k[:-1]] += c - DISCOUNT

    def chance(self, context, word):
        if not context:
            return (self.count[(word,)] + ADDED) / (self.total + ADDED * (self.kinds + 1))
        shorter = self.chance(context[1:], word)
        if not self.taken[context]:
            return shorter
        own = (self.kept.get((*context, word), DISCOUNT) - DISCOUNT) / self.count[context]
        return own + (1 - self.taken[context] / self.count[context]) * shorter

    def score(self, text):
        t = tokens(text)
        return sum(math.log10(self.chance(tuple(t[max(0, i - self.order + 1) : i]), w)) for i, w in enumerate(t))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_direct_model(spark, sf001, odd_docs, order):
    docs = table(spark, sf001, "documents").select("doc_id", "text").unionByName(odd_docs.select("doc_id", "text"))
    docs = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 10 == 0, F.lit(False)))
    model = train(docs.filter("not held_out"), order)
    rows = docs.collect()
    direct = DirectModel([r.text for r in rows if not r.held_out], order)
    assert model.tokens == direct.total and len(model.words) == direct.kinds
    base = DirectModel([r.text for r in rows if not r.held_out], 1)
    expected = sorted((len(tokens(r.text)), sum(base.count[(w,)] > 0 for w in tokens(r.text)), base.score(r.text), direct.score(r.text)) for r in rows)
    got = sorted((r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(docs, model).collect())
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a[:2] == b[:2] and math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-9)
        assert abs(a[3] - b[3]) < 1e-3 * a[0]


def test_n_grams_seen_once_are_learned(spark):
    docs = spark.createDataFrame([(1, "red green blue", True)], "doc_id long, text string, held_out boolean")
    one, two, three = (score_texts(docs, train(docs, order)).first().score for order in (1, 2, 3))
    assert one < two < three


def test_documents_are_scored_by_the_two_words_before(spark, sf001):
    texts = {r.doc_id: r.text for r in table(spark, sf001, "documents").collect()}
    rows = document_scores(spark, sf001).collect()
    direct = DirectModel([texts[r.doc_id] for r in rows if not r.held_out], 3)
    assert len(rows) == len(texts)
    assert all(abs(r.score - direct.score(texts[r.doc_id])) < 1e-3 * r.n_tokens for r in rows)


def test_chances_after_a_context_sum_to_one(sf001, spark):
    direct = DirectModel([r.text for r in table(spark, sf001, "documents").limit(20).collect()], 2)
    words = [k[0] for k in direct.count if len(k) == 1]
    context = max(direct.taken, key=direct.taken.get)
    assert math.isclose(sum(direct.chance(context, w) for w in words) + direct.chance(context, "unseen word"), 1, abs_tol=1e-9)


def test_nothing_to_learn_from(odd_docs, no_docs):
    model = train(no_docs)
    rows = score_texts(odd_docs.withColumn("held_out", F.lit(True)), model).collect()
    assert len(rows) == odd_docs.count() and all(r.n_known == 0 and r.score == r.base_score for r in rows)
