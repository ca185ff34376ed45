"""Reports, samples, alerts and the tagged output, each against a direct reading of the screened lines."""

from collections import Counter, defaultdict

import pytest
from bruteforce import Screener

from lexiscreen.plans import queries as Q


@pytest.fixture(scope="module")
def flagged(spark, sf01):
    return Q.screen_fields(spark, sf01).filter("flag = 1").collect()


def test_distinct_estimates_are_close(spark, sf01, flagged):
    values = defaultdict(set)
    for r in flagged:
        values[r.reason].add(r.value)
        values[None].add(r.value)
    found = {r.reason: r.distinct_estimate for r in Q.approx_distinct_flagged_names(spark, sf01).collect()}
    assert found == pytest.approx({k: len(v) for k, v in values.items()}, rel=0.05)


def test_heavy_values_are_those_with_a_large_share(spark, sf01, flagged):
    counts = Counter(r.value for r in flagged)
    found = {r.value: r.n_estimate for r in Q.approx_heavy_flagged_values(spark, sf01).collect()}
    assert found == {v: n for v, n in counts.items() if n >= 0.01 * len(flagged)}


def test_samples_hold_different_flagged_lines_of_every_rule(spark, sf01, flagged):
    lines = defaultdict(set)
    for r in flagged:
        lines[r.reason].add((r.src_file, r.line_no, r.rec_key, r.field, r.value))
    sample = defaultdict(list)
    for r in Q.sample_flagged_for_review(spark, sf01, k=20).collect():
        sample[r.reason].append((r.src_file, r.line_no, r.rec_key, r.field, r.value))
    assert {k: len(v) for k, v in sample.items()} == {k: min(20, len(v)) for k, v in lines.items()}
    assert all(len(set(v)) == len(v) and set(v) <= lines[k] for k, v in sample.items())


def test_a_new_list_changes_the_lines_that_its_screening_changes(spark, sf01):
    old, new = ({(r.src_file, r.line_no): r for r in Q.screen_fields(spark, sf01, v).collect()} for v in ("2025-03", "2025-04"))
    expected = {(*p, new[p].rec_key, old[p].reason, new[p].reason) for p in new if old[p].reason != new[p].reason}
    found = [tuple(r) for r in Q.rescreen_on_lexicon_change(spark, sf01).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_alerts_are_the_set_names_that_a_rule_hits(spark, sf001):
    screener = Screener([r.term for r in spark.read.parquet(f"{sf001}/term_lines.parquet").filter("list_version = '2025-04'").collect()])
    changes = spark.read.parquet(f"{sf001}/name_changes.parquet").filter("op = 'U'").collect()
    expected = {(c.change_id, c.new_value, reason) for c in changes if (reason := screener.screen(c.new_value, None)[1])}
    found = [(r.change_id, r.new_value, r.reason) for r in Q.stream_alert_on_changes(spark, sf001).collect()]
    assert expected and len(found) == len(expected) and set(found) == expected


def test_tagged_output_has_a_verdict_for_each_line_and_a_detail_for_each_flagged_one(spark, sf01):
    screened = Q.screen_fields(spark, sf01).collect()
    tagged = Q.screen_to_tagged(spark, sf01).collect()
    assert Counter((r.payload, r.code) for r in tagged if r.tag == "output") == Counter((r.rec_key, str(r.flag)) for r in screened)
    details = Counter(r.message for r in Q.details(spark, sf01).collect())
    assert details and Counter(r.payload for r in tagged if r.tag == "detail") == details
