import datetime as dt

import pytest

from lexiscreen.operators import changes as CH
from lexiscreen.operators import detect as D
from lexiscreen.plans.verdict_table import VerdictTable
from lexiscreen.sources import lexicon as LX

SCHEMA = "change_id bigint, rec_key string, field string, new_value string, op string, changed_at timestamp, landed_at timestamp"


def t(day):
    return dt.datetime(2025, 3, day)


def _changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_merge_orders_by_change_time(spark):
    start = spark.createDataFrame([("k1", "ann", "lee"), ("k2", "bo", "roe"), ("k3", "cy", "ng")],
                                  "rec_key string, first_name string, last_name string")
    # Made-up events: a late earlier change, a delete then a late earlier set, a new key, a NULL set.
    ev = _changes(spark, [
        (1, "k1", "first", "amy", "U", t(5), t(5)),
        (2, "k1", "first", "old", "U", t(3), t(9)),
        (3, "k2", None, None, "D", t(6), t(6)),
        (4, "k2", "last", "late", "U", t(4), t(10)),
        (5, "k4", "last", "new", "U", t(2), t(2)),
        (6, "k3", "last", None, "U", t(2), t(2)),
        (7, "k3", None, None, "D", t(3), t(3)),
        (8, "k3", "first", "back", "U", t(4), t(4)),
    ])
    got = {r.rec_key: (r.first_name, r.last_name) for r in CH.current_names(CH.change_summary(start, ev)).collect()}
    assert got == {"k1": ("amy", "lee"), "k4": ("", "new"), "k3": ("back", "")}


def test_merge_batches_in_any_order(spark):
    start = spark.createDataFrame([("k1", "ann", "lee")], "rec_key string, first_name string, last_name string")
    ev = [(1, "k1", "first", "x", "U", t(5), t(5)), (2, "k1", None, None, "D", t(6), t(6)),
          (3, "k1", "last", "y", "U", t(7), t(7)), (4, "k1", "first", "z", "U", t(4), t(8))]
    whole = CH.current_names(CH.change_summary(start, _changes(spark, ev))).collect()
    s1 = CH.change_summary(start, _changes(spark, ev[2:]))
    s2 = CH.summarize(CH.as_summary_rows(s1).unionByName(CH.as_summary_rows(CH.change_summary(None, _changes(spark, ev[:2])))))
    assert sorted(map(tuple, whole)) == sorted(map(tuple, CH.current_names(s2).collect())) == [("k1", "", "y")]


def test_history_intervals(spark):
    ev = _changes(spark, [
        (1, "k", "first", "a", "U", t(1), t(1)),
        (2, "k", "first", "a", "U", t(2), t(2)),
        (3, "k", "first", "b", "U", t(3), t(3)),
        (4, "k", None, None, "D", t(4), t(4)),
        (5, "k", "first", "c", "U", t(5), t(5)),
    ])
    got = sorted((r.value, r.valid_from, r.valid_to) for r in CH.name_history_intervals(ev).collect())
    assert got == [("a", t(1), t(3)), ("b", t(3), t(4)), ("c", t(5), None)]


def test_resent_events(spark):
    ev = _changes(spark, [
        (1, "k", "first", None, "U", t(1), t(1)),
        (9, "k", "first", None, "U", t(1), t(8)),
        (5, "k", "first", "a", "U", t(1), t(1)),
    ])
    got = [(r.change_id, r.original_id) for r in CH.resent_change_events(ev).collect()]
    assert got == [(9, 1)]


def _direct_intervals(rows):
    """The interval rules applied event by event, per key and field."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r.rec_key, []).append(r)
    out = []
    for key, evs in by_key.items():
        evs.sort(key=lambda e: (e.changed_at, e.change_id))
        fields = {e.field for e in evs if e.op == "U"}
        for f in fields:
            open_v = None
            for e in evs:
                if e.op == "D":
                    if open_v is not None:
                        open_v[2] = e.changed_at
                        out.append(tuple(open_v[:1]) + (key, f, open_v[1], e.changed_at))
                        open_v = None
                elif e.field == f:
                    if open_v is None or open_v[0] != e.new_value:
                        if open_v is not None:
                            out.append((open_v[0], key, f, open_v[1], e.changed_at))
                        open_v = [e.new_value, e.changed_at, None]
            if open_v is not None:
                out.append((open_v[0], key, f, open_v[1], None))
    return sorted(((k, f, v, a, b) for v, k, f, a, b in out), key=repr)


def test_history_intervals_match_direct_reading(spark, sf01):
    import os
    changes = spark.read.parquet(os.path.join(sf01, "name_changes.parquet"))
    got = sorted((tuple(r) for r in CH.name_history_intervals(changes).collect()), key=repr)
    assert got == _direct_intervals(changes.collect())


def test_merge_matches_sequential_application(spark, sf01):
    import os

    from lexiscreen.plans import queries as Q
    from lexiscreen.sources import records as R

    lines = spark.read.parquet(os.path.join(sf01, "person_lines.parquet"))
    recs = R.read_records(lines, keep=["src_file", "line_no", "landed_at"]).collect()
    state = {}
    best = {}
    for r in recs:
        if r.rec_key == "":
            continue
        order = (r.landed_at, r.src_file, r.line_no)
        if r.rec_key not in best or order > best[r.rec_key]:
            best[r.rec_key] = order
            state[r.rec_key] = [r.first_name, r.last_name]
    events = spark.read.parquet(os.path.join(sf01, "name_changes.parquet")).collect()
    for e in sorted(events, key=lambda e: (e.changed_at, e.change_id)):
        if e.op == "D":
            state.pop(e.rec_key, None)
        else:
            rec = state.setdefault(e.rec_key, ["", ""])
            rec[0 if e.field == "first" else 1] = e.new_value if e.new_value is not None else ""
    expected = sorted((k, v[0], v[1]) for k, v in state.items())
    got = sorted((r.rec_key, r.first_name, r.last_name) for r in Q.merged_names(spark, sf01).collect())
    assert got == expected


def _made_up_table(spark, path, compact_after=3):
    m = D.build_matcher(LX.terms_from_values(spark, ["stupid"]))
    start = spark.createDataFrame([(f"k{i}", "ann", "lee") for i in range(20)], "rec_key string, first_name string, last_name string")
    return VerdictTable(spark, path, m, lambda: start, compact_after)


def _made_up_changes(spark, rows):
    times = [(i, key, field, value, op, dt.datetime(2025, 3, day)) for i, key, field, value, op, day in rows]
    return spark.createDataFrame(times, "change_id long, rec_key string, field string, new_value string, op string, changed_at timestamp")


def test_a_small_feed_writes_only_its_own_records(spark, scratch):
    """Changes made up for the test: a set, a delete, a record that comes back, a late event and a new record."""
    table = _made_up_table(spark, scratch)
    feeds = [
        [(1, "k1", "first", "Stupid", "U", 5), (2, "k2", "first", None, "D", 5)],
        [(3, "k1", "first", "bob", "U", 4), (4, "new", "last", "stupid", "U", 6)],
        [(5, "k2", "last", "kim", "U", 7), (6, "k3", "last", None, "U", 7)],
        [(7, "new", "last", None, "D", 8)],
    ]
    expected = {f"k{i}": ("ann", "lee", 0) for i in range(20)}
    steps = [
        {"k1": ("Stupid", "lee", 1), "k2": None}, {"new": ("", "stupid", 1)}, {"k2": ("", "kim", 0), "k3": ("ann", "", 0)}, {"new": None},
    ]
    for feed, step in zip(feeds, steps):
        changes = _made_up_changes(spark, feed)
        assert table.apply(changes) == len({row[1] for row in feed})
        assert table.apply(changes) == 0
        expected = {k: v for k, v in (expected | step).items() if v}
        assert {r.rec_key: (r.first_name, r.last_name, r.flag) for r in table.read().collect()} == expected
    assert len(table.log()) < 4  # the latest rows were brought together
    assert table.apply(_made_up_changes(spark, sum(feeds, []))) == 0


def test_a_run_stopped_before_its_log_entry_changes_nothing(spark, scratch, monkeypatch):
    table = _made_up_table(spark, scratch)
    table.apply(_made_up_changes(spark, [(1, "k1", "first", "bob", "U", 5)]))
    before, change = table.read().collect(), _made_up_changes(spark, [(2, "k1", "last", "stupid", "U", 6)])

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(spark, "createDataFrame", stopped)
        table.apply(change)
    assert sorted(table.read().collect()) == sorted(before)
    assert table.apply(change) == 1
    assert table.read().filter("rec_key = 'k1' and flag = 1").count() == 1
