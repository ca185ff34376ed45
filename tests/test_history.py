"""Verdict periods, weekly publications, purges and lists that change while lines arrive, against direct readings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexiscreen.operators import changes as CH
from lexiscreen.operators import detect as D
from lexiscreen.operators import history as H
from lexiscreen.plans import context as C
from lexiscreen.plans import delivery as DL
from lexiscreen.plans import purge as PU
from lexiscreen.plans import queries as Q
from lexiscreen.plans import weekly as W
from lexiscreen.sources import lexicon as LX
from lexiscreen.sources import records as R
from lexiscreen.streaming import jobs as S


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _direct_history(start, events, reasons):
    """Each record's events in order and each list's date, one after the other. ``reasons`` maps a version to {name: rule}."""
    versions = sorted(reasons)
    dates = [dt.datetime(int(v[:4]), int(v[5:]), 1) for v in versions]

    def verdict(names, at):
        if names is None:
            return None
        known = reasons[versions[max([i for i, date in enumerate(dates) if at and date <= at], default=0)]]
        for field, name in zip(("first", "last"), names):
            if name and name.lower() in known:
                return 1, field, known[name.lower()]
        return 0, None, None

    by_key = {key: [] for key in start}
    for e in sorted(events, key=lambda e: (e.changed_at, e.change_id)):
        by_key.setdefault(e.rec_key, []).append(e)
    out = []
    for key, own in by_key.items():
        names, steps = start.get(key), {}
        steps[None] = names
        for e in own:
            if e.op == "D":
                names = None
            else:
                names = list(names or ("", ""))
                names[e.field == "last"] = e.new_value or ""
            steps[e.changed_at] = names
        times = sorted(set(steps) - {None} | set(dates[1:]))
        names, open_row = steps[None], None
        for at in [None, *times]:
            names = steps.get(at, names)
            now = verdict(names, at)
            if open_row and open_row[1] != now:
                out.append((key, open_row[0], at, *open_row[1]))
                open_row = None
            if now and not open_row:
                open_row = (at, now)
        if open_row:
            out.append((key, open_row[0], None, *open_row[1]))
    return sorted(out, key=repr)


def test_history_equals_a_reading_event_by_event(spark, sf01):
    start = CH.start_state(C.table(spark, sf01, "person_lines"))
    changes = C.table(spark, sf01, "name_changes")
    names = D.distinct_values(start, ["first_name", "last_name"]).union(D.distinct_values(changes, ["new_value"])).distinct()
    reasons = {
        v: {r.norm: r.reason for r in D.screen_values(names, C.term_matcher(spark, sf01, v)).collect()}
        for v in C.list_versions(spark, sf01)
    }
    expected = _direct_history({r.rec_key: (r.first_name, r.last_name) for r in start.collect()}, changes.collect(), reasons)
    got = Q.verdict_history(spark, sf01).collect()
    assert sorted((tuple(r) for r in got), key=repr) == expected
    lasting = sorted((r.rec_key, r.flag, r.field, r.reason) for r in got if r.valid_to is None)
    merged = Q.merge_name_changes(spark, sf01).select("rec_key", "flag", "field", "reason")
    assert sorted(lasting, key=repr) == _rows(merged)


def test_history_of_made_up_records(spark):
    """Made-up names: a term that a later list adds, a record that is deleted and comes back, two changes at one time."""
    m = {v: D.build_matcher(LX.terms_from_values(spark, terms)) for v, terms in (("2025-03", ["stupid"]), ("2025-04", ["stupid", "rotten"]))}
    t = lambda month, day: dt.datetime(2025, month, day)
    start = spark.createDataFrame([("a", "rotten", "lee"), ("b", "stupid", "lee"), ("c", "ann", "")], "rec_key string, first_name string, last_name string")
    changes = spark.createDataFrame([
        (1, "b", None, None, "D", t(3, 5)), (2, "b", "last", "rotten", "U", t(3, 9)),
        (3, "c", "first", "stupid", "U", t(3, 7)), (4, "c", "first", "bob", "U", t(3, 7)), (5, "c", "last", None, "U", t(5, 1)),
        (6, "d", "first", "stupid", "U", t(4, 2)), (7, "d", "last", "stupid", "U", t(4, 3)),
    ], "change_id long, rec_key string, field string, new_value string, op string, changed_at timestamp")
    april, rule = t(4, 1), "REGEXP"
    expected = [
        ("a", None, april, 0, None, None), ("a", april, None, 1, "first", rule),
        ("b", None, t(3, 5), 1, "first", rule), ("b", t(3, 9), april, 0, None, None), ("b", april, None, 1, "last", rule),
        ("c", None, None, 0, None, None), ("d", t(4, 2), None, 1, "first", rule),
    ]
    assert _rows(H.verdict_history(start, changes, m)) == sorted(expected, key=repr)
    assert H.verdict_history(start.limit(0), changes.limit(0), m).count() == 0


def test_weekly_publications(spark, sf001, scratch, monkeypatch):
    lines, m = C.table(spark, sf001, "person_lines"), C.term_matcher(spark, sf001)
    weeks = {}
    for r in lines.dropDuplicates(["src_file", "line_no"]).collect():
        monday = r.landed_at.date() - dt.timedelta(r.landed_at.weekday())
        weeks.setdefault(monday, []).append(r.src_file.split("/")[1])
    expected, held = [], {}
    for monday in sorted(weeks):
        for delivery in sorted(set(weeks[monday])):
            n = weeks[monday].count(delivery)
            held[delivery] = held.get(delivery, 0) + n
            expected.append((monday, delivery, n, held[delivery]))

    # A run that stops before its second log entry leaves the first week's publication readable.
    real, seen = DL.details, []

    def stops_at_the_second(rows, keep):
        seen.append(1)
        if len(seen) == 2:
            raise RuntimeError("stopped")
        return real(rows, keep)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(DL, "details", stops_at_the_second)
        W.publish_weeks(spark, lines, m, scratch)
    assert W.published(spark, scratch).count() == W.published(spark, scratch, "verdicts").count() == len(weeks[min(weeks)])

    log = W.publish_weeks(spark, lines, m, scratch)
    assert _rows(log.select("week_start", "delivery", "n_new", "n_lines")) == sorted(expected, key=repr)
    assert _rows(W.publish_weeks(spark, lines, m, scratch)) == _rows(log)
    whole = DL.screen_lines(R.distinct_lines(lines), m)
    assert _rows(W.published(spark, scratch).select(DL.SCREEN_COLUMNS)) == _rows(whole.select(DL.SCREEN_COLUMNS))
    assert W.published(spark, scratch, "details").count() == whole.filter("flag = 1").count()


def test_purge_removes_every_trace_of_a_deleted_person(spark, scratch):
    """Keys made up for the test: 7 is deleted, 8 came back, the placeholder and 0 stand for no one."""
    t = lambda day: dt.datetime(2025, 3, day)
    changes = spark.createDataFrame(
        [(1, "0007", "D", t(2)), (2, "0008", "D", t(2)), (3, "8", "U", t(3)), (4, "0999999999", "D", t(2)), (5, "000", "D", t(2))],
        "change_id long, rec_key string, op string, changed_at timestamp",
    )
    schema = "src_file string, line_no long, line string"
    people = spark.createDataFrame([("f", 1, "007,x"), ("f", 1, "007,x"), ("f", 2, "8"), ("f", 3, "0999999999"), ("f", 4, "0"), ("f", 5, ""), ("f", 6, None)], schema)
    tagged = spark.createDataFrame([
        ("r", 1, "detail,bad contains profanity ( REGEXP ):a,b,1"), ("r", 2, "output,7,1"), ("r", 2, "output,7,1"),
        ("r", 3, "detail,worse,1"), ("r", 4, "output,8,1"), ("r", 5, "detail,alone,1"), ("r", 7, ""),
    ], schema)
    stay, removed = PU.purge({"people": PU.with_line_key(people), "tagged": PU.with_tagged_key(tagged)}, changes, scratch)
    assert {(r.dataset, r.line_no) for r in stay.collect()} == {*(("people", i) for i in (2, 3, 4, 5, 6)), *(("tagged", i) for i in (3, 4, 5, 7))}
    assert _rows(removed) == [("people", 2), ("tagged", 3)]


def test_purging_again_changes_nothing(spark, sf001, scratch):
    stay = Q.purge_deleted_records(spark, sf001)
    own = lambda name: stay.filter(F.col("dataset") == name).drop("dataset")
    keyed = {name: PU.with_line_key(own(name)) for name in ("person_lines", "earlier_person_lines")}
    again, removed = PU.purge(keyed | {"tagged_lines": PU.with_tagged_key(own("tagged_lines"))}, C.table(spark, sf001, "name_changes"), scratch)
    assert {r.n_removed for r in removed.collect()} == {0} and _rows(again) == _rows(stay)


def test_each_line_is_screened_with_the_list_in_force(spark, sf001, scratch):
    """The April list is added between two batches; the stream takes it up."""
    lines, known = C.table(spark, sf001, "person_lines"), ["2025-03"]
    april = F.col("landed_at") >= F.lit("2025-04-01T00:00:00Z").cast("timestamp")
    for i, part in enumerate((~april, april)):
        lines.filter(part).write.parquet(f"{scratch}/source/part={i}")
        S.screen_with_list_updates_stream(
            spark, f"{scratch}/source", lambda: known, lambda v: C.term_matcher(spark, sf001, v), f"{scratch}/table", f"{scratch}/cp"
        )
        known.append("2025-04")
    parts = [DL.screen_lines(lines.filter(part), C.term_matcher(spark, sf001, v)).select(*DL.SCREEN_COLUMNS, F.lit(v)) for v, part in (("2025-03", ~april), ("2025-04", april))]
    expected = _rows(parts[0].union(parts[1]))
    assert _rows(spark.read.parquet(f"{scratch}/table").select(*DL.SCREEN_COLUMNS, "list_version")) == expected
    assert _rows(Q.stream_screen_with_list_updates(spark, sf001)) == expected
