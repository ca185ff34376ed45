"""Whole jobs over the shared tables: laws, restarts and agreement between batch and stream forms."""

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from lexiscreen.operators import changes as CH
from lexiscreen.plans import context as C
from lexiscreen.plans import delivery as DL
from lexiscreen.plans import queries as Q
from lexiscreen.plans import reference_sql as RS
from lexiscreen.sources import tagged as TG
from lexiscreen.streaming import jobs as S


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_screen_delivery_laws(spark, sf01, scratch):
    lines = C.table(spark, sf01, "person_lines")
    m = C.term_matcher(spark, sf01)
    out = DL.screen_delivery_job(spark, lines, lambda: m, scratch, "2025-04")
    n = lines.count()
    assert out.count() == n
    flagged = out.filter(F.col("flag") == 1).count()
    run = DL.latest_run(spark, scratch)
    details = spark.read.text(f"{run}/details").count()
    counts = spark.read.parquet(f"{run}/reason_counts").agg(F.sum("n")).first()[0]
    assert flagged == details == counts
    assert spark.read.text(f"{run}/verdicts").count() == n
    # A rerun replaces the outputs rather than adding to them.
    DL.screen_delivery_job(spark, lines, lambda: m, scratch, "2025-04")
    assert DL.latest_run(spark, scratch) != run
    assert spark.read.text(f"{DL.latest_run(spark, scratch)}/verdicts").count() == n


def test_a_run_that_fails_leaves_the_previous_outputs(spark, sf001, scratch, monkeypatch):
    lines, m = C.table(spark, sf001, "person_lines"), C.term_matcher(spark, sf001)
    DL.screen_delivery_job(spark, lines, lambda: m, scratch, "2025-04")
    run = DL.latest_run(spark, scratch)
    before = _rows(spark.read.text(f"{run}/verdicts"))

    def full_disk(rows):
        raise OSError("no space left")

    monkeypatch.setattr(DL, "details", full_disk)
    with pytest.raises(OSError):
        DL.screen_delivery_job(spark, lines.limit(5), lambda: m, scratch, "2025-04")
    assert json.loads(spark.read.text(f"{scratch}/report").first()[0])["failed_step"] == "write_details"
    assert DL.latest_run(spark, scratch) == run and _rows(spark.read.text(f"{run}/verdicts")) == before


def test_an_empty_delivery_has_no_verdicts(spark, sf001, scratch):
    none = C.table(spark, sf001, "person_lines").filter("false")
    empty = DL.resumable_screen(spark, none, C.term_matcher(spark, sf001), scratch, "2025-04")
    assert empty.count() == 0 and empty.columns == DL.SCREEN_COLUMNS


def test_resume_after_stop_equals_one_run(spark, sf001, scratch):
    lines = C.table(spark, sf001, "person_lines")
    m = C.term_matcher(spark, sf001)
    files = sorted(r.src_file for r in lines.select("src_file").distinct().collect())
    # A stopped run published only the first file.
    DL.resumable_screen(spark, lines.filter(F.col("src_file") == files[0]), m, scratch, "2025-04")
    final = DL.resumable_screen(spark, lines, m, scratch, "2025-04")
    once = DL.screen_lines(lines, m).select(*DL.SCREEN_COLUMNS)
    assert _rows(final) == _rows(once)
    assert _rows(DL.resumable_screen(spark, lines, m, scratch, "2025-04")) == _rows(once)


def test_stopped_run_goes_on_with_the_files_not_published(spark, sf001, scratch, monkeypatch):
    lines = C.table(spark, sf001, "person_lines")
    m = C.term_matcher(spark, sf001)
    real, seen = DL.screen_lines, []

    def stops_at_the_third(part, m):
        seen.append({r.src_file for r in part.select("src_file").distinct().collect()})
        if len(seen) == 3:
            raise RuntimeError("stopped")
        return real(part, m)

    monkeypatch.setattr(DL, "screen_lines", stops_at_the_third)
    with pytest.raises(RuntimeError):
        DL.resumable_screen(spark, lines, m, scratch, "2025-04", files_per_step=1)
    done = seen[0] | seen[1]
    final = DL.resumable_screen(spark, lines, m, scratch, "2025-04", files_per_step=1)
    assert not done & set().union(*seen[3:])
    whole = real(lines, m)
    assert _rows(final) == _rows(whole.select(*DL.SCREEN_COLUMNS))
    assert _rows(DL.published_lines(spark, scratch, "2025-04", "verdicts")) == _rows(TG.verdict_lines(whole, ["src_file"]))
    assert _rows(DL.published_lines(spark, scratch, "2025-04", "details")) == _rows(TG.detail_lines(DL.details(whole), ["src_file"]))


def test_batch_written_again_is_counted_once(spark, sf001, scratch):
    m = C.term_matcher(spark, sf001)
    S.screen_lines_stream(spark, Q._table_glob(sf001, "person_lines"), m, f"{scratch}/table", f"{scratch}/cp")
    run = lambda: (
        S.reason_counts_stream(spark, f"{scratch}/table", f"{scratch}/counts", f"{scratch}/cp1"),
        S.flags_by_landing_hour_stream(spark, f"{scratch}/table", f"{scratch}/hours", f"{scratch}/cp2"),
    )
    run()
    before = _rows(spark.read.parquet(f"{scratch}/counts")), _rows(spark.read.parquet(f"{scratch}/hours"))
    again = spark.createDataFrame(spark.read.parquet(f"{scratch}/table/batch_id=0").collect(), spark.read.parquet(f"{scratch}/table/batch_id=0").schema)
    again.write.mode("overwrite").parquet(f"{scratch}/table/batch_id=0")
    run()
    assert (_rows(spark.read.parquet(f"{scratch}/counts")), _rows(spark.read.parquet(f"{scratch}/hours"))) == before and before[0]


def test_deleted_record_leaves_the_streamed_table(spark, sf001, scratch):
    m = C.term_matcher(spark, sf001)
    row = lambda i, op, value: (i, "0000000001", "first", value, op, dt.datetime(2025, 4, i), dt.datetime(2025, 4, i))
    start = CH.start_state(C.table(spark, sf001, "person_lines").limit(1))
    for i, op, value, left in ((1, "U", "ann", 1), (2, "D", None, 0)):
        spark.createDataFrame([row(i, op, value)], S.CHANGE_SCHEMA).write.parquet(f"{scratch}/changes/part={i}")
        S.merge_changes_stream(spark, f"{scratch}/changes", start, m, f"{scratch}/state", f"{scratch}/cp")
        assert S.current_verdict_table(spark, f"{scratch}/state").filter("rec_key = '0000000001'").count() == left


def test_missing_term_list_is_reported(spark, sf001, scratch):
    message = "no such list " + "x" * 3000

    def missing():
        raise ValueError(message)

    with pytest.raises(ValueError):
        DL.screen_delivery_job(spark, C.table(spark, sf001, "person_lines"), missing, scratch, "2030-01")
    report = json.loads(spark.read.text(f"{scratch}/report").first()[0])
    assert report["failed_step"] == "load_terms" and report["error"] == message


def test_tagged_text_keeps_carriage_returns_and_skips_lines_without_a_comma(spark, scratch):
    rows = spark.createDataFrame([("output", "a\rb", "1"), ("output", "c", "0")], TG.TAGGED_SCHEMA)
    TG.write_text(TG.tagged_text(rows), f"{scratch}/tagged")
    assert _rows(TG.read_tagged_text(spark, f"{scratch}/tagged").select("tag", "payload", "code")) == _rows(rows)
    lines = spark.createDataFrame([("output",), ("output,k,1",)], "line string")
    assert _rows(TG.split_verdicts(TG.read_tagged(lines)).select("rec_key", "flag")) == [("k", 1)]


def test_stream_screen_equals_batch_across_restarts(spark, sf001, scratch):
    lines = C.table(spark, sf001, "person_lines")
    m = C.term_matcher(spark, sf001)
    src = f"{scratch}/src"
    files = sorted(r.src_file for r in lines.select("src_file").distinct().collect())
    half = len(files) // 2
    lines.filter(F.col("src_file").isin(files[:half])).write.parquet(f"{src}/part=a")
    S.screen_lines_stream(spark, src, m, f"{scratch}/table", f"{scratch}/cp")
    lines.filter(~F.col("src_file").isin(files[:half])).write.parquet(f"{src}/part=b")
    S.screen_lines_stream(spark, src, m, f"{scratch}/table", f"{scratch}/cp")
    S.screen_lines_stream(spark, src, m, f"{scratch}/table", f"{scratch}/cp")
    streamed = S.read_screened_table(spark, f"{scratch}/table")
    batch = DL.screen_lines(lines, m).select(*DL.SCREEN_COLUMNS)
    assert _rows(streamed) == _rows(batch)


def test_stream_merge_equals_batch_merge(spark, sf001):
    streamed = Q.stream_merge_name_changes(spark, sf001)
    batch = Q.merge_name_changes(spark, sf001)
    assert _rows(streamed) == _rows(batch)


def test_stream_counts_and_dedup(spark, sf001):
    screened = Q.screen_fields(spark, sf001)
    counts = {r.reason: r.n for r in Q.stream_reason_counts(spark, sf001).collect()}
    assert counts == {r.reason: r.n for r in Q.reason_counts(spark, sf001).collect()}
    hours = Q.stream_flags_by_landing_hour(spark, sf001)
    assert hours.agg(F.sum("lines")).first()[0] == screened.count()
    dedup = Q.stream_dedup_lines(spark, sf001)
    assert dedup.count() == C.table(spark, sf001, "person_lines").select("src_file", "line_no").distinct().count()


ALL_SQL = {**Q.SQL_BY_QUERY, **RS.SQL_BY_QUERY}


@pytest.mark.parametrize("name", sorted(ALL_SQL))
def test_reference_sql(spark, sf01, name):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("person_lines", "name_changes", "name_reviews", "tagged_lines", "term_lines", "part"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf01, table + '.parquet')}')")
    expected = sorted((tuple(_norm(v) for v in row) for row in con.sql(ALL_SQL[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in row) for row in getattr(Q, name)(spark, sf01).collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def test_stream_merge_across_restarts_equals_batch(spark, sf01, scratch):
    changes = C.table(spark, sf01, "name_changes")
    cut = changes.approxQuantile("change_id", [0.5], 0.0)[0]
    src = f"{scratch}/changes"
    changes.filter(F.col("change_id") <= cut).write.parquet(f"{src}/part=a")
    start = CH.start_state(C.table(spark, sf01, "person_lines"))
    m = C.term_matcher(spark, sf01)
    S.merge_changes_stream(spark, src, start, m, f"{scratch}/state", f"{scratch}/cp")
    changes.filter(F.col("change_id") > cut).write.parquet(f"{src}/part=b")
    S.merge_changes_stream(spark, src, start, m, f"{scratch}/state", f"{scratch}/cp")
    S.merge_changes_stream(spark, src, start, m, f"{scratch}/state", f"{scratch}/cp")
    streamed = S.current_verdict_table(spark, f"{scratch}/state")
    assert _rows(streamed) == _rows(Q.merge_name_changes(spark, sf01))


def test_failed_run_reports_its_step(spark, sf001, scratch):
    m = C.term_matcher(spark, sf001)
    # Lines without a text column: the screening step cannot run.
    broken = spark.createDataFrame([("f", 1)], "src_file string, line_no bigint")
    with pytest.raises(Exception):
        DL.screen_delivery_job(spark, broken, lambda: m, scratch, "2025-04")
    report = json.loads(spark.read.text(f"{scratch}/report").first()[0])
    assert report["outcome"] == "failed"
    assert report["failed_step"] == "screen"
