from lexiscreen.sources import records as R
from lexiscreen.sources import tagged as TG


def test_read_records_cases(spark):
    # Made-up record lines of the delivered shape.
    lines = ["007,,,,,Ann,Q,Lee", "008,,,,,Ann", '009,,,,,"Lee, Ann",Q,Roe', "010,,,,,Ann,idiot,Lee", "0,,,,,Ann,Q,Lee", ""]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "src_file string, line_no long, line string")
    got = [(r.rec_key, r.first_name, r.last_name, r.n_fields) for r in R.read_records(df).orderBy("line_no").collect()]
    assert got == [("007", "Ann", "Lee", 8), ("008", "Ann", "", 6), ("009", '"Lee', "Q", 9),
                   ("010", "Ann", "Lee", 8), ("0", "Ann", "Lee", 8), ("", "", "", 1)]


def test_quarantine(spark):
    good = ",".join(["0123456789"] + ["x"] * 80)
    bad_key = ",".join(["12345"] + ["x"] * 80)
    rows = [("f", 1, good), ("f", 2, good + "\r"), ("f", 3, bad_key), ("f", 4, "a,b")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    got = {r.line_no: r.problem for r in R.quarantine_malformed_lines(df).collect()}
    assert got == {3: "bad_key", 4: "field_count"}


def test_read_tagged_splits_on_first_and_last_comma(spark):
    rows = [("f", 1, "detail,x contains profanity ( REGEXP ):.*a{1,2}.*,1"), ("f", 2, "output,"), ("f", 3, ""),
            ("f", 4, "output,007,1"), ("f", 5, "odd")]
    df = spark.createDataFrame(rows, "src_file string, line_no long, line string")
    got = {r.line_no: (r.tag, r.payload, r.code) for r in TG.read_tagged(df).collect()}
    assert got[1] == ("detail", "x contains profanity ( REGEXP ):.*a{1,2}.*", "1")
    assert got[2] == ("output", "", None)
    assert got[3] == ("", None, None)
    assert got[4] == ("output", "007", "1")
    assert got[5] == ("odd", None, None)


def test_tagged_round_trip(spark, scratch):
    rows = [("detail", "a, b contains profanity ( REGEXP ):x,y", "1"), ("output", "007", "1"), ("output", "008", "0")]
    tagged = spark.createDataFrame(rows, TG.TAGGED_SCHEMA)
    TG.write_text(TG.tagged_text(tagged), f"{scratch}/t")
    back = TG.read_tagged_text(spark, f"{scratch}/t").select("tag", "payload", "code")
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    flags = {r.rec_key: r.flag for r in TG.split_verdicts(back).collect()}
    assert flags == {"007": 1, "008": 0}


def test_profile_deals_lines_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(R, "PROFILED_LINES", 2, raising=False)
    rows = [("f", i, f"{i},x") for i in range(9)]
    lines = spark.createDataFrame([*rows, rows[0]], "src_file string, line_no long, line string")
    profile = R.profile_fields(lines)
    assert "hashpartitioning(src_file#" in (plan := profile._jdf.queryExecution().executedPlan().toString()) and ", 6), REPARTITION_BY_NUM" in plan
    assert [(r.field_index, r.n_lines, r.n_distinct) for r in profile.sort("field_index").collect()] == [(0, 9, 9), (1, 9, 1)]
