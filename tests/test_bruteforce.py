"""Compare the Spark screening with the direct reading in ``bruteforce`` on the shared tables."""

import os

import pytest
from pyspark.sql import functions as F

from bruteforce import Screener
from lexiscreen.plans import context as C
from lexiscreen.plans import delivery as DL
from lexiscreen.sources import records as R


def _expected(spark, folder, version="2025-04"):
    terms = [r.term for r in C.table(spark, folder, "term_lines").filter(F.col("list_version") == version).collect()]
    screener = Screener(terms)
    recs = R.read_records(C.table(spark, folder, "person_lines")).collect()
    cache = {}
    out = []
    for r in recs:
        key = (r.first_name, r.last_name)
        if key not in cache:
            cache[key] = screener.screen(r.first_name, r.last_name)
        field, reason, pattern = cache[key]
        out.append((r.src_file, r.line_no, r.rec_key, int(reason is not None), field, reason, pattern))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_screen_matches_direct_reading(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.exists(os.path.join(folder, "person_lines.parquet")):
        pytest.skip("no record lines in this folder")
    got = DL.screen_lines(C.table(spark, folder, "person_lines"), C.term_matcher(spark, folder))
    got = sorted((tuple(r) for r in got.select(*DL.SCREEN_COLUMNS).collect()), key=repr)
    expected = _expected(spark, folder)
    assert len(got) == len(expected)
    diff = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not diff, diff[:5]
