"""Keywords and similar songs against plain versions, on counts made up for the test."""

import math
import random

import pytest

from lyricstar.functions.text import count_status, count_value
from lyricstar.plans.analytics import genre_keywords
from lyricstar.sources.canonical_csv import read_canonical_csv, write_canonical_csv


def test_genre_keywords(spark):
    totals = {("R", "the"): 50, ("P", "the"): 70, ("R", "riff"): 9, ("P", "dance"): 20, ("P", "riff"): 1, ("J", "the"): 10}
    want = {}
    for (g, w), a in totals.items():
        b = sum(n for (h, x), n in totals.items() if x == w and h != g)
        c = sum(n for (h, _), n in totals.items() if h == g)
        d = sum(totals.values()) - c
        if a * d > b * c:
            e, f = c * (a + b) / (c + d), d * (a + b) / (c + d)
            want[g, w] = (a, 2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)))
    rows = spark.createDataFrame([(*k, n) for k, n in totals.items()], "genre_code string, word_code string, total long")
    found = genre_keywords(rows).collect()
    assert {(r.genre_code, r.word_code): (r.total, pytest.approx(r.score)) for r in found} == want
    assert [r.word_code for r in found if r.genre_code == "R"][:1] == ["riff"]
    assert {r.rank for r in genre_keywords(rows, 1).collect()} == {1}
    assert genre_keywords(rows.where("genre_code = 'R'")).isEmpty()


def test_counts_too_large_are_invalid(spark):
    texts = ["9223372036854775807", "9223372036854775807.5", "-9223372036854775807.5", "9223372036854775808", "9223372036854775806.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(count_status("t"), count_value("t")).collect()
    top = 2**63 - 1
    assert [tuple(r) for r in rows] == [("valid", top), ("invalid", None), ("invalid", None), ("invalid", None), ("rounded", top)]


def test_csv_keeps_line_breaks(spark, scratch):
    values = ["a\nb", "a\r\nb", "\r", "\n", 'q"\n",\\', " x ", "", None, "a,b", "\\", "x\\\n", "é "]
    rows = [(i, v, "end") for i, v in enumerate(values)]
    write_canonical_csv(spark.createDataFrame(rows, "i int, v string, e string"), f"{scratch}/csv")
    found = read_canonical_csv(spark, f"{scratch}/csv", "i string, v string, e string").collect()
    assert sorted((int(r.i), r.v, r.e) for r in found) == rows
