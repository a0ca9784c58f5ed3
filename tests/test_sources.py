"""Feed file handling: raw line conversion, split-safe line numbers, zip members, CSV dialect.

The feed lines below are made up for the test.
"""

import io
import os
import zipfile

from lyricstar.sources.canonical_csv import read_canonical_csv, write_canonical_csv
from lyricstar.sources.raw_lines import DEFAULT_SPECS, FeedSpec, conversion_report, convert_lines
from lyricstar.sources.zip_archives import read_zip_lines


def test_convert_lines_edge_cases(spark):
    lines = [("d/genres.a.cls", i, f"% preamble {i}") for i in range(1, 8)] + [
        ("d/genres.a.cls", 8, "TR1\tRock\r"),
        ("d/genres.a.cls", 9, "#TR2\tPop"),
        ("d/genres.a.cls", 10, ""),
        ("d/genres.a.cls", 11, "TR3\t\tx"),
        ("d/genres.a.cls", 12, "TR4\t"),
        ("d/stem_mapping.txt", 1, 'a,b<SEP>"null'),
        ("d/stem_mapping.txt", 2, "NA<SEP>x<SEP>y"),
        ("d/other.txt", 1, "ignored"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {(r.file_name, r.line_no): (r.feed, r.fields, r.status) for r in convert_lines(df).collect()}
    assert got == {
        ("d/genres.a.cls", 8): ("genres", ["TR1", "Rock"], "ok"),
        ("d/genres.a.cls", 9): ("genres", ["#TR2", "Pop"], "ok"),
        ("d/genres.a.cls", 11): ("genres", ["TR3", None, "x"], "rejected"),
        ("d/genres.a.cls", 12): ("genres", ["TR4", None], "ok"),
        ("d/stem_mapping.txt", 1): ("stems", ["a,b", '"null'], "ok"),
        ("d/stem_mapping.txt", 2): ("stems", ["NA", "x", "y"], "rejected"),
    }


def test_repeated_spec_name_first_wins(spark):
    specs = DEFAULT_SPECS + (FeedSpec("songs", "other.txt", ",", 0, ("a",)), FeedSpec("x", "x.txt", ",", 0, ("a",), "json"))
    df = spark.createDataFrame([("other.txt", 1, "a")], "file_name string, line_no long, line string")
    assert convert_lines(df, specs).count() == 0
    report = {r.feed: r.status for r in conversion_report(convert_lines(df, specs), specs).collect()}
    assert report == {"songs": "skipped_repeated_name", "x": "skipped_format_json"}


def test_zip_members(spark, scratch):
    def write(name, members):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            for m, text in members:
                zf.writestr(m, text)
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(buf.getvalue())

    write("good.txt.zip", [("good.txt", "l1\nl2\r\n\nl4")])
    write("none.zip", [])
    write("two.zip", [("a", "x"), ("b", "y")])
    rows = read_zip_lines(spark, scratch).collect()
    ok = sorted((r.archive, r.line_no, r.line) for r in rows if r.error is None)
    assert ok == [("good.txt", 1, "l1"), ("good.txt", 2, "l2\r"), ("good.txt", 3, ""), ("good.txt", 4, "l4")]
    assert sorted(r.archive for r in rows if r.error is not None) == ["none", "two"]


def test_canonical_csv_round_trip(spark, scratch):
    values = [(" a ", 'q"uote', "back\\slash", "", None, "x,y"), ("\\N", "trail\\", "null", "NA", "#h", "  ")]
    schema = "a string, b string, c string, d string, e string, f string"
    df = spark.createDataFrame(values, schema)
    path = os.path.join(scratch, "csv")
    write_canonical_csv(df, path)
    back = [tuple(r) for r in read_canonical_csv(spark, path, schema).collect()]
    expected = [values[0], (None,) + values[1][1:]]
    assert sorted(back, key=repr) == sorted(expected, key=repr)
