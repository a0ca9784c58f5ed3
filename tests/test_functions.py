from pyspark.sql import functions as F

from lyricstar.functions import clean_text, count_status, count_value, upper_code


def test_clean_text_trims_spaces_and_tabs(spark):
    df = spark.createDataFrame([(" a ",), ("\tb\t",), ("",), ("  ",), (None,), ("x y",)], "s string")
    got = [r[0] for r in df.select(clean_text("s")).collect()]
    assert got == ["a", "b", None, None, None, "x y"]


def test_upper_code_uses_full_unicode_mapping(spark):
    df = spark.createDataFrame([("straße",), ("Δέλτα",), ("nd",)], "s string")
    assert [r[0] for r in df.select(upper_code("s")).collect()] == ["STRASSE", "ΔΈΛΤΑ", "ND"]


def test_count_parsing_rounds_half_away_from_zero(spark):
    cases = [
        ("07", "valid", 7), ("3", "valid", 3), ("-1", "valid", -1), ("+5", "valid", 5),
        ("2.5", "rounded", 3), ("1.5", "rounded", 2), ("-2.5", "rounded", -3), ("3.49", "rounded", 3),
        ("0.5", "rounded", 1), ("x", "invalid", None), ("1e3", "invalid", None), ("12,000", "invalid", None),
        ("", "invalid", None), ("two", "invalid", None), (".5", "invalid", None), ("5.", "invalid", None),
        ("99999999999999999999", "invalid", None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select("t", count_status("t").alias("s"), count_value("t").alias("v")).collect()
    assert [(r.t, r.s, r.v) for r in got] == cases
    nulls = spark.createDataFrame([(None,)], "t string").select(count_value("t"), count_status("t")).first()
    assert nulls[0] is None and nulls[1] in (None, "invalid")
