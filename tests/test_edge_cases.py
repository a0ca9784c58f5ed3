"""Cases at the edges of text formats, counts and the genre model, and the plan of the dashboard totals."""

import io

from pyspark.sql import functions as F

from lyricstar.functions import text
from lyricstar.plans import analytics, genre_model
from lyricstar.plans.storage import Warehouse
from lyricstar.schemas import schema_of
from lyricstar.sources.raw_lines import convert_lines
from lyricstar.sources.zip_archives import _chunks


def test_every_song_gets_a_genre_and_negative_counts_do_not_win(spark):
    train = spark.createDataFrame(
        [("a", "ROCK", "guitar", 9), ("b", "ROCK", "guitar", 5), ("c", "POP", "dance", 4), ("c", "POP", "guitar", -1)],
        "song_code string, genre_code string, word_code string, word_count long",
    )
    songs = spark.createDataFrame(
        [("x", "guitar", 3), ("y", "unseen", 2), ("z", "dance", 4)], "song_code string, word_code string, word_count long"
    )
    found = genre_model.predict(genre_model.train(train), songs).collect()
    assert {r.song_code: r.predicted_genre for r in found} == {"x": "ROCK", "y": "ROCK", "z": "POP"}


def test_one_carriage_return_is_stripped(spark):
    line = "TRAXLZU12903D05F94\tRock\r\r"
    rows = spark.createDataFrame([("genres.x.cls", 8, line)], "file_name string, line_no long, line string")
    assert convert_lines(rows).first().fields[-1] == "Rock\r"


def test_a_count_ends_with_its_digits(spark):
    row = spark.range(1).select(*(F.lit(v).rlike(text._INTEGER_PATTERN) for v in ("12", "12\n"))).first()
    assert tuple(row) == (True, False)


def test_a_blank_last_line_of_an_archive_is_kept():
    lines = [line for frame in _chunks("x", io.StringIO("a\nb\n", newline="\n")) for line in frame["line"]]
    assert lines == ["a", "b", ""]


def test_totals_filter_and_aggregate_the_fact_before_joining_names(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.open_batch = 1
    tables = {
        "fct_lyrics_word_counts": [{"song_id": 1, "artist_id": 1, "genre_id": 1, "word_id": 1, "word_count": 2}],
        "dim_words": [{"word_id": 1, "word_code": "la", "word_name": "la"}],
    }
    for name, rows in tables.items():
        wh.write_batch(spark.createDataFrame(rows, schema_of(name)), name, 1)
    totals = analytics.fact_word_totals(wh, 1)
    assert [tuple(r) for r in totals.collect()] == [("la", 2, 1)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = analytics.fact_word_totals(wh, 1)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    fact = plan[plan.index("Aggregate"):]
    assert plan.index("Join") < plan.index("Aggregate") and "NOT (genre_id" in fact
