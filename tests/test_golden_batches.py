"""Hand-written load batches exercising the warehouse's update rules.

The songs, genres and words here are made up for the test.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lyricstar.plans import analytics as A
from lyricstar.plans import reports
from lyricstar.plans.runner import run_batch, withdraw_batch
from lyricstar.plans.storage import Warehouse
from lyricstar.schemas import SONG_COLUMNS
from lyricstar.sources.feeds import BatchInput

SONGS_1 = [("TR1", "Nova", "First"), ("TR2", "NOVA", "Second"), ("TR3", "Quill", "Third")]
GENRES_1 = [("TR1", "Folk"), ("TR2", "folk")]
WORDS_1 = [("friend", "friends"), ("friend", "friend"), ("enemi", "enemy"), ("the", "the")]
LYRICS_1 = [
    ("TR1", "friend", "4"), ("TR1", "the", "10"), ("TR1", "moon", "3"), ("TR2", "friend", "2"),
    ("TR2", "enemi", "1"), ("TR2", "enemi", "1"), ("TR3", "the", "7"), ("TR4", "the", "5"),
]
SONGS_2 = SONGS_1 + [("TR4", "nd", "Fourth")]
GENRES_2 = [("TR1", "Folk"), ("TR2", "Pop"), ("TR3", "Rock"), ("TR4", "Rock")]
WORDS_2 = WORDS_1 + [("moon", "moon"), ("friend", "friendship")]
LYRICS_2 = [
    ("TR1", "friend", "6"), ("TR1", "moon", "3"), ("TR2", "friend", "2"), ("TR2", "enemi", "1"),
    ("TR2", "enemi", "1"), ("TR3", "the", "7"), ("TR4", "the", "5"),
]
LYRICS_4 = [r if r[:2] != ("TR1", "friend") else ("TR1", "friend", "4") for r in LYRICS_2]
LYRICS_5 = [r if r[:2] != ("TR3", "the") else ("TR3", "the", "8") for r in LYRICS_4]


def batch(spark, b, songs, genres, words, lyrics):
    song_rows = [(t, a, ti, t, a, ti) for t, a, ti in songs]
    return BatchInput(
        b,
        datetime(2024, 1, b),
        {
            "songs": spark.createDataFrame(song_rows, ", ".join(f"{c} string" for c in SONG_COLUMNS)),
            "genres": spark.createDataFrame(genres, "track_id string, genre string"),
            "stems": spark.createDataFrame(words, "stemmed string, unstemmed string"),
            "lyrics": spark.createDataFrame(lyrics, "track_id string, word string, count string"),
        },
    )


def fact_rows(wh, b):
    return sorted(tuple(r) for r in A.fact_with_codes(wh, b).collect())


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("golden")))
    run_batch(wh, batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))
    return wh


def test_first_batch(warehouse):
    wh = warehouse
    assert wh.history("stg_lyrics").where("batch_id = 1").count() == 8
    artists = {(r.artist_code, r.artist_name) for r in A.entity_codes(wh, "t_artists", 1).collect()}
    assert artists == {("NOVA", "NOVA"), ("QUILL", "Quill")}
    assert [(r.genre_code, r.genre_name) for r in A.entity_codes(wh, "t_genres", 1).collect()] == [("FOLK", "Folk")]
    names = {r.word_code: r.word_name for r in A.entity_codes(wh, "t_words", 1).collect()}
    assert names["friend"] == "friend"
    fact = fact_rows(wh, 1)
    assert len(fact) == 5 and sum(r[4] for r in fact) == 24
    assert [r for r in fact if r[0] == "TR3"] == [("TR3", "QUILL", None, "the", 7)]
    for dim in ("dim_artists", "dim_genres", "dim_words", "dim_songs"):
        assert wh.snapshot(dim, 1).where("{}_id = -1".format(dim[4:-1] if dim != "dim_songs" else "song")).count() == 1
    top = A.top_words(A.fact_word_totals(wh, 1), A.entity_codes(wh, "t_words", 1), 3)
    assert [(r.word_code, r.total) for r in top.collect()] == [("the", 10), ("friend", 6), ("enemi", 1)]
    avg = A.avg_occurrence_zero_filled(A.resolved_fact_view(A.fact_with_codes(wh, 1)), ["friend", "enemi"])
    assert {(r.word_code, r.avg_count) for r in avg.collect()} == {("friend", 3.0), ("enemi", 0.5)}


def test_later_batches(spark, warehouse):
    wh = warehouse
    ids_before = {r.artist_code: r.artist_id for r in A.entity_codes(wh, "t_artists", 1).collect()}
    run_batch(wh, batch(spark, 2, SONGS_2, GENRES_2, WORDS_2, LYRICS_2))
    fact = fact_rows(wh, 2)
    assert len(fact) == 7 and sum(r[4] for r in fact) == 34
    assert all(r[2] is not None for r in fact)
    assert ("TR1", "NOVA", "FOLK", "friend", 6) in fact and ("TR1", "NOVA", "FOLK", "the", 10) in fact
    assert {r[2] for r in fact if r[0] == "TR2"} == {"POP"}
    artists = {r.artist_code: r.artist_id for r in A.entity_codes(wh, "t_artists", 2).collect()}
    assert artists["ND"] == 3 and all(artists[k] == v for k, v in ids_before.items())
    names = {r.word_code: r.word_name for r in A.entity_codes(wh, "t_words", 2).collect()}
    assert names["friend"] == "friendship"

    assert run_batch(wh, batch(spark, 2, SONGS_2, GENRES_2, WORDS_2, LYRICS_2)) == "already_applied"
    run_batch(wh, batch(spark, 3, SONGS_2, GENRES_2, WORDS_2, LYRICS_2))
    assert fact_rows(wh, 3) == fact
    assert wh.history("stg_lyrics").where("batch_id = 3").count() == 0
    run_batch(wh, batch(spark, 4, SONGS_2, GENRES_2, WORDS_2, LYRICS_4))
    assert fact_rows(wh, 4) == fact
    run_batch(wh, batch(spark, 5, SONGS_2, GENRES_2, WORDS_2, LYRICS_5))
    assert sum(r[4] for r in fact_rows(wh, 5)) == 35
    assert wh.batches("dim_artists")[-1] < 5


def test_reports_and_changes(spark, warehouse):
    """Numbers counted by hand from the batches above."""
    wh = warehouse
    moved = {r[0]: r[1] for r in A.fact_changes(wh, 1, 2).groupBy(F.concat_ws(" ", "song_code", "word_code", "_action")).count().collect()}
    assert moved == dict.fromkeys(
        ["TR1 friend DELETE", "TR1 friend INSERT", "TR1 moon INSERT", "TR2 friend DELETE", "TR2 friend INSERT",
         "TR2 enemi DELETE", "TR2 enemi INSERT", "TR3 the DELETE", "TR3 the INSERT", "TR4 the INSERT"], 1)
    assert {(r.word_code, r.word_count, r._is_update) for r in A.fact_changes(wh, 1, 5).where("song_code = 'TR3'").collect()} == {
        ("the", 7, True), ("the", 8, True)}
    assert A.fact_changes(wh, 2, 4).isEmpty()
    trend = {tuple(r) for r in reports.word_trend(wh, (1, 2)).where("word_code in ('the', 'friend')").collect()}
    assert trend == {(1, "the", 10), (1, "friend", 6), (2, "the", 22), (2, "friend", 8)}
    mix = {tuple(r) for r in reports.artist_genre_mix(wh, 2).collect()}
    assert mix == {("NOVA", "FOLK", 1, 2, 0.5), ("NOVA", "POP", 1, 2, 0.5), ("QUILL", "ROCK", 1, 1, 1.0), ("ND", "ROCK", 1, 1, 1.0)}
    waiting = {tuple(r) for r in reports.orphan_age(wh, 1).collect()}
    assert waiting == {("TR1", "moon", False, True, 1, 0), ("TR4", "the", True, False, 1, 0)}
    assert reports.orphan_age(wh, 2).isEmpty()
    rows = [("TR1", "friend", "6"), ("TR1", "friend", "5"), ("TR2", "friend", " 3 "), ("TR7", "sun", "1"), ("TR2", "enemi", "x"), (None, "the", "1")]
    drift = {tuple(r) for r in reports.snapshot_drift(wh, 2, spark.createDataFrame(rows, "track_id string, word string, count string")).collect()}
    assert drift == {
        ("TR2", "friend", "different", 2, 3), ("TR7", "sun", "missing", None, 1), ("TR2", "enemi", "gone", 1, None),
        ("TR1", "moon", "gone", 3, None), ("TR1", "the", "gone", 10, None), ("TR3", "the", "gone", 7, None), ("TR4", "the", "gone", 5, None)}
    full = {tuple(r) for r in reports.avg_occurrence_by_full_word(wh, 2, ("FRIENDS", "Enemy", "sun")).collect()}
    assert full == {("FOLK", "FRIENDS", 1, 6, 6.0), ("POP", "FRIENDS", 1, 2, 2.0), ("POP", "Enemy", 1, 1, 1.0)}


def test_values_that_return_are_taken_back(spark, scratch):
    """A count goes 4, 6, 4; a song leaves its genre and artist and comes back; several rows per key are weighed whole."""
    changed = [("TR1", "Other", "First"), *SONGS_1[1:]]
    deliveries = [
        (SONGS_1, GENRES_1, [("TR1", "friend", "4"), ("TR2", "the", "5"), ("TR3", "the", "7")]),
        (changed, [("TR1", "Pop"), ("TR2", "folk")], [("TR1", "friend", "6"), ("TR2", "the", "5"), ("TR2", "the", "3")]),
        (SONGS_1, GENRES_1, [("TR1", "friend", "4"), ("TR2", "the", "3"), ("TR2", "the", "x")]),
    ]
    wh, usual = Warehouse(spark, f"{scratch}/take-back"), Warehouse(spark, f"{scratch}/usual")
    for b, (songs, genres, lyrics) in enumerate(deliveries, 1):
        run_batch(wh, batch(spark, b, songs, genres, WORDS_1, lyrics), take_back=True)
        run_batch(usual, batch(spark, b, songs, genres, WORDS_1, lyrics))
    assert fact_rows(wh, 2) == [
        ("TR1", "OTHER", "POP", "friend", 6), ("TR2", "NOVA", "FOLK", "the", 5), ("TR3", "QUILL", None, "the", 7),
    ]
    assert fact_rows(wh, 3) == [
        ("TR1", "NOVA", "FOLK", "friend", 4), ("TR2", "NOVA", "FOLK", "the", 3), ("TR3", "QUILL", None, "the", 7),
    ]
    assert ("TR1", "OTHER", "POP", "friend", 6) in fact_rows(usual, 3)
    assert {(r.batch_id, r["count"]) for r in wh.history("stg_lyrics").where("track_id = 'TR1'").collect()} == {(1, 4), (2, 6), (3, 4)}


def test_a_batch_rewrites_only_the_buckets_of_its_songs(spark, scratch):
    wh = Warehouse(spark, scratch, buckets=8)
    many = [(f"TR{k}", "the", "1") for k in range(40)]
    songs = [(f"TR{k}", "Nova", "Title") for k in range(40)]
    run_batch(wh, batch(spark, 1, songs, GENRES_1, WORDS_1, many))
    run_batch(wh, batch(spark, 2, songs, GENRES_1, WORDS_1, [*many[:-1], ("TR39", "the", "7")]))
    for table in ("t_lyrics", "fct_lyrics_word_counts"):
        files = wh.snapshot(table, 2).inputFiles()
        assert len({f.rsplit("/", 2)[1] for f in files if "batch_id=2" in f}) == 1
        assert len({f.rsplit("/", 2)[1] for f in files if "batch_id=1" in f}) == 7
    fact = fact_rows(wh, 2)
    assert len(fact) == 40 and [r[4] for r in fact if r[0] == "TR39"] == [7] and sum(r[4] for r in fact) == 46
    assert sum(r[4] for r in fact_rows(wh, 1)) == 40


def test_a_withdrawn_batch_leaves_no_trace(spark, scratch):
    """Batch 2 brings a song, word, genre, artist and counts that only it has, and rows that batch 3 repeats."""
    songs = [("TR1", "Wrong", "First"), *SONGS_1[1:], ("TR4", "nd", "Fourth"), ("TR8", "Only", "Here")]
    lyrics = [*LYRICS_2, ("TR8", "here", "3"), ("TR2", "friend", "99")]
    wh = Warehouse(spark, f"{scratch}/all")
    run_batch(wh, batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))
    run_batch(wh, batch(spark, 2, songs, [*GENRES_2, ("TR8", "Noise")], [*WORDS_2, ("here", "here")], lyrics))
    run_batch(wh, batch(spark, 3, SONGS_2, GENRES_1, WORDS_2, LYRICS_2))
    before = fact_rows(wh, 3)
    assert ("TR8", "ONLY", "NOISE", "here", 3) in before and ("TR1", "WRONG", "FOLK", "friend", 6) in before
    for _ in range(2):  # the second time changes nothing
        without = withdraw_batch(wh, 2, [batch(spark, 3, SONGS_2, GENRES_1, WORDS_2, LYRICS_2)], f"{scratch}/without")
        assert fact_rows(without, 2) == fact_rows(wh, 1)
        assert fact_rows(without, 3) == [
            ("TR1", "NOVA", "FOLK", "friend", 6), ("TR1", "NOVA", "FOLK", "moon", 3), ("TR1", "NOVA", "FOLK", "the", 10),
            ("TR2", "NOVA", "FOLK", "enemi", 1), ("TR2", "NOVA", "FOLK", "friend", 2), ("TR3", "QUILL", None, "the", 7),
            ("TR4", "ND", None, "the", 5),
        ]
    assert fact_rows(wh, 3) == before  # readers of the old warehouse aren't disturbed
    codes = {"song": "TR8", "word": "here", "artist": "ONLY", "genre": "NOISE"}
    for kind, gone in codes.items():
        old, now = (dict(w.snapshot(f"t_{kind}s", 3).select(f"{kind}_code", f"{kind}_id").where(f"{kind}_id > 0").collect())
                    for w in (wh, without))
        assert gone in old and gone not in now and now.items() <= old.items()
    dated = {tuple(r) for r in without.history("stg_words").select("batch_id", "word_name").collect()}
    assert (3, "moon") in dated and "here" not in {w for _, w in dated} and 2 not in {b for b, _ in dated}
    run_batch(without, batch(spark, 4, [("TR8", "Only", "Here"), ("TR9", "New", "One")], GENRES_2, WORDS_2, LYRICS_2))
    old, now = (dict(w.snapshot("t_songs", 4).select("song_code", "song_id").collect()) for w in (wh, without))
    assert now["TR8"] == old["TR8"] and now["TR9"] not in old.values()  # ids aren't given twice
