"""Loading from landed files, and what readers see while a batch fails. Songs and words are made up for the test."""

import os
import zipfile

import pytest

from lyricstar.plans import analytics as A
from lyricstar.plans.landing_loads import BadArchive, landed_batch, load_landing_folder
from lyricstar.plans.runner import BatchInterrupted, run_batch
from lyricstar.plans.storage import Warehouse
from lyricstar.sources.canonical_csv import write_canonical_csv
from lyricstar.sources.raw_lines import FeedSpec
from test_golden_batches import (
    GENRES_1, GENRES_2, LYRICS_1, LYRICS_2, SONGS_1, SONGS_2, WORDS_1, WORDS_2, batch, fact_rows,
)

SPECS = [
    FeedSpec("genres", "genres.*.cls", "\t", 2, ("track_id", "genre")),
    FeedSpec("stems", "stems.txt", "|", 0, ("stemmed", "unstemmed"), header=True),
]


def land(folder, name, lines, zipped=False):
    os.makedirs(folder, exist_ok=True)
    text = "".join(line + "\n" for line in lines)
    if zipped:
        with zipfile.ZipFile(f"{folder}/{name}.zip", "w") as archive:
            archive.writestr(name, text)
    else:
        with open(f"{folder}/{name}", "w") as file:
            file.write(text)


def test_plain_zipped_and_csv_files_load_like_rows(spark, scratch):
    batches = [batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1), batch(spark, 2, SONGS_2, GENRES_2, WORDS_2, LYRICS_2)]
    landing, rows = f"{scratch}/landing", Warehouse(spark, f"{scratch}/rows")
    for inp in batches:
        folder = f"{landing}/batch_id={inp.batch_id}"
        run_batch(rows, inp)
        for feed in ("songs", "lyrics"):
            write_canonical_csv(inp.feeds[feed], f"{folder}/{feed}.csv")
        genres = [f"{r.track_id}\t{r.genre}" for r in inp.feeds["genres"].collect()]
        land(folder, "genres.a.cls", ["% 1", "% 2", *genres, "too\tmany\tfields"], zipped=inp.batch_id == 2)
        land(folder, "stems.txt", ["stemmed|unstemmed", *(f"{r.stemmed}|{r.unstemmed}" for r in inp.feeds["stems"].collect())])
    wh = load_landing_folder(spark, landing, f"{scratch}/files", SPECS)
    assert fact_rows(wh, 2) == fact_rows(rows, 2) and len(fact_rows(wh, 1)) == 5
    assert "stemmed" not in {r.word_code for r in A.entity_codes(wh, "t_words", 2).collect()}
    log = wh.history("load_log").count()
    assert load_landing_folder(spark, landing, f"{scratch}/files", SPECS).history("load_log").count() == log


def test_an_archive_with_two_members_stops_the_load(spark, scratch):
    with zipfile.ZipFile(f"{scratch}/genres.a.cls.zip", "w") as archive:
        archive.writestr("a", "x")
        archive.writestr("b", "x")
    with pytest.raises(BadArchive, match="genres.a.cls: expected one member, found 2"):
        landed_batch(spark, scratch, 1, f"{scratch}/work", SPECS)


@pytest.mark.parametrize("stop_after", ["normalize", "dimensions"])
def test_readers_see_finished_batches_only(spark, scratch, stop_after):
    wh = Warehouse(spark, scratch)
    run_batch(wh, batch(spark, 1, SONGS_1, GENRES_1, WORDS_1, LYRICS_1))

    def read(upto):
        reader = Warehouse(spark, scratch)
        tables = [reader.snapshot(t, upto) for t in ("t_songs", "t_lyrics", "dim_words", "dim_songs", "t_words_changes")]
        return [sorted(map(tuple, df.collect())) for df in [*tables, A.star_join(reader, upto), reader.history("stg_lyrics")]]

    before = read(1)
    second = batch(spark, 2, SONGS_2, GENRES_2, WORDS_2, LYRICS_2)
    with pytest.raises(BatchInterrupted):
        run_batch(wh, second, stop_after=stop_after)
    assert read(2) == before
    run_batch(wh, second)
    assert read(1)[:-1] == before[:-1] and all(x != y for x, y in zip(read(2), before, strict=True))
