"""The stages of one load batch, each a set of DataFrame plans over the warehouse.

1. ``load_raw``      empty and reload the src_* tables from the batch's feeds
2. ``stage``         append unseen row versions to the four histories
3. ``normalize``     words, artists and genres, then songs, then lyrics, from the
                     histories' batch delta, under stable surrogate keys
4. ``refresh_dimensions`` apply the entities' change feeds to the dimensions
5. ``refresh_fact``  delete every changed fact key and insert its after-image

Every stage reads the previous batch's state and writes the current batch's
directories, so a rerun of batch N repeats exactly the same work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricstar.functions.text import clean_text, count_value, is_too_long, upper_code
from lyricstar.operators.aggregates import canonicalize_names
from lyricstar.operators.changes import apply_changes, count_changes, table_changes
from lyricstar.operators.history import append_unseen, audit_columns, latest_version
from lyricstar.operators.keys import assign_surrogate_keys
from lyricstar.operators.merge import upsert
from lyricstar.plans.storage import Warehouse
from lyricstar.schemas import SONG_COLUMNS, UNKNOWN_ID
from lyricstar.sources.feeds import FEED_COLUMNS, BatchInput

SRC_TABLES = {"songs": "src_songs", "genres": "src_genres", "stems": "src_words", "lyrics": "src_lyrics"}
STG_TABLES = {"songs": "stg_songs", "genres": "stg_genres", "stems": "stg_words", "lyrics": "stg_lyrics"}


class FeedAborted(ValueError):
    """A feed that must load whole holds a bad row."""


@dataclass
class Metrics:
    """Rows inserted, updated, deleted and rejected per table in one batch."""

    rows: dict[str, list[int]] = field(default_factory=dict)

    def add(self, table: str, inserted=0, updated=0, deleted=0, rejected=0) -> None:
        self.rows[table] = [int(inserted), int(updated), int(deleted), int(rejected)]


T = TypeVar("T")


def run_parallel(tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent table writes as concurrent Spark jobs (one driver thread each)."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` kept on the executors' disks, for plans that read them several times."""
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _any(conds):
    return reduce(lambda a, b: a | b, conds)


# 1. load ---------------------------------------------------------------------------

def clean_feed(df: DataFrame, feed: str) -> DataFrame:
    """Trim feed values of spaces and tabs and make empty text null."""
    return df.select(*[clean_text(c).alias(c) for c in FEED_COLUMNS[feed]])


def too_long_rows(df: DataFrame, cols) -> F.Column:
    return _any([is_too_long(c) for c in cols])


def load_raw(wh: Warehouse, inp: BatchInput, strict: bool = False, metrics: Metrics | None = None) -> dict:
    """Empty and reload the raw tables of the feeds this batch delivered.

    Values are kept as text, trimmed, with empty as null.  A song row with a
    value over the column width is skipped and written to ``src_rejects``.  With
    ``strict``, such a row in any other feed aborts that feed's load; otherwise it
    is left for staging to reject.  Returns ``{feed: (loaded, rejected)}``.
    """
    def load_one(feed: str, df: DataFrame):
        cols = FEED_COLUMNS[feed]
        cleaned = clean_feed(df, feed)
        bad = too_long_rows(cleaned, cols)
        rejected = None
        if feed == "songs":
            rejected = _reject_rows(cleaned.where(bad), feed, F.lit("too_long"), cols)
            good = cleaned.where(~bad)
        else:
            if strict and not cleaned.where(bad).isEmpty():
                raise FeedAborted(f"{feed}: a value exceeds the column width; the load is aborted")
            good = cleaned
        written = wh.replace(good, SRC_TABLES[feed])
        return written.count(), rejected

    done = run_parallel(
        {feed: (lambda f=feed, d=df: load_one(f, d)) for feed, df in inp.feeds.items() if df is not None}
    )
    out = {feed: [n, 0] for feed, (n, _) in done.items()}
    rejects = [r for _, r in done.values() if r is not None]
    if rejects:
        rej = wh.replace(reduce(DataFrame.unionByName, rejects), "src_rejects")
        out["songs"][1] = rej.count()
    else:
        wh.replace(wh.empty("src_rejects"), "src_rejects")
    if metrics is not None:
        for feed, (loaded, rejected) in out.items():
            metrics.add(SRC_TABLES[feed], inserted=loaded, rejected=rejected)
    return out


def _reject_rows(rows: DataFrame, feed: str, reason, cols) -> DataFrame:
    return rows.select(
        F.lit(feed).alias("feed"),
        reason.alias("reason"),
        F.col(cols[0]).cast("string").alias("row_key"),
        F.array(*[F.col(c).cast("string") for c in cols]).alias("row_values"),
    )


# 2. stage --------------------------------------------------------------------------

def _null_or_long_reason(cols) -> F.Column:
    nulls = _any([F.col(c).isNull() for c in cols])
    return F.when(nulls, F.lit("null")).when(_any([is_too_long(c) for c in cols]), F.lit("too_long"))


def prepare_feed(cleaned: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Split a cleaned feed into typed rows to stage and rows to quarantine.

    Returns ``(kept, rejected)``; rejected rows carry the first failing reason:
    'null', 'too_long' or (lyrics) 'invalid_count'.
    """
    cols = FEED_COLUMNS[feed]
    if feed == "lyrics":
        text_cols = ["track_id", "word"]
        reason = (
            F.when(_any([F.col(c).isNull() for c in text_cols]), F.lit("null"))
            .when(_any([is_too_long(c) for c in cols]), F.lit("too_long"))
            .when(count_value(F.col("count")).isNull(), F.lit("invalid_count"))
        )
    else:
        reason = _null_or_long_reason(cols)
    flagged = cleaned.withColumn("_reason", reason)
    kept = flagged.where(F.col("_reason").isNull()).drop("_reason")
    rejected = _reject_rows(flagged.where(F.col("_reason").isNotNull()), feed, F.col("_reason"), cols)
    if feed == "lyrics":
        kept = kept.withColumn("count", count_value(F.col("count")))
    elif feed == "stems":
        kept = kept.select(F.col("stemmed").alias("word_code"), F.col("unstemmed").alias("word_name"))
    return kept, rejected


HISTORY_KEYS = {
    "songs": SONG_COLUMNS,
    "genres": ["track_id", "genre"],
    "stems": ["word_code", "word_name"],
    "lyrics": ["track_id", "word", "count"],
}


def stage_rows(
    kept: DataFrame, history_before: DataFrame, feed: str, loaded_at, take_back: bool = False
) -> DataFrame:
    """The kept rows of a batch not yet in history, with audit columns.

    With ``take_back``, a song, genre or count that returns to an earlier value
    is a new version too: where the batch's value for a key isn't the current
    one, all of the key's rows are staged again, so that the choice among them
    is made from the whole delivery.
    """
    new = append_unseen(kept, history_before, HISTORY_KEYS[feed])
    if take_back and feed in CURRENT_VALUES:
        keys, current = CURRENT_VALUES[feed]
        # The history of a batch as if it were the only one.
        now, before = current(kept.withColumn("batch_id", F.lit(0))), current(history_before)
        same = [now[c].eqNullSafe(before[c]) for c in now.columns]
        changed = now.join(before, reduce(lambda a, b: a & b, same), "left_anti").toDF(*now.columns)
        changed = changed.select(*[F.col(c).alias(k) for c, k in zip(now.columns, keys, strict=False)])
        new = kept.join(changed.unionByName(new.select(*keys)).distinct(), keys, "left_semi")
    return audit_columns(new, F.lit(str(loaded_at)).cast("timestamp_ntz"))


def stage(wh: Warehouse, inp: BatchInput, metrics: Metrics | None = None, take_back: bool = False) -> dict:
    """Append each delivered feed's unseen row versions to its history.

    Reads only history of earlier batches, so a rerun of the batch rewrites the
    same partition.  Returns ``{feed: (inserted, rejected)}``.
    """
    b = inp.batch_id
    load_rejects = wh.current("src_rejects")

    def stage_one(feed: str):
        cleaned = wh.current(SRC_TABLES[feed])
        kept, rejected = prepare_feed(cleaned, feed)
        if feed == "songs":
            rejected = rejected.unionByName(load_rejects.where(F.col("feed") == F.lit("songs")))
        table = STG_TABLES[feed]
        before = wh.history(table).where(F.col("batch_id") < F.lit(b))
        written = wh.write_batch(stage_rows(kept, before, feed, inp.loaded_at, take_back), table, b)
        return written.count(), rejected

    done = run_parallel(
        {feed: (lambda f=feed: stage_one(f)) for feed, df in inp.feeds.items() if df is not None}
    )
    out = {feed: [n, 0] for feed, (n, _) in done.items()}
    rejects = [r for _, r in done.values()]
    if rejects:
        rej = wh.write_batch(reduce(DataFrame.unionByName, rejects), "stg_rejects", b)
        for feed, n in rej.groupBy("feed").count().collect():
            out[feed][1] = int(n)
    if metrics is not None:
        for feed, (ins, rej_n) in out.items():
            metrics.add(STG_TABLES[feed], inserted=ins, rejected=rej_n)
    return out


# 3. normalize ----------------------------------------------------------------------

@dataclass
class EntityChange:
    """An entity's rows upserted in a batch, and its state before."""

    table: DataFrame
    source: DataFrame
    previous: DataFrame


def new_ids(codes: DataFrame, given: DataFrame, code_col: str, id_col: str, may_return: bool) -> DataFrame:
    """Ids of codes that the table lacks: above all ``given`` ones, or with ``may_return`` their own from there."""
    max_id = given.agg(F.max(id_col)).first()[0] or 0
    if not may_return:
        return assign_surrogate_keys(codes, code_col, id_col, max_id)
    back = codes.join(given, code_col).select(code_col, id_col)
    never = codes.join(given, code_col, "left_anti")
    return back.unionByName(assign_surrogate_keys(never, code_col, id_col, max_id))


def _given(wh: Warehouse, table: str, id_col: str, code_col: str, b: int) -> DataFrame | None:
    """Earlier ids of a warehouse that branched from another one; None if the table itself has them all."""
    return wh.given_ids(table, id_col, code_col, b - 1) if wh.origin else None


def with_ids(rows: DataFrame, given: DataFrame, code_col: str, id_col: str, may_return: bool) -> DataFrame:
    """Fill the missing ids of ``rows``, which have one row per code, by ``new_ids``.

    ``rows`` is read several times, so it should be stored or computed once.
    """
    fresh = rows.where(F.col(id_col).isNull()).drop(id_col)
    ids = new_ids(fresh.select(code_col), given, code_col, id_col, may_return)
    return rows.where(F.col(id_col).isNotNull()).unionByName(fresh.join(ids, code_col))


def normalize_entity(
    wh: Warehouse, names: DataFrame, table: str, id_col: str, code_col: str, name_col: str, b: int, metrics=None
) -> EntityChange:
    """Upsert (code, name) rows into an entity table under stable surrogate ids.

    Existing codes keep their id and take the new name; new codes get ids above
    every id given so far.  The unknown member (id -1) never matches a natural
    key, so a real code equal to the sentinel gets its own id.  In a branched
    warehouse, codes that are missing now take their earlier ids again.
    """
    prev = wh.snapshot(table, b - 1)
    existing = _positive(prev, id_col).select(id_col, code_col)
    given = _given(wh, table, id_col, code_col, b)
    with computed_once(names.select(code_col, name_col).join(existing, code_col, "left")) as found:
        source = with_ids(found, existing if given is None else given, code_col, id_col, given is not None)
        return _write_entity(wh, source, prev, table, b, id_col, metrics)


def _delta(wh: Warehouse, table: str, b: int) -> DataFrame:
    return wh.history(table).where(F.col("batch_id") == F.lit(b))


def _write_entity(
    wh: Warehouse, source: DataFrame, previous: DataFrame, table: str, b: int, id_col: str, metrics
) -> EntityChange:
    """Materialize the batch's upserted rows, then the new snapshot built from them.

    The changes are written first (``<table>_changes``) so that the snapshot,
    the dimension refresh, the fact refresh and the metrics all read the same
    small materialized rows instead of recomputing their lineage.
    """
    source = wh.write_batch(source, table + "_changes", b)
    written = wh.write_batch(upsert(previous, source, [id_col], strict=True), table, b)
    if metrics is not None:
        old = previous.join(source.select(id_col), id_col, "left_semi")
        m = count_changes(old, source, [id_col]).first()
        metrics.add(table, m.inserted, m.updated, m.deleted)
    return EntityChange(written, source, previous)


def normalize_words(wh: Warehouse, b: int, metrics=None) -> EntityChange | None:
    delta = _delta(wh, "stg_words", b)
    if delta.isEmpty():
        return None
    names = canonicalize_names(delta, F.col("word_code"), "word_name", "word_code", "word_name")
    return normalize_entity(wh, names, "t_words", "word_id", "word_code", "word_name", b, metrics)


def normalize_artists(wh: Warehouse, b: int, metrics=None) -> EntityChange | None:
    delta = _delta(wh, "stg_songs", b)
    if delta.isEmpty():
        return None
    names = canonicalize_names(
        delta, upper_code("msd_artist_name"), "msd_artist_name", "artist_code", "artist_name"
    )
    return normalize_entity(wh, names, "t_artists", "artist_id", "artist_code", "artist_name", b, metrics)


def normalize_genres(wh: Warehouse, b: int, metrics=None) -> EntityChange | None:
    delta = _delta(wh, "stg_genres", b)
    if delta.isEmpty():
        return None
    names = canonicalize_names(delta, upper_code("genre"), "genre", "genre_code", "genre_name")
    return normalize_entity(wh, names, "t_genres", "genre_id", "genre_code", "genre_name", b, metrics)


def current_genres(genre_history: DataFrame) -> DataFrame:
    """Each track's genre code: the smallest upper-cased genre of its newest staged batch."""
    return latest_version(
        genre_history.withColumn("genre_code", upper_code("genre")),
        keys=["track_id"],
        newest=["batch_id"],
        tie=["genre_code"],
        payload=["genre_code"],
    )


def current_song_rows(song_history: DataFrame) -> DataFrame:
    """Each track's song row: smallest (upper artist, title) in its newest staged batch."""
    return latest_version(
        song_history.withColumn("artist_code", upper_code("msd_artist_name")),
        keys=["msd_track_id"],
        newest=["batch_id"],
        tie=["artist_code", "msd_title"],
        payload=["artist_code", "msd_title"],
    ).select(
        F.col("msd_track_id").alias("song_code"), "artist_code", F.col("msd_title").alias("song_title")
    )


def current_counts(lyric_history: DataFrame) -> DataFrame:
    """Each (track, stem) pair's count: the largest in its newest staged batch."""
    return latest_version(
        lyric_history, keys=["track_id", "word"], newest=["batch_id", "count"], payload=["count"]
    )


#: The key columns of feeds whose values can return, and what gives each key's current value.
CURRENT_VALUES = {
    "songs": (["msd_track_id"], current_song_rows),
    "genres": (["track_id"], current_genres),
    "lyrics": (["track_id", "word"], current_counts),
}


def _positive(df: DataFrame, id_col: str) -> DataFrame:
    return df.where(F.col(id_col) != F.lit(UNKNOWN_ID))


def normalize_songs(wh: Warehouse, b: int, metrics=None) -> EntityChange | None:
    """Re-resolve tracks with a new song row or a new genre row in this batch.

    A song's artist and title come from its newest staged song rows, its genre
    from its newest staged genre rows, so a genre arriving after the song (or
    changing) still reaches it.  Genre rows of tracks that are no song create
    nothing.
    """
    prev = wh.snapshot("t_songs", b - 1)
    existing = _positive(prev, "song_id")
    artist_ids = _positive(wh.snapshot("t_artists", b), "artist_id").select("artist_code", "artist_id")
    staged = current_song_rows(_delta(wh, "stg_songs", b)).join(artist_ids, "artist_code", "left").select(
        "song_code", F.struct("artist_id", "song_title").alias("now")
    )
    genre_tracks = _delta(wh, "stg_genres", b).select(F.col("track_id").alias("song_code")).distinct()
    before = existing.select("song_code", "song_id", F.struct("artist_id", "song_title").alias("before"))
    affected = (
        staged.join(genre_tracks, "song_code", "full_outer").join(before, "song_code", "left")
        .where(F.col("now").isNotNull() | F.col("song_id").isNotNull())
        .select("song_code", "song_id", F.coalesce("now", "before").alias("song"))
    )
    genre_ids = _positive(wh.snapshot("t_genres", b), "genre_id").select("genre_code", "genre_id")
    with computed_once(affected) as affected:
        if affected.isEmpty():
            return None
        genres = current_genres(
            wh.history("stg_genres", upto=b).join(
                affected.select(F.col("song_code").alias("track_id")), "track_id", "left_semi"
            )
        ).join(genre_ids, "genre_code").select(F.col("track_id").alias("song_code"), "genre_id")
        rows = affected.join(genres, "song_code", "left").select(
            "song_id", "song.artist_id", F.coalesce("genre_id", F.lit(UNKNOWN_ID)).alias("genre_id"),
            "song_code", "song.song_title",
        )
        given = _given(wh, "t_songs", "song_id", "song_code", b)
        with computed_once(rows) as rows:
            source = with_ids(rows, existing if given is None else given, "song_code", "song_id", given is not None)
            return _write_entity(wh, source, prev, "t_songs", b, "song_id", metrics)


def normalize_lyrics(wh: Warehouse, b: int, metrics=None) -> DataFrame | None:
    """Translate lyric pairs to (song_id, word_id) with their current count.

    Candidates are the pairs staged in this batch (their newest batch is this
    one, so their count is the largest staged here) and the pairs left over as
    orphans, whose song or word may have arrived now.  Pairs that still do not
    resolve stay in the orphan table; resolved ones replace their count in the
    bridge table.  Returns the resolved rows (the bridge's changes).
    """
    delta = _delta(wh, "stg_lyrics", b)
    orphans_prev = wh.snapshot("t_lyric_orphans", b - 1)
    pairs = delta.groupBy("track_id", "word").agg(F.max("count").alias("count"))
    fresh_pairs = pairs.join(
        orphans_prev.select("track_id", "word", "first_batch"), ["track_id", "word"], "left"
    ).withColumn("first_batch", F.coalesce("first_batch", F.lit(b).cast("bigint")))
    carried = orphans_prev.join(pairs.select("track_id", "word"), ["track_id", "word"], "left_anti").select(
        "track_id", "word", "count", "first_batch"
    )
    candidates = fresh_pairs.unionByName(carried)
    song_ids = _positive(wh.snapshot("t_songs", b), "song_id").select(
        F.col("song_code").alias("track_id"), "song_id"
    )
    word_ids = _positive(wh.snapshot("t_words", b), "word_id").select(
        F.col("word_code").alias("word"), "word_id"
    )
    looked = candidates.join(song_ids, "track_id", "left").join(word_ids, "word", "left")
    keys = ["song_id", "word_id"]
    with computed_once(looked) as looked:
        orphans = looked.where(F.col("song_id").isNull() | F.col("word_id").isNull()).select(
            "track_id", "word", "count", "first_batch",
            F.col("song_id").isNull().alias("missing_song"),
            F.col("word_id").isNull().alias("missing_word"),
        )
        resolved = looked.where(F.col("song_id").isNotNull() & F.col("word_id").isNotNull()).select(*keys, "count")
        wh.write_batch(orphans, "t_lyric_orphans", b)
        source = wh.write_batch(resolved, "t_lyrics_changes", b)
    if source.isEmpty():
        return None  # the table stays as it is
    inserted, updated = wh.merge_batch(source, "t_lyrics", keys, b)
    if metrics is not None:
        metrics.add("t_lyrics", inserted, updated)
    return source


# 4. dimensions ---------------------------------------------------------------------

DIMENSIONS = {
    "dim_words": ("t_words", "word_id", ["word_id", "word_code", "word_name"]),
    "dim_artists": ("t_artists", "artist_id", ["artist_id", "artist_code", "artist_name"]),
    "dim_genres": ("t_genres", "genre_id", ["genre_id", "genre_code", "genre_name"]),
    "dim_songs": ("t_songs", "song_id", ["song_id", "song_code", "song_title"]),
}


def refresh_dimension(wh: Warehouse, b: int, dim: str, change: EntityChange | None, metrics=None):
    """Apply an entity's change feed for this batch to its dimension."""
    if change is None:
        return None
    _, id_col, cols = DIMENSIONS[dim]
    old = change.previous.join(change.source.select(id_col), id_col, "left_semi").select(*cols)
    changes = table_changes(old, change.source.select(*cols), [id_col])
    written = wh.write_batch(apply_changes(wh.snapshot(dim, b - 1), changes, [id_col]), dim, b)
    if metrics is not None:
        m = changes.agg(
            F.count_if((F.col("_action") == "INSERT") & ~F.col("_is_update")).alias("ins"),
            F.count_if((F.col("_action") == "INSERT") & F.col("_is_update")).alias("upd"),
            F.count_if((F.col("_action") == "DELETE") & ~F.col("_is_update")).alias("del"),
        ).first()
        metrics.add(dim, m.ins, m.upd, m.__getitem__("del"))
    return written


# 5. fact ---------------------------------------------------------------------------

FACT_KEYS = ["song_id", "word_id"]


def refresh_fact(
    wh: Warehouse, b: int, songs: EntityChange | None, lyrics: DataFrame | None, metrics=None
) -> DataFrame | None:
    """Delete every fact key whose count or song changed, then insert after-images.

    Changed keys are the bridge rows resolved this batch and every bridge row of
    a song whose artist or genre changed, so a song moved to another genre
    leaves no row under the old one and a count going 4 to 6 is stored as 6.
    """
    if songs is None and lyrics is None:
        return None
    songs_now = wh.snapshot("t_songs", b)
    parts = []
    if lyrics is not None:
        parts.append(lyrics.select("song_id", "word_id", "count"))
    if songs is not None:
        moved = songs.source.alias("n").join(
            songs.previous.alias("o"), "song_id", "left"
        ).where(
            F.col("o.song_code").isNull()
            | (F.col("n.artist_id") != F.col("o.artist_id"))
            | (F.col("n.genre_id") != F.col("o.genre_id"))
        ).select("song_id")
        lyrics_now = wh.snapshot_of("t_lyrics", b, moved)
        parts.append(lyrics_now.join(moved, "song_id", "left_semi").select("song_id", "word_id", "count"))
    after_pairs = reduce(DataFrame.unionByName, parts).dropDuplicates(FACT_KEYS)
    after = after_pairs.join(songs_now.select("song_id", "artist_id", "genre_id"), "song_id").select(
        "song_id", "artist_id", "genre_id", "word_id", F.col("count").alias("word_count")
    )
    after = wh.write_batch(after, "fct_lyrics_word_counts_changes", b)
    if after.isEmpty():
        return None
    inserted, updated = wh.merge_batch(after, "fct_lyrics_word_counts", FACT_KEYS, b)
    if metrics is not None:
        metrics.add("fct_lyrics_word_counts", inserted, updated)
    return wh.snapshot("fct_lyrics_word_counts", b)
