"""Warehouse jobs and dashboard queries, each a function of (spark, data_dir).

``data_dir`` holds the feed tables (``song_feed``, ``genre_feed``,
``stem_feed``, ``lyric_feed``, ``feed_lines``, ``load_batches``) as Parquet.
Jobs that need the warehouse after some batch share one warehouse per Spark
application and data folder, built under the session's ``spark.checkpoint.dir``:
batches already applied are never applied again, so later jobs only read.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.functions.text import epoch_micros
from lyricstar.operators.changes import apply_changes as apply_change_feed
from lyricstar.operators.changes import table_changes
from lyricstar.operators.history import latest_version, validity_intervals
from lyricstar.operators.quality import check_foreign_key, check_primary_key
from lyricstar.operators.similarity import similar_sets
from lyricstar.plans import analytics as A
from lyricstar.plans import history_views as H
from lyricstar.plans import reports
from lyricstar.plans.runner import withdraw_batch as withdraw
from lyricstar.plans.runner import (
    BatchInterrupted,
    batch_input,
    run_batch,
    run_batches,
)
from lyricstar.plans.stages import FeedAborted, load_raw, upper_code
from lyricstar.plans.storage import Warehouse, session_work_root
from lyricstar.schemas import LAYERS, SONG_COLUMNS, UNKNOWN_ID
from lyricstar.sources.canonical_csv import read_canonical_csv, write_canonical_csv
from lyricstar.sources.feeds import (
    FEED_COLUMNS,
    BatchInput,
    batch_from_tables,
    load_batches,
    read_feed,
    read_table,
)
from lyricstar.sources.raw_lines import DEFAULT_SPECS, conversion_report, convert_lines

LAST_ROW_BATCH = 3  # the batches delivered as converted rows
DASHBOARD_WORDS = ("friend", "enemi")  # stems of 'friend' and 'enemy'


# shared warehouse -----------------------------------------------------------------

def _key(data_dir: str) -> str:
    return os.path.abspath(data_dir) if "://" not in data_dir else data_dir


def warehouse(spark: SparkSession, data_dir: str, upto: int) -> Warehouse:
    """The warehouse of ``data_dir`` with every batch up to ``upto`` applied."""
    root = session_work_root(spark, "warehouse", _key(data_dir))
    return run_batches(spark, data_dir, root, upto=upto)


def scratch(spark: SparkSession, name: str, data_dir: str) -> str:
    """A fresh folder under the checkpoint dir for one job run."""
    stamp = datetime.now().strftime("%Y%m%d%H%M%S%f")
    return session_work_root(spark, name, _key(data_dir)) + f"/run-{stamp}"


def _fact(spark, data_dir, b=LAST_ROW_BATCH) -> DataFrame:
    return A.fact_with_codes(warehouse(spark, data_dir, b), b)


def _resolved(spark, data_dir, b=LAST_ROW_BATCH) -> DataFrame:
    return A.resolved_fact_view(A.fact_with_codes(warehouse(spark, data_dir, b), b, known_genres=True))


def _totals(spark, data_dir, by, b=LAST_ROW_BATCH) -> DataFrame:
    return A.fact_word_totals(warehouse(spark, data_dir, b), b, by)


# layers and staging ---------------------------------------------------------------

def load_raw_tables(spark: SparkSession, data_dir: str, batch_id: int = LAST_ROW_BATCH) -> DataFrame:
    """Full-refresh the four raw tables from one batch; report loaded and skipped rows."""
    batch = next(b for b in load_batches(spark, data_dir) if b.batch_id == batch_id)
    wh = Warehouse(spark, scratch(spark, "load-raw", data_dir))
    counts = load_raw(wh, batch_from_tables(spark, data_dir, batch), strict=True)
    rows = [(feed, counts[feed][0], counts[feed][1]) for feed in ("songs", "genres", "stems", "lyrics") if feed in counts]
    return spark.createDataFrame(rows, "feed string, loaded bigint, rejected bigint")


def _history(spark, data_dir, table, upto) -> DataFrame:
    return warehouse(spark, data_dir, upto).history(table, upto=upto).where(F.col("batch_id") > 0)


def stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song history after batches 1-3: every new row version with audit columns."""
    return _history(spark, data_dir, "stg_songs", 3)


def stage_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "stg_genres", 3)


def stage_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "stg_words", 3)


def stage_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyrics history over all four batches, counts typed."""
    return _history(spark, data_dir, "stg_lyrics", 4)


def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staged and quarantined per history table and batch (from the load log)."""
    wh = warehouse(spark, data_dir, 3)
    log = wh.history("load_log", upto=3).where(F.col("batch_id") > 0)
    return log.where(F.col("table_name").startswith("stg_")).select(
        "table_name", "batch_id", "inserted", "rejected"
    )


def history_delta_since(spark: SparkSession, data_dir: str, after_batch: int = 2) -> DataFrame:
    """Lyrics history rows appended after ``after_batch`` (partition-pruned read)."""
    wh = warehouse(spark, data_dir, 4)
    return wh.history("stg_lyrics", after=after_batch).select(
        "track_id", "word", "count", "insert_dt", "insert_by", "batch_id"
    )


def pending_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each feed batch would stage or reject, so idle stages can be skipped."""
    parts = []
    for feed in ("songs", "genres", "stems", "lyrics"):
        p = H.pending_rows(read_feed(spark, data_dir, feed), feed)
        parts.append(p.select(F.lit(feed).alias("feed"), "batch_id", "pending", "rejected"))
    return reduce(DataFrame.unionByName, parts).withColumn("has_work", F.col("pending") > 0)


def validate_lyric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.validate_counts(read_feed(spark, data_dir, "lyrics"))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and width violations of every feed row after cleaning."""
    parts = [H.check_feed_columns(read_feed(spark, data_dir, f), f) for f in ("songs", "genres", "stems", "lyrics")]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, 4)
    parts = []
    for table, upto in (("stg_songs", 3), ("stg_lyrics", 4), ("stg_words", 3), ("stg_genres", 3)):
        hist = wh.history(table, upto=upto).where(F.col("batch_id") > 0)
        parts.append(H.duplicate_history_keys(hist, table))
    return reduce(DataFrame.unionByName, parts)


def stage_against_latest(spark: SparkSession, data_dir: str, upto: int = LAST_ROW_BATCH) -> DataFrame:
    """Stage songs against each track's latest staged version, so a revert is recorded.

    Batches are applied in order; each batch compares with the rows of every
    track's newest staged batch and appends the rows equal to none of them.
    """
    from lyricstar.plans.stages import clean_feed, prepare_feed, stage_rows

    root = scratch(spark, "stage-latest", data_dir)
    wh = Warehouse(spark, root)
    for batch in load_batches(spark, data_dir):
        if batch.batch_id > upto or "songs" not in batch.feeds:
            continue
        b = wh.open_batch = batch.batch_id  # read back here, never marked finished
        feed = read_feed(spark, data_dir, "songs").where(F.col("batch_id") == b).select(*SONG_COLUMNS)
        kept, _ = prepare_feed(clean_feed(feed, "songs"), "songs")
        hist = wh.history("stg_songs").where(F.col("batch_id") < b)
        newest = hist.groupBy("msd_track_id").agg(F.max("batch_id").alias("_latest"))
        latest_rows = hist.join(newest, "msd_track_id").where(F.col("batch_id") == F.col("_latest"))
        wh.write_batch(stage_rows(kept, latest_rows, "songs", batch.loaded_at), "stg_songs", b)
    return wh.history("stg_songs")


def current_song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.current_versions(_history(spark, data_dir, "stg_songs", 3))


def songs_as_of(spark: SparkSession, data_dir: str, at: str = "2026-03-04 00:00:00") -> DataFrame:
    """Each song's version as it stood at time ``at``, from the history."""
    hist = _history(spark, data_dir, "stg_songs", 3).where(
        F.col("insert_dt") <= F.lit(at).cast("timestamp_ntz")
    )
    return H.current_versions(hist).select("msd_track_id", "msd_artist_name", "msd_title", "batch_id")


def song_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.song_intervals(_history(spark, data_dir, "stg_songs", 3))


# normalized layer -----------------------------------------------------------------

def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.entity_codes(warehouse(spark, data_dir, 3), "t_words", 3)


def normalize_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.entity_codes(warehouse(spark, data_dir, 3), "t_artists", 3)


def normalize_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.entity_codes(warehouse(spark, data_dir, 3), "t_genres", 3)


def normalize_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.songs_with_codes(warehouse(spark, data_dir, 3), 3)


def normalize_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.lyrics_with_codes(warehouse(spark, data_dir, 3), 3)


def normalize_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five normalized tables after batches 1-3 (unknown members included)."""
    wh = warehouse(spark, data_dir, 3)
    rows = [(t, wh.snapshot(t, 3).count()) for t in LAYERS["normalized"]]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist ids with the batch that first staged each code."""
    wh = warehouse(spark, data_dir, 3)
    first = (
        wh.history("stg_songs", upto=3)
        .groupBy(upper_code("msd_artist_name").alias("artist_code"))
        .agg(F.min("batch_id").alias("first_batch"))
    )
    return first.join(A.entity_codes(wh, "t_artists", 3), "artist_code").select(
        "artist_code", "first_batch", "artist_id"
    )


def canonicalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch delta: artist codes with the name that batch sets and its spellings."""
    hist = _history(spark, data_dir, "stg_songs", 3)
    return hist.groupBy("batch_id", upper_code("msd_artist_name").alias("artist_code")).agg(
        F.min("msd_artist_name").alias("name"),
        F.count_distinct("msd_artist_name").alias("spellings"),
    )


def orphan_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, 3)
    return wh.snapshot("t_lyric_orphans", 3).select(
        "track_id", "word", "missing_song", "missing_word", "first_batch"
    )


def recovered_orphan_lyrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan pairs that loaded in batch r, and those still orphaned after it."""
    wh = warehouse(spark, data_dir, 3)
    parts = []
    for r in (2, 3):
        before = wh.snapshot("t_lyric_orphans", r - 1).select("track_id", "word")
        after = wh.snapshot("t_lyric_orphans", r).select("track_id", "word")
        recovered = before.join(after, ["track_id", "word"], "left_anti").agg(F.count(F.lit(1)).alias("recovered"))
        still = after.agg(F.count(F.lit(1)).alias("still_orphan"))
        parts.append(
            recovered.select(F.lit(r).cast("bigint").alias("batch_id"), "recovered").join(
                still.select(F.lit(r).cast("bigint").alias("batch_id"), "still_orphan"), "batch_id"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def late_genre_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose genre was unknown when first loaded and became known later."""
    wh = warehouse(spark, data_dir, 3)
    first_song = (
        wh.history("stg_songs", upto=3).where(F.col("batch_id") > 0)
        .groupBy(F.col("msd_track_id").alias("song_code"))
        .agg(F.min("batch_id").alias("first_song_batch"))
    )
    known = reduce(
        DataFrame.unionByName,
        [
            wh.snapshot("t_songs", b).where(F.col("genre_id") != F.lit(UNKNOWN_ID))
            .select("song_code", F.lit(b).cast("bigint").alias("b"))
            for b in (1, 2, 3)
        ],
    ).groupBy("song_code").agg(F.min("b").alias("first_genre_batch"))
    now = A.songs_with_codes(wh, 3).select("song_code", "genre_code")
    return (
        first_song.join(known, "song_code")
        .where(F.col("first_genre_batch") > F.col("first_song_batch"))
        .join(now, "song_code")
        .select("song_code", "first_song_batch", "first_genre_batch", "genre_code")
    )


def genre_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, 3)
    parts = []
    for b in (2, 3):
        old = A.songs_with_codes(wh, b - 1).select("song_code", F.col("genre_code").alias("old_genre"))
        new = A.songs_with_codes(wh, b).select("song_code", F.col("genre_code").alias("new_genre"))
        parts.append(
            old.join(new, "song_code")
            .where(~F.col("old_genre").eqNullSafe(F.col("new_genre")))
            .select("song_code", F.lit(b).cast("bigint").alias("batch_id"), "old_genre", "new_genre")
        )
    return reduce(DataFrame.unionByName, parts)


def entity_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, 3)
    parts = []
    for entity, table, code, name in (
        ("artists", "t_artists", "artist_code", "artist_name"),
        ("genres", "t_genres", "genre_code", "genre_name"),
        ("words", "t_words", "word_code", "word_name"),
    ):
        for b in (2, 3):
            old = A.entity_codes(wh, table, b - 1).select(F.col(code).alias("code"), F.col(name).alias("old_name"))
            new = A.entity_codes(wh, table, b).select(F.col(code).alias("code"), F.col(name).alias("new_name"))
            parts.append(
                old.join(new, "code").where(F.col("old_name") != F.col("new_name")).select(
                    F.lit(entity).alias("entity"), "code", F.lit(b).cast("bigint").alias("batch_id"),
                    "old_name", "new_name",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows inserted, updated and deleted per table and batch, as the loads logged them."""
    tables = [
        "stg_songs", "stg_genres", "stg_words", "stg_lyrics",
        "t_artists", "t_genres", "t_words", "t_songs", "t_lyrics", "fct_lyrics_word_counts",
    ]
    wh = warehouse(spark, data_dir, 3)
    logged = wh.history("load_log", upto=3).where(F.col("batch_id") > 0)
    out = []
    for b in (1, 2, 3):
        batch_log = logged.where(F.col("batch_id") == b)
        names = spark.createDataFrame([(t, b) for t in tables], "table_name string, batch_id bigint")
        out.append(
            names.join(batch_log.drop("batch_id"), "table_name", "left").select(
                "table_name", "batch_id",
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")],
            )
        )
    return reduce(DataFrame.unionByName, out)


# analytics layer ------------------------------------------------------------------

def refresh_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word-count fact after batches 1-3 with natural codes."""
    return _fact(spark, data_dir, 3)


def resolved_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved(spark, data_dir)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.star_join(warehouse(spark, data_dir, 3), 3)


def refresh_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four dimensions after batches 1-3, unknown members flagged."""
    wh = warehouse(spark, data_dir, 3)
    parts = []
    for dim, label, id_col, code, name in (
        ("dim_artists", "artists", "artist_id", "artist_code", "artist_name"),
        ("dim_genres", "genres", "genre_id", "genre_code", "genre_name"),
        ("dim_words", "words", "word_id", "word_code", "word_name"),
        ("dim_songs", "songs", "song_id", "song_code", "song_title"),
    ):
        parts.append(
            wh.snapshot(dim, 3).select(
                F.lit(label).alias("dimension"), F.col(code).alias("code"), F.col(name).alias("name"),
                (F.col(id_col) == F.lit(UNKNOWN_ID)).alias("unknown"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def entity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes of the song entity from after batch 2 to after batch 3."""
    wh = warehouse(spark, data_dir, 3)
    cols = ["song_code", "artist_code", "genre_code", "song_title"]
    old = A.songs_with_codes(wh, 2).select(*cols)
    new = A.songs_with_codes(wh, 3).select(*cols)
    return table_changes(old, new, ["song_code"])


def fact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net changes of the lyrics join view from after batch 2 to after batch 3."""
    return A.fact_changes(warehouse(spark, data_dir, 3), 2, 3)


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song dimension after batch 2 with batch 3's song changes applied."""
    wh = warehouse(spark, data_dir, 3)
    target = A.songs_with_codes(wh, 2).select("song_code", "song_title")
    changes = entity_changes(spark, data_dir).select("song_code", "song_title", "_action", "_is_update")
    return apply_change_feed(target, changes, ["song_code"])


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of declared primary, foreign and code keys after batches 1-3."""
    wh = warehouse(spark, data_dir, 3)
    t = {name: wh.snapshot(name, 3) for name in LAYERS["normalized"] + LAYERS["analytics"]}
    checks: list[tuple[str, DataFrame]] = []
    pks = {
        "t_artists": ["artist_id"], "t_genres": ["genre_id"], "t_words": ["word_id"], "t_songs": ["song_id"],
        "dim_artists": ["artist_id"], "dim_genres": ["genre_id"], "dim_words": ["word_id"], "dim_songs": ["song_id"],
        "t_lyrics": ["song_id", "word_id"],
        "fct_lyrics_word_counts": ["song_id", "artist_id", "genre_id", "word_id"],
    }
    for table, keys in pks.items():
        dup = check_primary_key(t[table], keys).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
        checks.append((f"{table}.pk", dup))
    fks = [
        ("t_songs", "artist_id", "t_artists"), ("t_songs", "genre_id", "t_genres"),
        ("t_lyrics", "song_id", "t_songs"), ("t_lyrics", "word_id", "t_words"),
        ("fct_lyrics_word_counts", "song_id", "dim_songs"), ("fct_lyrics_word_counts", "artist_id", "dim_artists"),
        ("fct_lyrics_word_counts", "genre_id", "dim_genres"), ("fct_lyrics_word_counts", "word_id", "dim_words"),
    ]
    for child, col, parent in fks:
        orphans = check_foreign_key(t[child], t[parent].select(col), [col], [col])
        checks.append((f"{child}.{col}.fk", orphans.agg(F.count(F.lit(1)).alias("v"))))
    for table, id_col, code in (
        ("t_artists", "artist_id", "artist_code"), ("t_genres", "genre_id", "genre_code"),
        ("t_words", "word_id", "word_code"), ("t_songs", "song_id", "song_code"),
    ):
        dup = check_primary_key(t[table].where(F.col(id_col) > 0), [code]).agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("v")
        )
        checks.append((f"{table}.code", dup))
    return reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations")) for name, df in checks],
    )


def reconcile_fact_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the incremental fact and a full recompute from history."""
    wh = warehouse(spark, data_dir, 3)
    recomputed = H.recompute_fact(
        wh.history("stg_songs", upto=3), wh.history("stg_genres", upto=3),
        wh.history("stg_words", upto=3), wh.history("stg_lyrics", upto=3),
    )
    return H.reconcile(A.fact_with_codes(wh, 3), recomputed)


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    wh = warehouse(spark, data_dir, 3)
    return A.top_words(A.fact_word_totals(wh, 3), A.entity_codes(wh, "t_words", 3), k)


def word_totals_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(spark, data_dir, "genre")


def word_totals_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    return _totals(spark, data_dir, "artist").select(
        "artist_code", "word_code", "total", "songs"
    )


def top_words_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_words_per_genre(_totals(spark, data_dir, "genre"), 10)


def genre_word_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_word_share(_totals(spark, data_dir, "genre"))


def artist_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.artist_vocabulary(_resolved(spark, data_dir))


def genre_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse(spark, data_dir, 3)
    return A.genre_song_counts(A.songs_with_codes(wh, 3), A.fact_with_codes(wh, 3))


def avg_occurrence_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_occurrence_by_genre(_resolved(spark, data_dir), DASHBOARD_WORDS).select(
        "genre_code", "word_code", "songs", "total", "avg_count"
    )


def avg_occurrence_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.avg_occurrence_zero_filled(_resolved(spark, data_dir), DASHBOARD_WORDS)


def rank_genres_for_word(spark: SparkSession, data_dir: str, word: str = "friend") -> DataFrame:
    return A.rank_genres_for_word(A.avg_occurrence_by_genre(_resolved(spark, data_dir), [word]), word)


def approx_distinct_words_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_words_by_genre(_resolved(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Heaviest words with their totals (partial sums per task, then a distributed top-k)."""
    totals = _resolved(spark, data_dir).groupBy("word_code").agg(F.sum("word_count").cast("bigint").alias("est_total"))
    return totals.orderBy(F.desc("est_total"), F.asc("word_code")).limit(k)


def approx_song_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.song_length_quantiles(_resolved(spark, data_dir))


# full loads -------------------------------------------------------------------------

def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 4 (raw files converted, then every layer) on top of batches 1-3."""
    return _fact(spark, data_dir, 4)


def replay_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and entity sizes after each of batches 1-4, applied in order."""
    wh = warehouse(spark, data_dir, 4)
    parts = []
    for b in wh.finished_batches():
        fact = A.fact_with_codes(wh, b)
        stats = fact.agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.coalesce(F.sum("word_count"), F.lit(0)).cast("bigint").alias("total_count"),
            F.count_if(F.col("genre_code").isNotNull()).alias("resolved_rows"),
            F.coalesce(F.sum(F.when(F.col("genre_code").isNotNull(), F.col("word_count"))), F.lit(0))
            .cast("bigint").alias("resolved_count"),
        )
        songs = wh.snapshot("t_songs", b).where(F.col("song_id") != UNKNOWN_ID).agg(F.count(F.lit(1)).alias("songs"))
        words = wh.snapshot("t_words", b).where(F.col("word_id") != UNKNOWN_ID).agg(F.count(F.lit(1)).alias("words"))
        parts.append(
            stats.withColumn("_k", F.lit(1)).join(songs.withColumn("_k", F.lit(1)), "_k")
            .join(words.withColumn("_k", F.lit(1)), "_k")
            .select(F.lit(b).cast("bigint").alias("batch_id"), "fact_rows", "total_count",
                    "resolved_rows", "resolved_count", "songs", "words")
        )
    return reduce(DataFrame.unionByName, parts)


def restart_failed_batch(spark: SparkSession, data_dir: str, crash_batch: int = 3) -> DataFrame:
    """Crash batch 3 after its history and entity writes, rerun it, return the fact."""
    wh = Warehouse(spark, scratch(spark, "restart", data_dir))
    work = wh.root + "/_landing"
    for batch in load_batches(spark, data_dir):
        if batch.batch_id > crash_batch:
            break
        inp = batch_input(spark, data_dir, batch, work)
        if batch.batch_id == crash_batch:
            try:
                run_batch(wh, inp, stop_after="normalize")
            except BatchInterrupted:
                pass
        run_batch(wh, inp)
    return A.fact_with_codes(wh, crash_batch)


def read_during_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What dashboards read after batch 3 broke off before its fact ('failed') and after its rerun ('finished')."""
    root = scratch(spark, "failed-load", data_dir)
    wh = run_batches(spark, data_dir, root, upto=2)
    batch = next(b for b in load_batches(spark, data_dir) if b.batch_id == 3)
    inp = batch_input(spark, data_dir, batch, root + "/_landing")
    try:
        run_batch(wh, inp, stop_after="dimensions")
    except BatchInterrupted:
        pass
    readings = []
    for moment in ("failed", "finished"):
        if moment == "finished":
            run_batch(wh, inp)
        reader = Warehouse(spark, root)
        readings.append(A.star_join(reader, 3).select(F.lit(moment).alias("moment"), "*"))
    return readings[0].unionByName(readings[1])


def refresh_with_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after batches 1-4 where each value is that of the newest delivery, even if an earlier one had it."""
    root = scratch(spark, "take-back", data_dir)
    return A.fact_with_codes(run_batches(spark, data_dir, root, upto=4, take_back=True), 4)


def withdraw_batch(spark: SparkSession, data_dir: str, batch_id: int = 2) -> DataFrame:
    """The fact after batches 1-4 as if ``batch_id`` had never landed."""
    wh = warehouse(spark, data_dir, 4)
    root = session_work_root(spark, f"without-{batch_id}", _key(data_dir))
    later = [b for b in load_batches(spark, data_dir) if batch_id < b.batch_id and wh.is_finished(b.batch_id)]
    deliveries = [batch_input(spark, data_dir, b, root + "/_landing") for b in later]
    return A.fact_with_codes(withdraw(wh, batch_id, deliveries, root), 4)


# reports ----------------------------------------------------------------------------

def word_trend_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's total in the resolved fact after every batch."""
    return reports.word_trend(warehouse(spark, data_dir, 4), (1, 2, 3, 4))


def artist_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each artist's songs per genre after batches 1-4."""
    return reports.artist_genre_mix(warehouse(spark, data_dir, 4), 4)


def orphan_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long lyric pairs have waited for their song or word, after batches 1-4."""
    return reports.orphan_age(warehouse(spark, data_dir, 4), 4)


def lyrics_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the fact after batches 1-4 differs from the lyrics that batch 4 delivered."""
    newest = read_feed(spark, data_dir, "lyrics").where(F.col("batch_id") == 4)
    return reports.snapshot_drift(warehouse(spark, data_dir, 4), 4, newest)


def avg_occurrence_by_full_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average count of 'Friend' and 'Enemy', typed in full, in the songs of each genre that contain them."""
    return reports.avg_occurrence_by_full_word(warehouse(spark, data_dir, 4), 4, ("Friend", "Enemy"))


# lyrics compared --------------------------------------------------------------------

def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each genre apart from all others, after batches 1-4."""
    fact = warehouse(spark, data_dir, 4).snapshot("fct_lyrics_word_counts", 4).where("word_count > 0")
    return A.genre_keywords(A.name_totals(warehouse(spark, data_dir, 4), 4, fact, "genre").drop("songs"))


def near_duplicate_lyrics(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of songs with almost the same words, each as often, after batches 1-4."""
    wh = warehouse(spark, data_dir, 4)
    pairs = similar_sets(wh.snapshot("fct_lyrics_word_counts", 4), "song_id", "word_id", "word_count", threshold)
    codes = wh.snapshot("dim_songs", 4).select("song_id", "song_code")
    named = pairs.join(codes.toDF("a", "x"), "a").join(codes.toDF("b", "y"), "b")
    return named.select(F.least("x", "y").alias("song_a"), F.greatest("x", "y").alias("song_b"), "similarity")


# raw files -------------------------------------------------------------------------

def convert_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert landed raw lines to canonical rows; writes one CSV folder per feed."""
    lines = read_table(spark, data_dir, "feed_lines").select("file_name", "line_no", "line")
    converted = convert_lines(lines)
    out = scratch(spark, "convert", data_dir)
    from lyricstar.sources.raw_lines import fields_to_rows, usable_specs

    keep, _ = usable_specs(DEFAULT_SPECS)
    for spec in keep:
        write_canonical_csv(fields_to_rows(converted, spec), f"{out}/{spec.name}")
    conversion_report(converted).write.mode("overwrite").parquet(f"{out}/_report")
    return converted


def load_skip_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song data lines loaded, or diverted with a reason ('field_count' or 'too_long')."""
    from lyricstar.functions.text import clean_text, is_too_long

    lines = read_table(spark, data_dir, "feed_lines").select("file_name", "line_no", "line")
    songs = convert_lines(lines).where(F.col("feed") == "songs")
    trimmed = F.transform("fields", lambda x: clean_text(x))
    too_long = F.exists(trimmed, lambda x: is_too_long(x))
    reason = F.when(F.col("status") != "ok", F.lit("field_count")).when(too_long, F.lit("too_long"))
    out = songs.select("file_name", "line_no", reason.alias("reason"), trimmed.alias("fields"))
    out = out.withColumn("loaded", F.col("reason").isNull())
    target = scratch(spark, "load-songs", data_dir)
    out.where(~F.col("loaded")).write.mode("overwrite").parquet(f"{target}/rejected")
    out.where(F.col("loaded")).select(
        *[F.col("fields")[i].alias(c) for i, c in enumerate(SONG_COLUMNS)]
    ).write.mode("overwrite").parquet(f"{target}/loaded")
    return out.select("file_name", "line_no", "loaded", "reason")


def canonical_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song rows of batch 1 written as canonical CSV and read back."""
    rows = read_feed(spark, data_dir, "songs").where(F.col("batch_id") == 1).select(*SONG_COLUMNS)
    path = scratch(spark, "csv", data_dir) + "/songs"
    write_canonical_csv(rows, path)
    schema = ", ".join(f"{c} string" for c in SONG_COLUMNS)
    return read_canonical_csv(spark, path, schema)


# other keyed tables --------------------------------------------------------------------

def event_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return validity_intervals(events.select("event_id", "user_id", "ts"), ["user_id"], "ts").select(
        "event_id", "user_id", "valid_from", "valid_to", "is_current"
    )


def event_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    zoneless = dict(events.dtypes)["ts"] == "timestamp_ntz"
    return latest_version(
        events, keys=["user_id"], newest=[epoch_micros("ts", zoneless)], tie=["event_id"],
        payload=["event_id", "ts"],
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customers = read_table(spark, data_dir, "customer").select("c_custkey")
    return check_foreign_key(orders, customers, ["o_custkey"], ["c_custkey"])


# genre prediction ----------------------------------------------------------------------

def _first_song_batch(wh: Warehouse, upto: int) -> DataFrame:
    return (
        wh.history("stg_songs", upto=upto).where(F.col("batch_id") > 0)
        .groupBy(F.col("msd_track_id").alias("song_code"))
        .agg(F.min("batch_id").alias("first_batch"))
    )


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre of songs new in batch 3 from a model of songs of batches 1-2."""
    from lyricstar.plans import genre_model

    wh = warehouse(spark, data_dir, 3)
    labelled = A.resolved_fact_view(A.fact_with_codes(wh, 3)).select(
        "song_code", "genre_code", "word_code", "word_count"
    ).join(_first_song_batch(wh, 3), "song_code")
    model = genre_model.train(labelled.where(F.col("first_batch") <= 2))
    test = labelled.where(F.col("first_batch") == 3).select("song_code", "word_code", "word_count")
    return genre_model.predict(model, test)


def predict_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the unknown genre of songs with lyrics from a model of all labelled songs.

    Output: song_code, artist_code, predicted_genre; every song with at least one
    fact row and an unknown genre gets a prediction when it shares a word with
    the training vocabulary.
    """
    from lyricstar.plans import genre_model

    wh = warehouse(spark, data_dir, 3)
    fact = A.fact_with_codes(wh, 3)
    model = genre_model.train(A.resolved_fact_view(fact).select("song_code", "genre_code", "word_code", "word_count"))
    unknown = fact.where(F.col("genre_code").isNull())
    predicted = genre_model.predict(model, unknown.select("song_code", "word_code", "word_count"))
    artists = unknown.select("song_code", "artist_code").distinct()
    return predicted.join(artists, "song_code").select("song_code", "artist_code", "predicted_genre")
