"""Views over the append-only histories and the raw feeds.

These answer questions about row versions without replaying the loads: which
rows a staging run stages, the current or as-of version of each song, validity
intervals, repeated declared keys, and a full recompute of the fact from the
histories to reconcile against the incrementally maintained one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lyricstar.functions.text import count_status, count_value, clean_text, is_too_long, upper_code
from lyricstar.operators.history import latest_version, validity_intervals
from lyricstar.plans.stages import HISTORY_KEYS
from lyricstar.schemas import SONG_COLUMNS
from lyricstar.sources.feeds import FEED_COLUMNS


def pending_rows(feed_rows: DataFrame, feed: str) -> DataFrame:
    """Rows each batch of a feed would stage, and would reject, given all earlier batches.

    ``feed_rows`` holds ``batch_id`` and the feed's text columns.  A kept row is
    pending when no earlier batch holds an equal kept row: rows are counted per
    row version and batch, and each version's count in its first batch is kept, so
    every batch is answered at once without replaying the loads or joining the
    feed to itself.
    Output: ``batch_id, pending, rejected``.
    """
    cols = FEED_COLUMNS[feed]
    cleaned = feed_rows.select("batch_id", *[clean_text(c).alias(c) for c in cols])
    kept, rejected = _split_with_batch(cleaned, feed)
    keys = HISTORY_KEYS[feed]
    counted = kept.groupBy(*keys, "batch_id").agg(F.count(F.lit(1)).alias("_rows"))
    first = counted.groupBy(*keys).agg(F.min_by("_rows", "batch_id").alias("_rows"), F.min("batch_id").alias("batch_id"))
    pend = first.groupBy("batch_id").agg(F.sum("_rows").alias("pending"))
    rej = rejected.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rejected"))
    batches = feed_rows.select("batch_id").distinct()
    return (
        batches.join(pend, "batch_id", "left").join(rej, "batch_id", "left")
        .select(
            "batch_id",
            F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
            F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        )
    )


def _split_with_batch(cleaned: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    cols = FEED_COLUMNS[feed]
    if feed == "lyrics":
        bad = (
            F.col("track_id").isNull() | F.col("word").isNull()
            | is_too_long("track_id") | is_too_long("word") | is_too_long("count")
            | count_value(F.col("count")).isNull()
        )
    else:
        bad = F.lit(False)
        for c in cols:
            bad = bad | F.col(c).isNull() | is_too_long(c)
    kept = cleaned.where(~bad)
    if feed == "lyrics":
        kept = kept.withColumn("count", count_value(F.col("count")))
    elif feed == "stems":
        kept = kept.select(
            "batch_id", F.col("stemmed").alias("word_code"), F.col("unstemmed").alias("word_name")
        )
    return kept, cleaned.where(bad)


def validate_counts(lyric_rows: DataFrame) -> DataFrame:
    """Each distinct count text with its class, typed value and row count."""
    texts = lyric_rows.groupBy(F.col("count").alias("count_text")).agg(F.count(F.lit(1)).alias("n"))
    trimmed = F.btrim(F.col("count_text"), F.lit(" \t"))
    return texts.select(
        "count_text",
        F.coalesce(count_status(trimmed), F.lit("invalid")).alias("status"),
        count_value(trimmed).alias("value"),
        "n",
    )


FEED_CHECK_COLUMNS = {
    "songs": SONG_COLUMNS,
    "genres": ["track_id", "genre"],
    "stems": ["stemmed", "unstemmed"],
    "lyrics": ["track_id", "word", "count"],
}


def check_feed_columns(feed_rows: DataFrame, feed: str) -> DataFrame:
    """NOT NULL and width violations of one feed's cleaned rows, one row per failing column."""
    from lyricstar.operators.quality import check_columns

    cols = FEED_CHECK_COLUMNS[feed]
    cleaned = feed_rows.select("batch_id", *[clean_text(c).alias(c) for c in cols])
    out = check_columns(
        cleaned.withColumn("row_key", F.col(cols[0])), cols, carry=["batch_id", "row_key"]
    )
    return out.select(F.lit(feed).alias("feed"), "batch_id", "row_key", "column", "reason")


def current_versions(song_history: DataFrame) -> DataFrame:
    """One row per track: its newest staged batch's smallest row by (upper artist, the rest)."""
    return latest_version(
        song_history.withColumn("_artist_code", upper_code("msd_artist_name")),
        keys=["msd_track_id"],
        newest=["batch_id"],
        tie=["_artist_code", "msd_title", "mxm_track_id", "mxm_artist_name", "mxm_title"],
        payload=[c for c in SONG_COLUMNS if c != "msd_track_id"] + ["batch_id"],
    ).select(*SONG_COLUMNS, "batch_id")


def song_intervals(song_history: DataFrame) -> DataFrame:
    """Validity ranges of distinct staged song versions, keyed by track."""
    distinct = song_history.select(*SONG_COLUMNS, "insert_dt").distinct()
    out = validity_intervals(distinct, ["msd_track_id"], "insert_dt")
    return out.select(*SONG_COLUMNS, "valid_from", "valid_to", "is_current")


DECLARED_HISTORY_KEYS = {
    "stg_songs": ["msd_track_id", "mxm_track_id"],
    "stg_lyrics": ["track_id", "word"],
    "stg_words": ["word_code"],
    "stg_genres": ["track_id", "genre"],
}


def duplicate_history_keys(history: DataFrame, table: str) -> DataFrame:
    """Declared key values (with insert_dt) held by more than one history row."""
    keys = DECLARED_HISTORY_KEYS[table]
    grouped = history.groupBy(*keys, "insert_dt").agg(
        F.count(F.lit(1)).alias("n"), F.min("batch_id").alias("batch_id")
    ).where(F.col("n") > 1)
    return grouped.select(
        F.lit(table).alias("table_name"),
        F.array(*[F.col(k).cast("string") for k in keys]).alias("key_values"),
        "batch_id",
        "n",
    )


def recompute_fact(
    song_history: DataFrame, genre_history: DataFrame, word_history: DataFrame, lyric_history: DataFrame
) -> DataFrame:
    """The fact by its definition, computed at once from full histories.

    Songs take their newest staged row, genres their newest staged label, words
    exist once staged, and each lyric pair takes the largest count of its newest
    staged batch; pairs without a song or word are left out.
    Columns: song_code, artist_code, genre_code, word_code, word_count.
    """
    from lyricstar.plans.stages import current_genres, current_song_rows

    songs = current_song_rows(song_history)
    genres = current_genres(genre_history).select(F.col("track_id").alias("song_code"), "genre_code")
    words = word_history.select("word_code").distinct()
    pairs = latest_version(
        lyric_history, keys=["track_id", "word"], newest=["batch_id", "count"], payload=["count"]
    )
    return (
        pairs.join(words, pairs["word"] == words["word_code"], "left_semi")
        .join(songs, pairs["track_id"] == songs["song_code"])
        .join(genres, "song_code", "left")
        .select("song_code", "artist_code", "genre_code", F.col("word").alias("word_code"),
                F.col("count").alias("word_count"))
    )


def reconcile(incremental: DataFrame, recomputed: DataFrame, keys: Sequence[str] = ("song_code", "word_code")) -> DataFrame:
    """Every key whose row differs between the incremental and the recomputed fact."""
    keys = list(keys)
    i = incremental.select(*keys, "artist_code", "genre_code", F.col("word_count").alias("incremental_count"),
                           F.lit(True).alias("_i"))
    r = recomputed.select(*keys, F.col("artist_code").alias("_ra"), F.col("genre_code").alias("_rg"),
                          F.col("word_count").alias("recompute_count"), F.lit(True).alias("_r"))
    j = i.join(r, keys, "full_outer")
    side = (
        F.when(F.col("_r").isNull(), F.lit("incremental_only"))
        .when(F.col("_i").isNull(), F.lit("recompute_only"))
        .when(
            ~F.col("incremental_count").eqNullSafe(F.col("recompute_count"))
            | ~F.col("artist_code").eqNullSafe(F.col("_ra"))
            | ~F.col("genre_code").eqNullSafe(F.col("_rg")),
            F.lit("different"),
        )
    )
    return j.withColumn("side", side).where(F.col("side").isNotNull()).select(
        *keys, "side", "incremental_count", "recompute_count"
    )
