"""Reports over a loaded warehouse that follow it from batch to batch, or hold it against what was delivered."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyricstar.plans import analytics as A
from lyricstar.plans.stages import clean_feed, prepare_feed
from lyricstar.plans.storage import Warehouse
from lyricstar.schemas import UNKNOWN_ID


def word_trend(wh: Warehouse, batches: Iterable[int]) -> DataFrame:
    """Each word's total over songs of known genre as it stood after each batch: (batch_id, word_code, total)."""
    totals = [
        A.fact_word_totals(wh, b).select(F.lit(b).cast("bigint").alias("batch_id"), "word_code", "total") for b in batches
    ]
    return reduce(DataFrame.unionByName, totals)


def artist_genre_mix(wh: Warehouse, b: int) -> DataFrame:
    """How an artist's songs of known genre are spread over genres, with lyrics or without."""
    songs = wh.snapshot("t_songs", b).where((F.col("song_id") != UNKNOWN_ID) & (F.col("genre_id") != UNKNOWN_ID))
    counted = songs.groupBy("artist_id", "genre_id").agg(F.count(F.lit(1)).alias("songs"))
    own = Window.partitionBy("artist_id")  # one row per genre
    return (
        counted.withColumn("artist_songs", F.sum("songs").over(own))
        .join(wh.snapshot("dim_artists", b), "artist_id").join(wh.snapshot("dim_genres", b), "genre_id")
        .select("artist_code", "genre_code", "songs", "artist_songs", (F.col("songs") / F.col("artist_songs")).alias("share"))
    )


def orphan_age(wh: Warehouse, b: int) -> DataFrame:
    """Lyric pairs that still lack their song or word after batch ``b``, and for how many batches they have waited."""
    return wh.snapshot("t_lyric_orphans", b).select(
        "track_id", "word", "missing_song", "missing_word", "first_batch", (F.lit(b) - F.col("first_batch")).alias("waited")
    )


def snapshot_drift(wh: Warehouse, b: int, lyrics: DataFrame) -> DataFrame:
    """Where the fact after batch ``b`` and a delivery of lyrics (track_id, word, count as text) disagree.

    ``status`` is 'gone' for pairs that only the fact has, 'missing' for those
    that only the delivery has, and 'different' for unequal counts. Rows that
    staging would reject don't count.
    """
    kept, _ = prepare_feed(clean_feed(lyrics, "lyrics"), "lyrics")
    delivered = kept.groupBy(F.col("track_id").alias("song_code"), F.col("word").alias("word_code")).agg(
        F.max("count").alias("snapshot_count")
    )
    fact = A.fact_with_codes(wh, b).select("song_code", "word_code", F.col("word_count").alias("fact_count"))
    status = F.when(F.col("snapshot_count").isNull(), "gone").when(F.col("fact_count").isNull(), "missing").otherwise("different")
    return (
        fact.join(delivered, ["song_code", "word_code"], "full_outer")
        .where(~F.col("fact_count").eqNullSafe(F.col("snapshot_count")))
        .select("song_code", "word_code", status.alias("status"), "fact_count", "snapshot_count")
    )


def avg_occurrence_by_full_word(wh: Warehouse, b: int, words: Sequence[str]) -> DataFrame:
    """Average count of full words per genre, over the songs that contain them.

    A word stands for all stems that it was ever delivered for, in upper or lower case.
    """
    asked = F.explode(F.array(*map(F.lit, words))).alias("word")
    forms = wh.history("stg_words", upto=b).select("word_code", F.lower("word_name").alias("form")).distinct()
    asked = wh.spark.range(1).select(asked)
    stems = forms.join(asked, F.col("form") == F.lower("word")).select("word", "word_code").distinct()
    stems = stems.join(wh.snapshot("dim_words", b), "word_code").where(F.col("word_id") != UNKNOWN_ID).select("word", "word_id")
    fact = wh.snapshot("fct_lyrics_word_counts", b).where(F.col("genre_id") != UNKNOWN_ID)
    return (
        fact.join(stems, "word_id").groupBy("genre_id", "word", "song_id").agg(F.sum("word_count").alias("total"))
        .groupBy("genre_id", "word").agg(F.count(F.lit(1)).alias("songs"), F.sum("total").alias("total"))
        .join(wh.snapshot("dim_genres", b), "genre_id")
        .select("genre_code", "word", "songs", "total", (F.col("total") / F.col("songs")).alias("avg_count"))
    )
