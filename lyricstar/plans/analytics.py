"""Reading the warehouse: the fact with natural codes, the resolved view, the star
join and the dashboard aggregations.

Dashboard queries are plain aggregations over the resolved fact.  Aggregations
combine map-side before shuffling, so a hot word ('the') or a large genre
costs one partial row per task, and dimension joins are left to adaptive
execution, which broadcasts the small dimensions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lyricstar.operators.changes import table_changes
from lyricstar.plans.storage import Warehouse
from lyricstar.schemas import UNKNOWN_ID


def _code_or_null(id_col: str, code_col: str) -> F.Column:
    return F.when(F.col(id_col) == F.lit(UNKNOWN_ID), F.lit(None).cast("string")).otherwise(F.col(code_col))


def fact_with_codes(wh: Warehouse, b: int, known_genres: bool = False) -> DataFrame:
    """The fact after batch ``b`` with ids replaced by natural codes.

    Columns: song_code, artist_code, genre_code (null for the unknown genre),
    word_code, word_count. With ``known_genres``, rows of the unknown genre are
    left out when the fact is read.
    """
    fact = wh.snapshot("fct_lyrics_word_counts", b)
    if known_genres:
        fact = fact.where(F.col("genre_id") != F.lit(UNKNOWN_ID))
    return _with_codes(wh, b, fact)


def _with_codes(wh: Warehouse, b: int, fact: DataFrame, *more: str) -> DataFrame:
    songs = wh.snapshot("dim_songs", b).select("song_id", "song_code")
    artists = wh.snapshot("dim_artists", b).select("artist_id", "artist_code")
    genres = wh.snapshot("dim_genres", b).select("genre_id", "genre_code")
    words = wh.snapshot("dim_words", b).select("word_id", "word_code")
    return (
        fact.join(songs, "song_id")
        .join(artists, "artist_id")
        .join(genres, "genre_id")
        .join(words, "word_id")
        .select(
            "song_code",
            _code_or_null("artist_id", "artist_code").alias("artist_code"),
            _code_or_null("genre_id", "genre_code").alias("genre_code"),
            "word_code",
            "word_count",
            *more,
        )
    )


def fact_changes(wh: Warehouse, after: int, upto: int) -> DataFrame:
    """Net changes of the fact from after batch ``after`` to after batch ``upto``, with natural codes.

    The batches' stored changes tell which keys to look at. Only the buckets of
    their songs are read, and only their rows compared.
    """
    table, keys = "fct_lyrics_word_counts", ["song_id", "word_id"]
    stored = [wh.snapshot(f"{table}_changes", b) for b in wh.batches(f"{table}_changes") if after < b <= upto]
    if not stored:
        stored = [wh.empty(table)]
    touched = reduce(DataFrame.unionByName, stored).select(*keys).distinct()
    old, new = (wh.snapshot_of(table, b, touched).join(touched, keys, "left_semi") for b in (after, upto))
    return _with_codes(wh, upto, table_changes(old, new, keys), "_action", "_is_update")


def resolved_fact_view(fact: DataFrame) -> DataFrame:
    """Fact rows whose genre is known; rows of unknown artists stay."""
    return fact.where(F.col("genre_code").isNotNull())


def star_join(wh: Warehouse, b: int) -> DataFrame:
    """Resolved fact rows labelled with song title, artist, genre and word names."""
    fact = wh.snapshot("fct_lyrics_word_counts", b).where(F.col("genre_id") != F.lit(UNKNOWN_ID))
    return (
        fact.join(wh.snapshot("dim_songs", b), "song_id")
        .join(wh.snapshot("dim_artists", b), "artist_id")
        .join(wh.snapshot("dim_genres", b), "genre_id")
        .join(wh.snapshot("dim_words", b), "word_id")
        .select(
            "song_code", "song_title", "artist_code", "artist_name", "genre_code", "genre_name",
            "word_code", "word_name", "word_count",
        )
    )


def entity_codes(wh: Warehouse, table: str, b: int) -> DataFrame:
    """An entity after batch ``b`` without its unknown member."""
    id_col = {"t_words": "word_id", "t_artists": "artist_id", "t_genres": "genre_id"}[table]
    return wh.snapshot(table, b).where(F.col(id_col) != F.lit(UNKNOWN_ID))


def songs_with_codes(wh: Warehouse, b: int) -> DataFrame:
    """Songs after batch ``b``: song_id, song_code, artist_code, genre_code, song_title."""
    songs = wh.snapshot("t_songs", b).where(F.col("song_id") != F.lit(UNKNOWN_ID))
    artists = wh.snapshot("t_artists", b).select("artist_id", "artist_code")
    genres = wh.snapshot("t_genres", b).select("genre_id", "genre_code")
    return (
        songs.join(artists, "artist_id", "left")
        .join(genres, "genre_id", "left")
        .select(
            "song_id", "song_code",
            _code_or_null("artist_id", "artist_code").alias("artist_code"),
            _code_or_null("genre_id", "genre_code").alias("genre_code"),
            "song_title",
        )
    )


def lyrics_with_codes(wh: Warehouse, b: int) -> DataFrame:
    """The song-word bridge after batch ``b`` keyed by natural codes."""
    songs = wh.snapshot("t_songs", b).select("song_id", "song_code")
    words = wh.snapshot("t_words", b).select("word_id", "word_code")
    return (
        wh.snapshot("t_lyrics", b)
        .join(songs, "song_id")
        .join(words, "word_id")
        .select("song_code", "word_code", "count")
    )


# dashboard aggregations ---------------------------------------------------------

def fact_word_totals(wh: Warehouse, b: int, by: str | None = None) -> DataFrame:
    """``word_totals`` over fact rows of known genres, overall or per ``by`` ("genre" or "artist").

    The fact is filtered and aggregated by ids, so that names are joined to the
    totals and not to every fact row.
    """
    return name_totals(wh, b, wh.snapshot("fct_lyrics_word_counts", b), by)


def name_totals(wh: Warehouse, b: int, fact: DataFrame, by: str | None = None) -> DataFrame:
    """``fact_word_totals`` of some rows of the fact."""
    ids = ["word_id"] + ([f"{by}_id"] if by else [])
    totals = (
        fact.where(F.col("genre_id") != F.lit(UNKNOWN_ID))
        .groupBy(*ids)
        .agg(F.sum("word_count").cast("bigint").alias("total"), F.count(F.lit(1)).alias("songs"))
        .join(wh.snapshot("dim_words", b).select("word_id", "word_code"), "word_id")
    )
    if by is None:
        return totals.select("word_code", "total", "songs")
    names = wh.snapshot(f"dim_{by}s", b).select(f"{by}_id", f"{by}_code")
    return totals.join(names, f"{by}_id").select(
        _code_or_null(f"{by}_id", f"{by}_code").alias(f"{by}_code"), "word_code", "total", "songs"
    )


def word_totals(resolved: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total occurrences and song count of each word, overall or per ``by``.

    The fact has one row per (song, word), so the song count is a row count and
    needs no distinct aggregation.
    """
    return resolved.groupBy(*by, "word_code").agg(
        F.sum("word_count").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("songs"),
    )


def top_words(totals: DataFrame, words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words with the largest totals (ties by code), ranked, with their names.

    ``orderBy().limit(k)`` runs as a distributed top-k; only ``k`` rows reach the
    final ranking.
    """
    top = totals.select("word_code", "total").orderBy(F.desc("total"), F.asc("word_code")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("word_code"))).cast("bigint")
    )
    names = words.select("word_code", "word_name")
    return ranked.join(names, "word_code", "left").select("rank", "word_code", "word_name", "total")


def top_words_per_genre(by_genre: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words in each genre (a per-group limit is the feature)."""
    w = Window.partitionBy("genre_code").orderBy(F.desc("total"), F.asc("word_code"))
    return (
        by_genre.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("genre_code", "rank", "word_code", "total")
    )


def genre_keywords(by_genre: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each genre apart from all others together, by log-likelihood ratio.

    ``by_genre`` has a ``total`` above 0 per ``genre_code`` and ``word_code``. A
    word qualifies if it is relatively more frequent in the genre than outside.
    """
    genres = by_genre.groupBy("genre_code").agg(F.sum("total").alias("c"))
    words = by_genre.groupBy("word_code").agg(F.sum("total").alias("everywhere"))
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    inside = a * F.log(a / (c * (a + b) / (c + d)))
    outside = F.when(F.col("b") > 0, b * F.log(b / (d * (a + b) / (c + d)))).otherwise(F.lit(0.0))
    everything = genres.agg(F.sum("c").alias("all"))  # one row
    scored = (
        by_genre.withColumnRenamed("total", "a").join(words, "word_code")
        .join(genres.crossJoin(F.broadcast(everything)), "genre_code")
        .withColumn("b", F.col("everywhere") - F.col("a")).withColumn("d", F.col("all") - F.col("c"))
        .where((F.col("d") > 0) & (F.col("a").cast("decimal(19)") * F.col("d") > F.col("b").cast("decimal(19)") * F.col("c")))
        .withColumn("score", 2 * (inside + outside))
    )
    order = Window.partitionBy("genre_code").orderBy(F.desc("score"), "word_code")
    return scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k).select(
        "genre_code", "rank", "word_code", F.col("a").alias("total"), "score"
    )


def genre_word_share(by_genre: DataFrame) -> DataFrame:
    """Each word's share of all word occurrences in its genre."""
    genre_totals = by_genre.groupBy("genre_code").agg(F.sum("total").cast("bigint").alias("genre_total"))
    return by_genre.join(genre_totals, "genre_code").select(
        "genre_code", "word_code", "total", "genre_total",
        (F.col("total") / F.col("genre_total")).cast("double").alias("share"),
    )


def artist_vocabulary(resolved: DataFrame) -> DataFrame:
    """Songs, distinct words and total words per artist."""
    return resolved.groupBy("artist_code").agg(
        F.count_distinct("song_code").alias("songs"),
        F.count_distinct("word_code").alias("distinct_words"),
        F.sum("word_count").cast("bigint").alias("total_words"),
    ).withColumn("words_per_song", (F.col("total_words") / F.col("songs")).cast("double"))


def avg_occurrence_by_genre(resolved: DataFrame, words: Sequence[str]) -> DataFrame:
    """Average count of chosen words per genre, over songs that contain the word."""
    return (
        resolved.where(F.col("word_code").isin(list(words)))
        .groupBy("genre_code", "word_code")
        .agg(F.count(F.lit(1)).alias("songs"), F.sum("word_count").cast("bigint").alias("total"))
        .withColumn("avg_count", (F.col("total") / F.col("songs")).cast("double"))
    )


def avg_occurrence_zero_filled(resolved: DataFrame, words: Sequence[str]) -> DataFrame:
    """Average count of chosen words per genre, counting songs without the word as zero.

    Every genre is paired with each chosen word by exploding a literal array, not
    by a cross join.
    """
    genre_songs = resolved.groupBy("genre_code").agg(F.count_distinct("song_code").alias("genre_songs"))
    paired = genre_songs.withColumn("word_code", F.explode(F.array(*[F.lit(w) for w in words])))
    totals = (
        resolved.where(F.col("word_code").isin(list(words)))
        .groupBy("genre_code", "word_code")
        .agg(F.sum("word_count").cast("bigint").alias("total"))
    )
    return (
        paired.join(totals, ["genre_code", "word_code"], "left")
        .withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))
        .withColumn("avg_count", (F.col("total") / F.col("genre_songs")).cast("double"))
        .select("genre_code", "word_code", "genre_songs", "total", "avg_count")
    )


def rank_genres_for_word(by_genre_avg: DataFrame, word: str) -> DataFrame:
    """Genres ordered by a word's average count; rank 1 uses it most (one row per genre)."""
    w = Window.orderBy(F.desc("avg_count"), F.asc("genre_code"))
    return (
        by_genre_avg.where(F.col("word_code") == F.lit(word))
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .select("rank", "genre_code", "songs", "avg_count")
    )


def genre_song_counts(songs: DataFrame, fact: DataFrame) -> DataFrame:
    """Songs per genre (null = unknown) and how many have at least one fact row."""
    with_facts = fact.select("song_code").distinct().withColumn("_has", F.lit(True))
    return (
        songs.join(with_facts, "song_code", "left")
        .groupBy("genre_code")
        .agg(F.count(F.lit(1)).alias("songs"), F.count_if(F.col("_has").isNotNull()).alias("with_lyrics"))
    )


def approx_distinct_words_by_genre(resolved: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per genre (relative std. error ``rsd``)."""
    return resolved.groupBy("genre_code").agg(
        F.approx_count_distinct("word_code", rsd).cast("bigint").alias("approx_words")
    )


def song_length_quantiles(
    resolved: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of song length (words) per genre.

    ``percentile_approx`` keeps a mergeable sketch per genre, so no genre's songs
    are gathered in one place; its rank error is about 1/``accuracy``.
    """
    lengths = resolved.groupBy("genre_code", "song_code").agg(F.sum("word_count").alias("length"))
    per_genre = lengths.groupBy("genre_code").agg(
        F.percentile_approx("length", list(qs), accuracy).alias("_values")
    )
    return per_genre.select(
        "genre_code",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_values").alias("value"))).alias("_z"),
    ).select("genre_code", F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value"))
