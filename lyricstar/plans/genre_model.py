"""Predicting a song's genre from its word counts: multinomial Naive Bayes in DataFrames.

Training is three aggregations over the labelled fact rows (songs per genre,
occurrences per genre and word, occurrences per genre).  Scoring joins each
song's words with the per-(genre, word) log-likelihood gains, sums per (song,
genre) and keeps the best genre with a ``min(struct)`` aggregate.  A word joins
at most one row per genre, so the fan-out is bounded by the number of genres;
a common word is handled by adaptive execution like any other join key.

score(song, g) = log P(g) + len(song) * log P(unseen word | g)
                 + sum over the song's words w seen in g of count * log((n[g,w] + a) / a)

which equals the usual Laplace-smoothed log-likelihood with ``a`` pseudo-counts.
Genres that share no word with a song are not scored for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class GenreModel:
    genre_params: DataFrame  # genre_code, log_prior, log_unseen
    word_gain: DataFrame  # genre_code, word_code, gain
    vocabulary: DataFrame  # word_code


def train(rows: DataFrame, alpha: float = 1.0) -> GenreModel:
    """Fit on labelled rows ``(song_code, genre_code, word_code, word_count)``."""
    rows = rows.withColumn("word_count", F.greatest("word_count", F.lit(0)))  # dirty feeds hold negative counts
    songs = rows.select("song_code", "genre_code").distinct()
    n_songs = songs.groupBy("genre_code").agg(F.count(F.lit(1)).alias("n_songs"))
    per_word = rows.groupBy("genre_code", "word_code").agg(F.sum("word_count").alias("n_gw"))
    per_genre = rows.groupBy("genre_code").agg(F.sum("word_count").alias("n_g"))
    vocabulary = rows.select("word_code").distinct()
    v = vocabulary.agg(F.count(F.lit(1)).alias("v"))
    total_songs = n_songs.agg(F.sum("n_songs").alias("total_songs"))
    params = (
        n_songs.join(per_genre, "genre_code")
        .join(F.broadcast(v), how="inner")
        .join(F.broadcast(total_songs), how="inner")
        .select(
            "genre_code",
            F.log(F.col("n_songs") / F.col("total_songs")).alias("log_prior"),
            F.log(F.lit(alpha) / (F.col("n_g") + F.lit(alpha) * F.col("v"))).alias("log_unseen"),
        )
    )
    gain = per_word.select(
        "genre_code", "word_code", F.log((F.col("n_gw") + F.lit(alpha)) / F.lit(alpha)).alias("gain")
    )
    return GenreModel(params, gain, vocabulary)


def predict(model: GenreModel, rows: DataFrame) -> DataFrame:
    """Best genre for each song of ``rows`` ``(song_code, word_code, word_count)``.

    A song without a single known word gets the most common genre.
    """
    rows = rows.withColumn("word_count", F.greatest("word_count", F.lit(0)))
    known = rows.join(model.vocabulary, "word_code", "left_semi")
    lengths = known.groupBy("song_code").agg(F.sum("word_count").alias("length"))
    evidence = (
        known.join(model.word_gain, "word_code")
        .groupBy("song_code", "genre_code")
        .agg(F.sum(F.col("word_count") * F.col("gain")).alias("evidence"))
    )
    scored = (
        evidence.join(lengths, "song_code")
        .join(F.broadcast(model.genre_params), "genre_code")
        .withColumn("score", F.col("log_prior") + F.col("length") * F.col("log_unseen") + F.col("evidence"))
    )
    best = scored.groupBy("song_code").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("genre_code").alias("g"))).alias("_b")
    )
    common = model.genre_params.agg(
        F.min(F.struct((-F.col("log_prior")).alias("neg"), F.col("genre_code").alias("g"))).alias("_c")
    )
    return (
        rows.select("song_code").distinct()
        .join(best, "song_code", "left")
        .join(F.broadcast(common), how="left")  # one row
        .select("song_code", F.coalesce("_b.g", "_c.g").alias("predicted_genre"))
    )
