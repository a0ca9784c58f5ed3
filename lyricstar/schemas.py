"""Typed schemas of the warehouse's 18 tables, in three layers.

* ``raw_data``   src_* tables (all text, replaced on each load) and stg_* append-only
                 histories (typed row versions with audit columns)
* ``normalized`` t_* entities under surrogate keys, plus the song-word bridge
* ``analytics``  dim_* dimensions and the word-count fact

Column names are lower case.  Every column outside src_* is logically NOT NULL;
Parquet does not enforce that, so ``operators.quality`` checks it.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

AUDIT = "insert_dt timestamp_ntz, insert_by string"

TABLE_DDL: dict[str, str] = {
    "src_songs": "msd_track_id string, msd_artist_name string, msd_title string, "
    "mxm_track_id string, mxm_artist_name string, mxm_title string",
    "src_lyrics": "track_id string, word string, count string",
    "src_words": "stemmed string, unstemmed string",
    "src_genres": "track_id string, genre string",
    "stg_songs": "msd_track_id string, msd_artist_name string, msd_title string, "
    f"mxm_track_id string, mxm_artist_name string, mxm_title string, {AUDIT}",
    "stg_lyrics": f"track_id string, word string, count bigint, {AUDIT}",
    "stg_words": f"word_code string, word_name string, {AUDIT}",
    "stg_genres": f"track_id string, genre string, {AUDIT}",
    "t_artists": "artist_id bigint, artist_code string, artist_name string",
    "t_words": "word_id bigint, word_code string, word_name string",
    "t_genres": "genre_id bigint, genre_code string, genre_name string",
    "t_songs": "song_id bigint, artist_id bigint, genre_id bigint, song_code string, song_title string",
    "t_lyrics": "song_id bigint, word_id bigint, count bigint",
    "dim_songs": "song_id bigint, song_code string, song_title string",
    "dim_genres": "genre_id bigint, genre_code string, genre_name string",
    "dim_artists": "artist_id bigint, artist_code string, artist_name string",
    "dim_words": "word_id bigint, word_code string, word_name string",
    "fct_lyrics_word_counts": "song_id bigint, artist_id bigint, genre_id bigint, "
    "word_id bigint, word_count bigint",
}

LAYERS: dict[str, list[str]] = {
    "raw_data": [
        "src_songs", "src_lyrics", "src_words", "src_genres",
        "stg_songs", "stg_lyrics", "stg_words", "stg_genres",
    ],
    "normalized": ["t_artists", "t_words", "t_genres", "t_songs", "t_lyrics"],
    "analytics": [
        "dim_songs", "dim_genres", "dim_artists", "dim_words", "fct_lyrics_word_counts",
    ],
}

# Working tables kept beside the declared ones.
WORK_DDL: dict[str, str] = {
    # Rows set aside by staging, with the first failing reason.
    "stg_rejects": "feed string, reason string, row_key string, row_values array<string>",
    # Song rows skipped on load (a value over the column width).
    "src_rejects": "feed string, reason string, row_key string, row_values array<string>",
    # Lyric pairs that could not be resolved to a song and a word yet.
    "t_lyric_orphans": "track_id string, word string, count bigint, first_batch bigint, "
    "missing_song boolean, missing_word boolean",
    # Current count of each (track, stem) pair, for running word totals.
    "lyric_pair_counts": "track_id string, word string, count bigint",
    # Running totals of current counts per stem.
    "word_running_totals": "word string, pairs bigint, total bigint",
    # One row per table and batch: rows inserted, updated, deleted and rejected.
    "load_log": "table_name string, inserted bigint, updated bigint, deleted bigint, "
    "rejected bigint, message string",
}
WORK_LAYERS = {
    "stg_rejects": "raw_data",
    "src_rejects": "raw_data",
    "t_lyric_orphans": "normalized",
    "load_log": "analytics",
    "lyric_pair_counts": "analytics",
    "word_running_totals": "analytics",
}

HISTORY_TABLES = ["stg_songs", "stg_lyrics", "stg_words", "stg_genres", "stg_rejects", "load_log"]
SEEDED_TABLES = [
    "t_artists", "t_genres", "t_words", "t_songs",
    "dim_songs", "dim_genres", "dim_artists", "dim_words",
]

# Tables that a batch writes with their ``_changes``; each snapshot holds the whole table.
SNAPSHOT_TABLES = [*SEEDED_TABLES, "t_lyrics", "t_lyric_orphans", "fct_lyrics_word_counts"]

SONG_COLUMNS = [
    "msd_track_id", "msd_artist_name", "msd_title",
    "mxm_track_id", "mxm_artist_name", "mxm_title",
]

# The unknown member: id -1 with code and name 'ND'.
UNKNOWN_ID = -1
UNKNOWN_CODE = "ND"


CHANGES_SUFFIX = "_changes"


def layer_of(table: str) -> str:
    if table.endswith(CHANGES_SUFFIX):
        return layer_of(table[: -len(CHANGES_SUFFIX)])
    for layer, tables in LAYERS.items():
        if table in tables:
            return layer
    return WORK_LAYERS[table]


def schema_of(table: str) -> StructType:
    """Schema of a table; ``<table>_changes`` holds rows of ``<table>`` upserted in a batch."""
    if table.endswith(CHANGES_SUFFIX):
        return schema_of(table[: -len(CHANGES_SUFFIX)])
    ddl = TABLE_DDL.get(table) or WORK_DDL[table]
    return StructType.fromDDL(ddl)
