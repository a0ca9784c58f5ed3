"""Reference SQL (DuckDB dialect) stating what several queries return.

Each statement reads the feed tables registered as views under their own
names and computes the result from its definition in one pass: staged rows
are the first batch of each distinct kept row version, current rows come from
each key's newest staged batch, and the fact joins the current lyric counts to
current songs, genres and words.  The incremental warehouse must agree with
these for every batch boundary it crosses, so the tests compare the two.

Full Unicode upper-casing maps 'ß' to 'SS'; DuckDB's upper() does not, so the
statements fold it first.
"""

from __future__ import annotations

_CLEAN = "nullif(trim({c}, ' ' || chr(9)), '')"


def _clean(c: str) -> str:
    return _CLEAN.format(c=c)


def _upper(c: str) -> str:
    return f"upper(replace({c}, 'ß', 'SS'))"


_SONG_COLS = ["msd_track_id", "msd_artist_name", "msd_title", "mxm_track_id", "mxm_artist_name", "mxm_title"]

# Count text: optional sign, digits, optional point and digits; rounded half away from zero.
_COUNT_OK = "regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?')"
_COUNT_VALUE = (
    "CASE WHEN {ok} THEN (CASE WHEN starts_with({t}, '-') THEN -1 ELSE 1 END) * "
    "(TRY_CAST(split_part(ltrim({t}, '+-'), '.', 1) AS BIGINT) + "
    "CASE WHEN coalesce(substr(split_part(ltrim({t}, '+-'), '.', 2), 1, 1), '') >= '5' THEN 1 ELSE 0 END) END"
)


def _count_value(t: str) -> str:
    return _COUNT_VALUE.format(t=t, ok=_COUNT_OK.format(t=t))


def _staged(upto: int) -> str:
    """CTEs stg_songs, stg_genres, stg_words, stg_lyrics over batches 1..upto."""
    song_clean = ", ".join(f"{_clean(c)} AS {c}" for c in _SONG_COLS)
    song_ok = " AND ".join(f"{c} IS NOT NULL AND length({c}) <= 255" for c in _SONG_COLS)
    song_keys = ", ".join(_SONG_COLS)
    lyric_value = _count_value(_clean("count"))
    return f"""
s_kept AS (
  SELECT * FROM (SELECT batch_id, {song_clean} FROM song_feed WHERE batch_id <= {upto}) WHERE {song_ok}),
stg_songs AS (
  SELECT k.*, lb.loaded_at AS insert_dt, 'System' AS insert_by FROM s_kept k
  JOIN (SELECT {song_keys}, min(batch_id) AS fb FROM s_kept GROUP BY ALL) f USING ({song_keys})
  JOIN load_batches lb ON lb.batch_id = k.batch_id
  WHERE k.batch_id = f.fb),
g_kept AS (
  SELECT * FROM (SELECT batch_id, {_clean('track_id')} AS track_id, {_clean('genre')} AS genre
                 FROM genre_feed WHERE batch_id <= {upto})
  WHERE track_id IS NOT NULL AND genre IS NOT NULL AND length(track_id) <= 255 AND length(genre) <= 255),
stg_genres AS (
  SELECT k.*, lb.loaded_at AS insert_dt, 'System' AS insert_by FROM g_kept k
  JOIN (SELECT track_id, genre, min(batch_id) AS fb FROM g_kept GROUP BY ALL) f USING (track_id, genre)
  JOIN load_batches lb ON lb.batch_id = k.batch_id
  WHERE k.batch_id = f.fb),
w_kept AS (
  SELECT * FROM (SELECT batch_id, {_clean('stemmed')} AS word_code, {_clean('unstemmed')} AS word_name
                 FROM stem_feed WHERE batch_id <= {upto})
  WHERE word_code IS NOT NULL AND word_name IS NOT NULL AND length(word_code) <= 255 AND length(word_name) <= 255),
stg_words AS (
  SELECT k.*, lb.loaded_at AS insert_dt, 'System' AS insert_by FROM w_kept k
  JOIN (SELECT word_code, word_name, min(batch_id) AS fb FROM w_kept GROUP BY ALL) f USING (word_code, word_name)
  JOIN load_batches lb ON lb.batch_id = k.batch_id
  WHERE k.batch_id = f.fb),
l_clean AS (
  SELECT batch_id, {_clean('track_id')} AS track_id, {_clean('word')} AS word, {_clean('count')} AS count_text
  FROM lyric_feed WHERE batch_id <= {upto}),
l_kept AS (
  SELECT batch_id, track_id, word, {_count_value('count_text')} AS count FROM l_clean
  WHERE track_id IS NOT NULL AND word IS NOT NULL AND length(track_id) <= 255 AND length(word) <= 255
    AND coalesce(length(count_text), 0) <= 255 AND ({_count_value('count_text')}) IS NOT NULL),
stg_lyrics AS (
  SELECT k.*, lb.loaded_at AS insert_dt, 'System' AS insert_by FROM l_kept k
  JOIN (SELECT track_id, word, count, min(batch_id) AS fb FROM l_kept GROUP BY ALL) f USING (track_id, word, count)
  JOIN load_batches lb ON lb.batch_id = k.batch_id
  WHERE k.batch_id = f.fb)"""


def _current(upto: int) -> str:
    """CTEs songs_now, words_now, lyrics_now and fact (after batch ``upto``)."""
    return _staged(upto) + f""",
songs_now AS (
  SELECT msd_track_id AS song_code,
         min({_upper('msd_artist_name')}) AS artist_code_min
  FROM stg_songs s WHERE batch_id = (SELECT max(batch_id) FROM stg_songs t WHERE t.msd_track_id = s.msd_track_id)
  GROUP BY 1),
song_rows AS (
  SELECT s.msd_track_id AS song_code, {_upper('s.msd_artist_name')} AS artist_code, min(s.msd_title) AS song_title
  FROM stg_songs s JOIN songs_now n ON n.song_code = s.msd_track_id AND {_upper('s.msd_artist_name')} = n.artist_code_min
  WHERE s.batch_id = (SELECT max(batch_id) FROM stg_songs t WHERE t.msd_track_id = s.msd_track_id)
  GROUP BY 1, 2),
genres_now AS (
  SELECT track_id AS song_code, min({_upper('genre')}) AS genre_code
  FROM stg_genres g WHERE batch_id = (SELECT max(batch_id) FROM stg_genres h WHERE h.track_id = g.track_id)
  GROUP BY 1),
songs AS (
  SELECT r.song_code, r.artist_code, g.genre_code, r.song_title FROM song_rows r LEFT JOIN genres_now g USING (song_code)),
words AS (SELECT DISTINCT word_code FROM stg_words),
lyrics_now AS (
  SELECT track_id AS song_code, word AS word_code, max(count) AS word_count
  FROM stg_lyrics l WHERE batch_id = (SELECT max(batch_id) FROM stg_lyrics m WHERE m.track_id = l.track_id AND m.word = l.word)
  GROUP BY 1, 2),
fact AS (
  SELECT l.song_code, s.artist_code, s.genre_code, l.word_code, CAST(l.word_count AS BIGINT) AS word_count
  FROM lyrics_now l JOIN songs s USING (song_code) JOIN words w USING (word_code)),
resolved AS (SELECT * FROM fact WHERE genre_code IS NOT NULL)"""


def _with(upto: int, body: str) -> str:
    return "WITH " + _current(upto).lstrip() + "\n" + body


STAGED_SONGS = "WITH " + _staged(3).lstrip() + "\nSELECT * FROM stg_songs"
STAGED_GENRES = "WITH " + _staged(3).lstrip() + "\nSELECT * FROM stg_genres"
STAGED_WORDS = "WITH " + _staged(3).lstrip() + "\nSELECT * FROM stg_words"
STAGED_LYRICS = "WITH " + _staged(4).lstrip() + "\nSELECT track_id, word, count, insert_dt, insert_by, batch_id FROM stg_lyrics"
LYRICS_DELTA_AFTER_2 = (
    "WITH " + _staged(4).lstrip()
    + "\nSELECT track_id, word, count, insert_dt, insert_by, batch_id FROM stg_lyrics WHERE batch_id > 2"
)

FACT_AFTER_3 = _with(3, "SELECT * FROM fact")
RESOLVED_FACT_AFTER_3 = _with(3, "SELECT * FROM resolved")
SONG_ENTITY_CODES = _with(3, "SELECT song_code, artist_code, genre_code, song_title FROM songs")
LYRIC_BRIDGE_CODES = _with(
    3, "SELECT l.song_code, l.word_code, CAST(l.word_count AS BIGINT) AS count FROM lyrics_now l "
    "JOIN songs USING (song_code) JOIN words USING (word_code)"
)
TOP_WORDS = _with(
    3,
    """SELECT CAST(row_number() OVER (ORDER BY total DESC, word_code) AS BIGINT) AS rank, word_code, word_name, total
FROM (
  SELECT r.word_code, CAST(sum(word_count) AS BIGINT) AS total,
         (SELECT min(word_name) FROM stg_words w WHERE w.word_code = r.word_code
            AND w.batch_id = (SELECT max(batch_id) FROM stg_words v WHERE v.word_code = r.word_code)) AS word_name
  FROM resolved r GROUP BY r.word_code
) ORDER BY total DESC, word_code LIMIT 20""",
)
WORD_TOTALS_BY_GENRE = _with(
    3, "SELECT genre_code, word_code, CAST(sum(word_count) AS BIGINT) AS total, count(*) AS songs "
    "FROM resolved GROUP BY ALL"
)
WORD_TOTALS_BY_ARTIST = _with(
    3, "SELECT artist_code, word_code, CAST(sum(word_count) AS BIGINT) AS total, count(*) AS songs "
    "FROM resolved GROUP BY ALL"
)
TOP_WORDS_PER_GENRE = _with(
    3,
    """SELECT genre_code, rank, word_code, total FROM (
  SELECT genre_code, word_code, total,
         CAST(row_number() OVER (PARTITION BY genre_code ORDER BY total DESC, word_code) AS BIGINT) AS rank
  FROM (SELECT genre_code, word_code, CAST(sum(word_count) AS BIGINT) AS total FROM resolved GROUP BY ALL)
) WHERE rank <= 10""",
)
GENRE_WORD_SHARE = _with(
    3,
    """SELECT genre_code, word_code, total, genre_total, CAST(total AS DOUBLE) / genre_total AS share FROM (
  SELECT genre_code, word_code, total, CAST(sum(total) OVER (PARTITION BY genre_code) AS BIGINT) AS genre_total
  FROM (SELECT genre_code, word_code, CAST(sum(word_count) AS BIGINT) AS total FROM resolved GROUP BY ALL))""",
)
ARTIST_VOCABULARY = _with(
    3,
    """SELECT artist_code, count(DISTINCT song_code) AS songs, count(DISTINCT word_code) AS distinct_words,
       CAST(sum(word_count) AS BIGINT) AS total_words,
       CAST(sum(word_count) AS DOUBLE) / count(DISTINCT song_code) AS words_per_song
FROM resolved GROUP BY artist_code""",
)
GENRE_SONG_COUNTS = _with(
    3,
    """SELECT s.genre_code, count(*) AS songs,
       count(*) FILTER (WHERE s.song_code IN (SELECT song_code FROM fact)) AS with_lyrics
FROM songs s GROUP BY s.genre_code""",
)
AVG_OCCURRENCE_BY_GENRE = _with(
    3,
    """SELECT genre_code, word_code, count(*) AS songs, CAST(sum(word_count) AS BIGINT) AS total,
       CAST(sum(word_count) AS DOUBLE) / count(*) AS avg_count
FROM resolved WHERE word_code IN ('friend', 'enemi') GROUP BY ALL""",
)
AVG_OCCURRENCE_ZERO_FILLED = _with(
    3,
    """SELECT g.genre_code, w.word_code, g.genre_songs,
       CAST(coalesce(t.total, 0) AS BIGINT) AS total, CAST(coalesce(t.total, 0) AS DOUBLE) / g.genre_songs AS avg_count
FROM (SELECT genre_code, count(DISTINCT song_code) AS genre_songs FROM resolved GROUP BY 1) g
CROSS JOIN (VALUES ('friend'), ('enemi')) w(word_code)
LEFT JOIN (SELECT genre_code, word_code, sum(word_count) AS total FROM resolved GROUP BY ALL) t
  ON t.genre_code = g.genre_code AND t.word_code = w.word_code""",
)
RANK_GENRES_FOR_FRIEND = _with(
    3,
    """SELECT CAST(row_number() OVER (ORDER BY avg_count DESC, genre_code) AS BIGINT) AS rank, genre_code, songs, avg_count
FROM (SELECT genre_code, count(*) AS songs, CAST(sum(word_count) AS DOUBLE) / count(*) AS avg_count
      FROM resolved WHERE word_code = 'friend' GROUP BY 1)""",
)
CURRENT_SONG_VERSIONS = "WITH " + _staged(3).lstrip() + f"""
SELECT {', '.join(_SONG_COLS)}, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY msd_track_id
      ORDER BY batch_id DESC, {_upper('msd_artist_name')}, msd_title, mxm_track_id, mxm_artist_name, mxm_title) AS rn
  FROM stg_songs) WHERE rn = 1"""
SONGS_AS_OF = "WITH " + _staged(3).lstrip() + f"""
SELECT msd_track_id, msd_artist_name, msd_title, batch_id FROM (
  SELECT *, row_number() OVER (PARTITION BY msd_track_id
      ORDER BY batch_id DESC, {_upper('msd_artist_name')}, msd_title, mxm_track_id, mxm_artist_name, mxm_title) AS rn
  FROM stg_songs WHERE insert_dt <= TIMESTAMP '2026-03-04 00:00:00') WHERE rn = 1"""
VALIDATE_LYRIC_COUNTS = f"""
SELECT count AS count_text,
       CASE WHEN regexp_full_match(trim(count, ' ' || chr(9)), '[+-]?[0-9]+') THEN 'valid'
            WHEN regexp_full_match(trim(count, ' ' || chr(9)), '[+-]?[0-9]+\\.[0-9]+') THEN 'rounded'
            ELSE 'invalid' END AS status,
       {_count_value("trim(count, ' ' || chr(9))")} AS value,
       count(*) AS n
FROM lyric_feed GROUP BY count"""
EVENT_LATEST_VERSION = """
SELECT user_id, event_id, ts FROM (
  SELECT user_id, event_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1"""
EVENT_HISTORY_INTERVALS = """
WITH e AS (SELECT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
SELECT e.event_id, e.user_id, e.ts AS valid_from,
       (SELECT min(f.ts) FROM e f WHERE f.user_id = e.user_id AND f.ts > e.ts) AS valid_to,
       (SELECT min(f.ts) FROM e f WHERE f.user_id = e.user_id AND f.ts > e.ts) IS NULL AS is_current
FROM e"""
ORPHAN_ORDERS = """
SELECT o_orderkey, o_custkey FROM orders
WHERE o_custkey IS NOT NULL AND o_custkey NOT IN (SELECT c_custkey FROM customer WHERE c_custkey IS NOT NULL)"""

QUERIES: dict[str, str] = {
    "stage_songs": STAGED_SONGS,
    "stage_genres": STAGED_GENRES,
    "stage_words": STAGED_WORDS,
    "stage_lyrics": STAGED_LYRICS,
    "history_delta_since": LYRICS_DELTA_AFTER_2,
    "refresh_fact": FACT_AFTER_3,
    "resolved_fact_view": RESOLVED_FACT_AFTER_3,
    "normalize_lyrics": LYRIC_BRIDGE_CODES,
    "top_words": TOP_WORDS,
    "word_totals_by_genre": WORD_TOTALS_BY_GENRE,
    "word_totals_by_artist": WORD_TOTALS_BY_ARTIST,
    "top_words_per_genre": TOP_WORDS_PER_GENRE,
    "genre_word_share": GENRE_WORD_SHARE,
    "artist_vocabulary": ARTIST_VOCABULARY,
    "genre_song_counts": GENRE_SONG_COUNTS,
    "avg_occurrence_by_genre": AVG_OCCURRENCE_BY_GENRE,
    "avg_occurrence_zero_filled": AVG_OCCURRENCE_ZERO_FILLED,
    "rank_genres_for_word": RANK_GENRES_FOR_FRIEND,
    "current_song_versions": CURRENT_SONG_VERSIONS,
    "songs_as_of": SONGS_AS_OF,
    "validate_lyric_counts": VALIDATE_LYRIC_COUNTS,
    "event_latest_version": EVENT_LATEST_VERSION,
    "event_history_intervals": EVENT_HISTORY_INTERVALS,
    "orphan_orders": ORPHAN_ORDERS,
}
