"""The four lyric feeds as delivered: one table per feed, one load batch per snapshot.

Every feed arrives as numbered load batches, each a full snapshot of the feed.
``load_batches`` says when each batch landed and in which form each feed came:
as converted rows (``songs``) or only as raw text lines (``songs_raw``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.schemas import SONG_COLUMNS

FEEDS = ("songs", "genres", "stems", "lyrics")
FEED_TABLES = {
    "songs": "song_feed",
    "genres": "genre_feed",
    "stems": "stem_feed",
    "lyrics": "lyric_feed",
}
FEED_COLUMNS = {
    "songs": SONG_COLUMNS,
    "genres": ["track_id", "genre"],
    "stems": ["stemmed", "unstemmed"],
    "lyrics": ["track_id", "word", "count"],
}
RAW_LINES_TABLE = "feed_lines"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """All batches of one feed: ``batch_id`` plus the feed's text columns."""
    return read_table(spark, data_dir, FEED_TABLES[feed]).select("batch_id", *FEED_COLUMNS[feed])


@dataclass(frozen=True)
class LoadBatch:
    batch_id: int
    snapshot_at: datetime
    loaded_at: datetime
    feeds: tuple[str, ...]


def load_batches(spark: SparkSession, data_dir: str) -> list[LoadBatch]:
    """The load batches in order (one row per batch; a handful of rows)."""
    table = read_table(spark, data_dir, "load_batches").orderBy("batch_id")
    # Wall-clock times of the session; a timestamp would arrive in this machine's time zone.
    times = {c: F.col(c).cast("timestamp_ntz") for c in ("snapshot_at", "loaded_at")}
    rows = table.withColumns(times).collect()
    return [
        LoadBatch(int(r.batch_id), r.snapshot_at, r.loaded_at, tuple(r.feeds or ())) for r in rows
    ]


@dataclass
class BatchInput:
    """One load batch's snapshot of the four feeds, as text columns.

    A feed that the batch did not deliver is ``None`` and is left untouched.
    """

    batch_id: int
    loaded_at: datetime
    feeds: dict[str, DataFrame | None] = field(default_factory=dict)

    def feed(self, name: str) -> DataFrame | None:
        return self.feeds.get(name)


def batch_from_tables(spark: SparkSession, data_dir: str, batch: LoadBatch) -> BatchInput:
    """Feeds a batch delivered as converted rows, read from the feed tables."""
    feeds: dict[str, DataFrame | None] = {}
    for feed in FEEDS:
        if feed in batch.feeds:
            feeds[feed] = (
                read_feed(spark, data_dir, feed)
                .where(F.col("batch_id") == F.lit(batch.batch_id))
                .select(*FEED_COLUMNS[feed])
            )
    return BatchInput(batch.batch_id, batch.loaded_at, feeds)
