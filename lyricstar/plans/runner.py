"""Running load batches through every warehouse layer, in order, exactly once.

``run_batch`` is the incremental refresh of one snapshot: load raw tables,
stage histories, normalize, refresh dimensions, refresh the fact, then write
the batch's ``load_log`` partition, which marks it finished.  A finished batch
is never applied again; an unfinished one (a crash between two writes) is undone
and rerun from the start, and overwrites only its own directories.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.plans import stages
from lyricstar.plans.storage import Warehouse
from lyricstar.schemas import (
    HISTORY_TABLES,
    LAYERS,
    SEEDED_TABLES,
    UNKNOWN_CODE,
    UNKNOWN_ID,
    schema_of,
)
from lyricstar.sources.canonical_csv import read_canonical_csv, write_canonical_csv
from lyricstar.sources.feeds import (
    FEED_COLUMNS,
    RAW_LINES_TABLE,
    BatchInput,
    LoadBatch,
    batch_from_tables,
    load_batches,
    read_table,
)
from lyricstar.sources.raw_lines import DEFAULT_SPECS, convert_lines, fields_to_rows, usable_specs


class BatchInterrupted(RuntimeError):
    """Raised when a run is told to stop part-way through a batch."""


def _unknown_row(table: str) -> tuple:
    if table in ("t_songs",):
        return (UNKNOWN_ID, UNKNOWN_ID, UNKNOWN_ID, UNKNOWN_CODE, UNKNOWN_CODE)
    return (UNKNOWN_ID, UNKNOWN_CODE, UNKNOWN_CODE)


def init_warehouse(wh: Warehouse) -> DataFrame:
    """Create the 18 typed tables (and working tables) and seed the unknown members.

    Everything is written as batch 0, so running it twice gives the same tables.
    Returns ``(layer, table_name, rows)`` after seeding.
    """
    spark = wh.spark
    wh.open_batch = 0
    for table in SEEDED_TABLES:
        wh.write_batch(spark.createDataFrame([_unknown_row(table)], schema_of(table)), table, 0)
    for table in ("t_lyrics", "fct_lyrics_word_counts", "t_lyric_orphans"):
        wh.write_batch(wh.empty(table), table, 0)
    for table in HISTORY_TABLES:
        if table != "load_log":
            wh.write_batch(wh.empty(table), table, 0)
    for table in ("src_songs", "src_lyrics", "src_words", "src_genres", "src_rejects"):
        wh.replace(wh.empty(table), table)
    rows = []
    for layer, tables in LAYERS.items():
        for table in tables:
            if table.startswith("src_"):
                df = wh.current(table)
            elif table.startswith("stg_"):
                df = wh.history(table)
            else:
                df = wh.snapshot(table, 0)
            rows.append((layer, table, df.count()))
    out = spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
    log = spark.createDataFrame(
        [(t, int(n), 0, 0, 0, f"{t}: created with {n} rows") for _, t, n in rows],
        schema_of("load_log"),
    )
    wh.write_batch(log, "load_log", 0)
    wh.open_batch = None
    return out


def ensure_initialized(wh: Warehouse) -> None:
    if 0 not in wh.batches("load_log"):
        init_warehouse(wh)


# batch inputs ---------------------------------------------------------------------

def raw_lines_for_batch(spark: SparkSession, data_dir: str, batch_id: int) -> DataFrame:
    return read_table(spark, data_dir, RAW_LINES_TABLE).where(F.col("batch_id") == F.lit(batch_id))


def convert_landed(lines: DataFrame, landing_csv: str, specs=DEFAULT_SPECS) -> dict[str, str]:
    """Convert raw lines to one canonical CSV folder per feed; returns feed -> folder."""
    keep, _ = usable_specs(specs)
    out = {}
    for spec in keep:
        path = f"{landing_csv}/{spec.name}"
        write_canonical_csv(fields_to_rows(convert_lines(lines, [spec]), spec), path)  # splits only this feed's lines
        out[spec.name] = path
    return out


def batch_input(
    spark: SparkSession, data_dir: str, batch: LoadBatch, work_root: str, specs=DEFAULT_SPECS
) -> BatchInput:
    """The batch's four feeds as text: rows from the feed tables, or raw lines converted.

    Feeds delivered only as raw files are converted to canonical CSV under
    ``work_root`` and read back with the warehouse's CSV dialect, as a landed
    file would be.
    """
    inp = batch_from_tables(spark, data_dir, batch)
    raw = [f[: -len("_raw")] for f in batch.feeds if f.endswith("_raw")]
    if raw:
        landing = f"{work_root}/landing_csv/batch_id={batch.batch_id}"
        folders = convert_landed(raw_lines_for_batch(spark, data_dir, batch.batch_id), landing, specs)
        for feed in raw:
            if feed in folders:
                schema = ", ".join(f"{c} string" for c in FEED_COLUMNS[feed])
                inp.feeds[feed] = read_canonical_csv(spark, folders[feed], schema)
    return inp


# running --------------------------------------------------------------------------

def run_batch(
    wh: Warehouse,
    inp: BatchInput,
    stop_after: str | None = None,
    strict_load: bool = False,
    history_only: bool = False,
    take_back: bool = False,
) -> str:
    """Carry one batch through every layer; returns 'applied' or 'already_applied'.

    ``stop_after`` stops the batch as a crash there would: 'normalize' after the
    history and entity tables are written, 'dimensions' after the dimensions,
    before the fact.  With ``history_only`` the batch is loaded and staged only.
    With ``take_back``, a value that returns to an earlier one replaces the newer
    one; otherwise history knows it already and the newer one stays.

    Until the batch is finished, other readers of the warehouse see the state
    before it, and so does ``wh`` itself if the batch fails.
    """
    b = inp.batch_id
    ensure_initialized(wh)
    if wh.is_finished(b):
        return "already_applied"
    earlier = [x for x in wh.finished_batches() if x < b]
    expected = list(range(1, b))
    if earlier != expected:
        raise RuntimeError(f"batch {b} needs batches {expected} first; finished: {earlier}")
    wh.open_batch = b
    try:
        _apply(wh, inp, stop_after, strict_load, history_only, take_back)
    finally:
        wh.open_batch = None
    return "applied"


def _apply(
    wh: Warehouse, inp: BatchInput, stop_after: str | None, strict_load: bool, history_only: bool, take_back: bool
) -> None:
    b = inp.batch_id
    wh.undo_batch(b)
    metrics = stages.Metrics()
    stages.load_raw(wh, inp, strict=strict_load, metrics=metrics)
    staged = stages.stage(wh, inp, metrics=metrics, take_back=take_back)
    pending = sum(ins for ins, _ in staged.values())
    if history_only:
        write_log(wh, b, metrics)
        return
    words = artists = genres = songs = lyrics = None
    if pending > 0:
        entities = stages.run_parallel(
            {
                "words": lambda: stages.normalize_words(wh, b, metrics),
                "artists": lambda: stages.normalize_artists(wh, b, metrics),
                "genres": lambda: stages.normalize_genres(wh, b, metrics),
            }
        )
        words, artists, genres = entities["words"], entities["artists"], entities["genres"]
        songs = stages.normalize_songs(wh, b, metrics)
        lyrics = stages.normalize_lyrics(wh, b, metrics)
    if stop_after == "normalize":
        raise BatchInterrupted(f"batch {b} stopped after normalization")
    stages.run_parallel(
        {
            dim: (lambda d=dim, c=change: stages.refresh_dimension(wh, b, d, c, metrics))
            for dim, change in (
                ("dim_words", words), ("dim_artists", artists), ("dim_genres", genres), ("dim_songs", songs)
            )
        }
    )
    if stop_after == "dimensions":
        raise BatchInterrupted(f"batch {b} stopped after its dimensions")
    stages.refresh_fact(wh, b, songs, lyrics, metrics)
    write_log(wh, b, metrics)


def write_log(wh: Warehouse, b: int, metrics: stages.Metrics) -> DataFrame:
    """Write the batch's per-table row counts with a log message; marks the batch finished."""
    rows = [(t, *v) for t, v in sorted(metrics.rows.items())]
    df = wh.spark.createDataFrame(
        rows, "table_name string, inserted bigint, updated bigint, deleted bigint, rejected bigint"
    ).withColumn(
        "message",
        F.format_string(
            "%s: %d rows inserted, %d updated, %d deleted, %d rejected",
            "table_name", "inserted", "updated", "deleted", "rejected",
        ),
    )
    return wh.write_batch(df, "load_log", b)


def run_batches(
    spark: SparkSession,
    data_dir: str,
    root: str,
    upto: int | None = None,
    work_root: str | None = None,
    take_back: bool = False,
) -> Warehouse:
    """Apply every load batch up to ``upto`` that is not applied yet, in order."""
    wh = Warehouse(spark, root)
    ensure_initialized(wh)
    for batch in load_batches(spark, data_dir):
        if upto is not None and batch.batch_id > upto:
            break
        if wh.is_finished(batch.batch_id):
            continue
        inp = batch_input(spark, data_dir, batch, work_root or f"{root}/_landing")
        run_batch(wh, inp, take_back=take_back)
    return wh


def withdraw_batch(
    wh: Warehouse, batch_id: int, deliveries: Iterable[BatchInput], root: str, take_back: bool = False
) -> Warehouse:
    """The warehouse as if ``batch_id`` had never landed, as a branch of ``wh`` under ``root``.

    Batches before it are shared, not copied. The later ones are applied again from
    their ``deliveries``, so what only the withdrawn batch brought is gone from
    every layer, and what it had replaced is back. Codes keep the ids that they
    had in ``wh``. That stays as it is: readers move over once the branch is
    complete. An interrupted call goes on where it stopped, and a repeated one
    changes nothing.
    """
    if not wh.is_finished(batch_id):
        raise ValueError(f"batch {batch_id} isn't in the warehouse")
    branch = wh.branch(root, batch_id - 1)
    again = {inp.batch_id: inp for inp in deliveries if inp.batch_id > batch_id}
    missing = {b for b in wh.finished_batches() if b > batch_id} - set(again)
    if missing:
        raise ValueError(f"batches {sorted(missing)} came later and have to be delivered again")
    again[batch_id] = BatchInput(batch_id, datetime.now())  # nothing was delivered
    for b in sorted(again):
        run_batch(branch, again[b], take_back=take_back)
    return branch
