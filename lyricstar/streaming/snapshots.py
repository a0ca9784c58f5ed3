"""Streaming over landed batch snapshots.

A loader drops one small JSON marker, ``{"batch_id": N}``, into a markers folder
when snapshot N has fully landed.  The stream reads the markers with the file
source, one marker per trigger (``maxFilesPerTrigger=1``), and ``foreachBatch``
applies that batch with the ordinary batch stages.  The stream's checkpoint
records which markers were consumed, so a restarted stream resumes after the
last one; a trigger replayed after a failure finds its batch already finished
(its ``load_log`` partition exists) and changes nothing.  The four feeds have
different schemas and staging depends on batch boundaries, so the stream
carries batch ids rather than feed rows; the rows are read per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.operators.merge import upsert
from lyricstar.plans.runner import run_batch
from lyricstar.plans.storage import Warehouse
from lyricstar.sources.feeds import BatchInput

MARKER_SCHEMA = "batch_id bigint"


def run_marker_stream(
    spark: SparkSession,
    markers_dir: str,
    checkpoint: str,
    apply: Callable[[int], object],
    name: str | None = None,
) -> None:
    """Consume every marker not yet consumed, one per trigger, then stop."""

    def handle(markers: DataFrame, epoch_id: int) -> None:
        # A trigger carries one marker file: a handful of rows at most.
        for row in markers.select("batch_id").distinct().orderBy("batch_id").collect():
            apply(int(row.batch_id))

    writer = (
        spark.readStream.schema(MARKER_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .json(markers_dir)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def streaming_refresh(
    spark: SparkSession,
    markers_dir: str,
    checkpoint: str,
    root: str,
    inputs: Callable[[int], BatchInput],
) -> Warehouse:
    """Apply each landed batch through every warehouse layer, exactly once."""
    wh = Warehouse(spark, root)
    run_marker_stream(spark, markers_dir, checkpoint, lambda b: run_batch(wh, inputs(b)))
    return wh


def streaming_stage_lyrics(
    spark: SparkSession,
    markers_dir: str,
    checkpoint: str,
    root: str,
    inputs: Callable[[int], BatchInput],
) -> Warehouse:
    """Stage each landed lyric snapshot into the lyrics history, exactly once."""
    wh = Warehouse(spark, root)

    def apply(b: int) -> None:
        inp = inputs(b)
        lyrics_only = BatchInput(inp.batch_id, inp.loaded_at, {"lyrics": inp.feed("lyrics")})
        run_batch(wh, lyrics_only, history_only=True)

    run_marker_stream(spark, markers_dir, checkpoint, apply)
    return wh


def update_word_totals(wh: Warehouse, b: int) -> DataFrame:
    """Fold batch ``b``'s staged lyric pairs into the running totals per stem.

    A pair staged in batch ``b`` takes the largest count staged for it there;
    the stem's total moves by the difference from the pair's previous count,
    so a changed count is counted once, at its current value.  Writes the new
    pair counts and the updated totals as batch ``b`` snapshots.
    """
    delta = wh.history("stg_lyrics").where(F.col("batch_id") == F.lit(b))
    pairs = delta.groupBy("track_id", "word").agg(F.max("count").alias("count"))
    prev_pairs = wh.snapshot("lyric_pair_counts", b - 1)
    moved = pairs.join(
        prev_pairs.select("track_id", "word", F.col("count").alias("_old")), ["track_id", "word"], "left"
    ).groupBy("word").agg(
        F.count_if(F.col("_old").isNull()).alias("_new_pairs"),
        F.sum(F.col("count") - F.coalesce("_old", F.lit(0))).alias("_diff"),
    )
    prev_totals = wh.snapshot("word_running_totals", b - 1)
    totals = prev_totals.join(moved, "word", "full_outer").select(
        "word",
        (F.coalesce("pairs", F.lit(0)) + F.coalesce("_new_pairs", F.lit(0))).cast("bigint").alias("pairs"),
        (F.coalesce("total", F.lit(0)) + F.coalesce("_diff", F.lit(0))).cast("bigint").alias("total"),
    )
    wh.write_batch(upsert(prev_pairs, pairs, ["track_id", "word"]), "lyric_pair_counts", b)
    return wh.write_batch(totals, "word_running_totals", b)


def streaming_word_totals(
    spark: SparkSession,
    markers_dir: str,
    checkpoint: str,
    root: str,
    inputs: Callable[[int], BatchInput],
) -> Warehouse:
    """Stage each landed lyric snapshot and keep running totals of current counts per stem."""
    wh = Warehouse(spark, root)

    def apply(b: int) -> None:
        if b in wh.batches("word_running_totals"):
            return
        inp = inputs(b)
        run_batch(wh, BatchInput(inp.batch_id, inp.loaded_at, {"lyrics": inp.feed("lyrics")}), history_only=True)
        update_word_totals(wh, b)

    run_marker_stream(spark, markers_dir, checkpoint, apply)
    return wh
