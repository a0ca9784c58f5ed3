"""Loading a warehouse from a landing folder, as a daily refresh finds it.

The folder holds one folder per delivery, ``batch_id=N``. A feed arrives there
as canonical CSV (``songs.csv``, ``genres.csv``, ``stems.csv``,
``lyrics.csv``, each a file or a folder of files), or as raw text files that a
``FeedSpec`` describes, plain or in archives of one member each.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.plans.runner import convert_landed, run_batch
from lyricstar.plans.storage import Warehouse, list_dir, path_exists
from lyricstar.sources.canonical_csv import read_canonical_csv
from lyricstar.sources.feeds import FEED_COLUMNS, FEEDS, BatchInput
from lyricstar.sources.raw_lines import DEFAULT_SPECS, FeedSpec, usable_specs
from lyricstar.sources.text_files import read_numbered_lines
from lyricstar.sources.zip_archives import read_zip_lines, zip_errors

_DELIVERY = re.compile(r"batch_id=(\d+)")


class BadArchive(ValueError):
    """A landed archive that doesn't hold exactly one member."""


def landed_lines(spark: SparkSession, folder: str, spec: FeedSpec, work: str) -> DataFrame:
    """(file_name, line_no, line) of a feed's raw files in ``folder``, plain and zipped alike.

    Archives can't be read in parts, so they are unpacked once, to ``work``.
    """
    path = f"{work}/unpacked/{spec.name}"
    read_zip_lines(spark, folder, spec.pattern + ".zip").write.mode("overwrite").parquet(path)
    unpacked = spark.read.parquet(path)
    errors = [r.error for r in zip_errors(unpacked).limit(20).collect()]
    if errors:
        raise BadArchive("; ".join(errors))
    return read_numbered_lines(spark, folder, spec.pattern).unionByName(
        unpacked.select(F.col("archive").alias("file_name"), "line_no", "line")
    )


def landed_batch(
    spark: SparkSession, folder: str, batch_id: int, work: str, specs: Sequence[FeedSpec] = DEFAULT_SPECS
) -> BatchInput:
    """The feeds that one delivery folder holds. A feed with neither CSV nor raw files is not delivered.

    Raw files are converted to canonical CSV under ``work``; lines of the
    wrong shape are left out. The newest file's time is the load time.
    """
    feeds: dict[str, DataFrame | None] = {}
    for feed in FEEDS:
        if path_exists(spark, f"{folder}/{feed}.csv"):
            columns = ", ".join(f"{c} string" for c in FEED_COLUMNS[feed])
            feeds[feed] = read_canonical_csv(spark, f"{folder}/{feed}.csv", columns)
    for spec in usable_specs(specs)[0]:
        lines = landed_lines(spark, folder, spec, work)
        if spec.name not in feeds and not lines.isEmpty():
            converted = convert_landed(lines, f"{work}/converted", [spec])
            columns = ", ".join(f"{c} string" for c in spec.columns)
            feeds[spec.name] = read_canonical_csv(spark, converted[spec.name], columns)
    newest = max((modified for _, _, _, modified in list_dir(spark, folder)), default=0)
    return BatchInput(batch_id, datetime.fromtimestamp(newest / 1000, timezone.utc).replace(tzinfo=None), feeds)


def load_landing_folder(
    spark: SparkSession, landing: str, root: str, specs: Sequence[FeedSpec] = DEFAULT_SPECS
) -> Warehouse:
    """Apply every delivery in ``landing`` that the warehouse at ``root`` doesn't have yet, in order."""
    wh = Warehouse(spark, root)
    found = (_DELIVERY.fullmatch(name) for name, is_dir, _, _ in list_dir(spark, landing) if is_dir)
    for batch_id in sorted(int(m[1]) for m in found if m):
        if not wh.is_finished(batch_id):
            folder, work = f"{landing}/batch_id={batch_id}", f"{root}/_landing/batch_id={batch_id}"
            run_batch(wh, landed_batch(spark, folder, batch_id, work, specs))
    return wh
