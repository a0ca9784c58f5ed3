"""Unpacking zipped feed files on the executors.

A feed archive must hold exactly one member; anything else is an error named
after the archive.  Archives are scanned with the ``binaryFile`` source, one row
per archive, so archives are opened in parallel across tasks.  A zip cannot be
split, so each task streams its member's lines out in bounded chunks and the
result is repartitioned for downstream stages.  This is the only place where
Python runs per record: decompression has no built-in Spark expression.
"""

from __future__ import annotations

import sys

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lyricstar.sources.text_files import qualified

# Functions here run in Python workers; ship them by value so executors need
# no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZIP_LINES_SCHEMA = "archive string, line_no bigint, line string, error string"
_CHUNK_LINES = 50_000


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = [i for i in zf.infolist() if not i.is_dir()]
                    if len(members) != 1:
                        yield pd.DataFrame(
                            {"archive": [archive], "line_no": [None], "line": [None],
                             "error": [f"{archive}: expected one member, found {len(members)}"]}
                        )
                        continue
                    with zf.open(members[0]) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8", newline="\n")
                        yield from _chunks(archive, text)
            except zipfile.BadZipFile as exc:
                yield pd.DataFrame(
                    {"archive": [archive], "line_no": [None], "line": [None],
                     "error": [f"{archive}: {exc}"]}
                )


def _chunks(archive: str, text: io.TextIOWrapper) -> Iterator[pd.DataFrame]:
    buf: list[str] = []
    start = 1
    raw = ""
    for raw in text:
        buf.append(raw[:-1] if raw.endswith("\n") else raw)
        if len(buf) >= _CHUNK_LINES:
            yield _frame(archive, start, buf)
            start += len(buf)
            buf = []
    if raw.endswith("\n"):  # the last line is blank
        buf.append("")
    if buf:
        yield _frame(archive, start, buf)


def _frame(archive: str, start: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "archive": archive,
            "line_no": range(start, start + len(lines)),
            "line": lines,
            "error": None,
        }
    )


def read_zip_lines(spark: SparkSession, root: str, glob: str = "*.zip") -> DataFrame:
    """Numbered lines of every single-member archive under ``root``.

    Output: ``archive, line_no, line, error``; ``archive`` is the archive's path
    relative to ``root`` without its '.zip' suffix.  An archive with zero or
    several members yields one row with ``error`` set and no lines.
    """
    base = qualified(spark, root) + "/"
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.regexp_replace(F.expr(f"substring(path, {len(base) + 1})"), r"\.zip$", "").alias("archive"),
            "content",
        )
    )
    # One archive per task: each task holds one archive's bytes at a time.
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = files.repartition(n, "archive")
    return spread.mapInPandas(_unpack, ZIP_LINES_SCHEMA).repartition(n)


def zip_errors(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("error").isNotNull()).select("archive", "error")
