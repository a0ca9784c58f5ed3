"""Converting raw feed files (numbered text lines) into canonical rows.

Each landed file belongs to one feed, chosen by its name.  A feed spec gives
the separator, the number of preamble lines to skip and the field names.  Lines
are split on the exact separator (no quoting: commas and quotes are ordinary
characters); a line with the wrong number of fields is set aside as
'rejected'.  Everything is a built-in expression over the lines DataFrame, so
the conversion is distributed over lines, not files.
"""

from __future__ import annotations

import fnmatch
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lyricstar.schemas import SONG_COLUMNS


@dataclass(frozen=True)
class FeedSpec:
    """How one feed's raw files are laid out."""

    name: str
    pattern: str  # glob on the file's base name
    sep: str
    skip_lines: int
    columns: tuple[str, ...]
    format: str = "csv"  # target format; only csv is converted
    header: bool = False  # whether a line of field names follows the preamble


# The three raw feeds: file name pattern, separator, preamble length and fields.
DEFAULT_SPECS: tuple[FeedSpec, ...] = (
    FeedSpec("songs", "song_matches.*.txt", "<SEP>", 18, tuple(SONG_COLUMNS)),
    FeedSpec("genres", "genres.*.cls", "\t", 7, ("track_id", "genre")),
    FeedSpec("stems", "stem_mapping.txt", "<SEP>", 0, ("stemmed", "unstemmed")),
)


def usable_specs(specs) -> tuple[list[FeedSpec], list[tuple[str, str]]]:
    """Specs to convert, and (name, reason) for those skipped.

    A repeated feed name keeps its first spec; a spec whose format is not csv
    is skipped.  Both are reported rather than silently dropped.
    """
    seen: set[str] = set()
    keep: list[FeedSpec] = []
    skipped: list[tuple[str, str]] = []
    for spec in specs:
        if spec.name in seen:
            skipped.append((spec.name, "repeated_name"))
        elif spec.format != "csv":
            skipped.append((spec.name, f"format_{spec.format}"))
        else:
            seen.add(spec.name)
            keep.append(spec)
    return keep, skipped


def _base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def _spec_case(specs: list[FeedSpec], base: Column, attr) -> Column:
    expr = None
    for spec in specs:
        cond = base.rlike("^" + fnmatch.translate(spec.pattern).replace("\\Z", "$"))
        value = F.lit(attr(spec))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def convert_lines(lines: DataFrame, specs=DEFAULT_SPECS) -> DataFrame:
    """Canonical rows from raw lines ``(file_name, line_no, line)``.

    Output: ``file_name, line_no, feed, fields, status``, one row per data line.
    One trailing carriage return is stripped, lines inside the preamble or left
    empty give no row, and lines after the preamble are data even when they
    start with '#'.  Empty fields are null; fields are otherwise verbatim.
    """
    keep, _ = usable_specs(specs)
    base = _base_name(F.col("file_name"))
    feed = _spec_case(keep, base, lambda s: s.name)
    skip = _spec_case(keep, base, lambda s: s.skip_lines + s.header)
    sep = _spec_case(keep, base, lambda s: "\\Q" + s.sep + "\\E")
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    staged = lines.select(
        "file_name", "line_no", feed.alias("feed"), skip.alias("_skip"), sep.alias("_sep"),
        text.alias("_text"),
    ).where(F.col("feed").isNotNull() & (F.col("line_no") > F.col("_skip")) & (F.col("_text") != ""))
    fields = F.transform(
        F.split(F.col("_text"), F.col("_sep"), -1), lambda x: F.nullif(x, F.lit(""))
    )
    return staged.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "feed",
        fields.alias("fields"),
    ).withColumn(
        "status",
        F.when(F.size("fields") == _width_of(keep), F.lit("ok")).otherwise(F.lit("rejected")),
    )


def _width_of(specs: list[FeedSpec]) -> Column:
    expr = None
    for spec in specs:
        cond = F.col("feed") == F.lit(spec.name)
        expr = F.when(cond, F.lit(len(spec.columns))) if expr is None else expr.when(
            cond, F.lit(len(spec.columns))
        )
    return expr


def fields_to_rows(converted: DataFrame, spec: FeedSpec) -> DataFrame:
    """The 'ok' rows of one feed with their fields as the spec's named columns."""
    ok = converted.where((F.col("feed") == F.lit(spec.name)) & (F.col("status") == F.lit("ok")))
    return ok.select(*[F.col("fields")[i].alias(c) for i, c in enumerate(spec.columns)])


def conversion_report(converted: DataFrame, specs=DEFAULT_SPECS) -> DataFrame:
    """Rows and rejects per converted file, plus skipped specs.

    Columns: ``file_name, feed, rows, rejected, status`` where status is
    'converted' or the reason a spec was skipped.
    """
    spark = converted.sparkSession
    per_file = converted.groupBy("file_name", "feed").agg(
        F.count_if(F.col("status") == F.lit("ok")).alias("rows"),
        F.count_if(F.col("status") == F.lit("rejected")).alias("rejected"),
    ).withColumn("status", F.lit("converted"))
    _, skipped = usable_specs(specs)
    if not skipped:
        return per_file
    extra = spark.createDataFrame(
        [(None, name, 0, 0, f"skipped_{reason}") for name, reason in skipped],
        "file_name string, feed string, rows bigint, rejected bigint, status string",
    )
    return per_file.unionByName(extra)
