"""The canonical CSV dialect shared by the converter and the raw loader.

UTF-8, comma-separated, one header line, values quoted with '"', backslash as
escape and ``\\N`` for null.  Writing quotes every value and keeps surrounding
spaces; reading trims unquoted whitespace, so a quoted value keeps its spaces,
and an unquoted ``\\N`` or empty field is null while a quoted empty field is an
empty string.  Values may hold line breaks.  One dialect is used both ways so a round
trip is exact (a value that is literally ``\\N`` reads back as null).

A file whose values may hold line breaks is read by one task, so files are
written with at most FILE_ROWS rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

NULL_MARKER = "\\N"
FILE_ROWS = 1_000_000

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
    "header": "true",
}


def write_canonical_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as canonical CSV, replacing the previous copy of the folder."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("quoteAll", "true")
        .option("escapeQuotes", "true")
        .option("charToEscapeQuoteEscaping", "\\")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_canonical_csv(
    spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST",
    corrupt_column: str | None = None,
) -> DataFrame:
    """Read canonical CSV with an explicit all-text schema.

    ``mode`` is 'FAILFAST' (a malformed row aborts the load) or 'PERMISSIVE'
    with ``corrupt_column`` added to the schema to divert malformed rows.
    """
    reader = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("charToEscapeQuoteEscaping", "\\")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", mode)
        .option("enforceSchema", "false")
    )
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.schema(schema).csv(path)
