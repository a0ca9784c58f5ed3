"""Scalar column functions: text cleaning, natural-key case folding, count parsing.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse declares every text column as varchar(255).
MAX_TEXT_LENGTH = 255

# Characters removed from both ends of a feed value on load.
_TRIM_CHARS = " \t"

# A count is an optional sign and digits, optionally followed by a point and digits.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_COUNT_PATTERN = r"^[+-]?([0-9]+)(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs; empty text becomes null.

    Few values have anything to trim, and trimming takes much longer than a look at both ends.
    """
    text = _col(c).cast("string")
    ends = [end for char in _TRIM_CHARS for end in (text.startswith(char), text.endswith(char))]
    trimmed = F.when(reduce(or_, ends), F.btrim(text, F.lit(_TRIM_CHARS))).otherwise(text)
    return F.nullif(trimmed, F.lit(""))


def upper_code(c: Column | str) -> Column:
    """Case-insensitive natural key: full Unicode upper-casing ('ß' becomes 'SS')."""
    return F.upper(_col(c))


def is_too_long(c: Column | str) -> Column:
    """True when a value is longer than the declared column width, in code points."""
    return F.coalesce(F.length(_col(c)) > F.lit(MAX_TEXT_LENGTH), F.lit(False))


def epoch_micros(c: Column | str, zoneless: bool = True) -> Column:
    """Microseconds since 1970-01-01 as a bigint, an order-preserving numeric key.

    A zone-less timestamp is measured without any session time zone.
    """
    col = _col(c)
    if zoneless:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, col.cast("timestamp_ntz"))
    return F.unix_micros(col)


def count_status(text: Column | str) -> Column:
    """Classify count text (already trimmed) as 'valid', 'rounded' or 'invalid'.

    'valid' is an optional sign and digits; 'rounded' adds a point and digits.
    Exponents, thousands separators, words, null and empty text are 'invalid',
    as is a number too large for a bigint.
    """
    t = _col(text)
    return (
        F.when(_magnitude(t).isNull(), F.lit("invalid"))
        .when(t.rlike(_INTEGER_PATTERN), F.lit("valid"))
        .otherwise(F.lit("rounded"))
    )


def _magnitude(t: Column) -> Column:
    """The count without its sign, rounded half up; null if it is no count or doesn't fit a bigint."""
    whole = F.regexp_extract(t, _COUNT_PATTERN, 1).try_cast("bigint")
    return F.try_add(whole, t.rlike(r"\.[5-9]").cast("bigint"))


def count_value(text: Column | str) -> Column:
    """Typed value of count text (already trimmed), or null when it is invalid.

    Rounds half away from zero exactly: the magnitude is the integer part plus one
    when the first fractional digit is 5 or more, so '2.5' is 3 and '-2.5' is -3.
    Plain digits, as nearly all counts are, are cast without taking them apart.

    The expression is kept short: Java doesn't compile the code of a stage whose
    expressions are too long, and then every row takes several times as long.
    """
    t = _col(text)
    plain = t.try_cast("bigint")
    sign = F.when(t.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    return F.when((plain >= 0) & (plain.cast("string") == t), plain).otherwise(_magnitude(t) * sign)
