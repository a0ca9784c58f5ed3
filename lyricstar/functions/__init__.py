"""Column expressions shared by the warehouse stages."""

from lyricstar.functions.text import (
    clean_text,
    count_status,
    count_value,
    epoch_micros,
    is_too_long,
    upper_code,
    MAX_TEXT_LENGTH,
)

__all__ = [
    "clean_text",
    "count_status",
    "count_value",
    "epoch_micros",
    "is_too_long",
    "upper_code",
    "MAX_TEXT_LENGTH",
]
