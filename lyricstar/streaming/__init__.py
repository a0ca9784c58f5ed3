"""Structured Streaming drivers: apply load batches as their snapshots land."""

from lyricstar.streaming.snapshots import (
    run_marker_stream,
    streaming_refresh,
    streaming_stage_lyrics,
    streaming_word_totals,
    update_word_totals,
)

__all__ = [
    "run_marker_stream",
    "streaming_refresh",
    "streaming_stage_lyrics",
    "streaming_word_totals",
    "update_word_totals",
]
