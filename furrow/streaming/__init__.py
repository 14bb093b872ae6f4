"""Structured Streaming over the offer archive."""

from furrow.streaming.archive import archive_totals, offer_archive_stream, run_archive_stream, start_archive_stream

__all__ = ["archive_totals", "offer_archive_stream", "run_archive_stream", "start_archive_stream"]
