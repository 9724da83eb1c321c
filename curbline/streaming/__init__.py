"""Incremental versions of the reports over arriving files."""

from curbline.streaming.jobs import streaming_ceiling_counts, streaming_complaint_summary, streaming_segment_trend
from curbline.streaming.reports import (
    StreamRun,
    read_new_files,
    start_ceiling_counts,
    start_complaint_summary,
    start_segment_trend,
)

__all__ = [
    "StreamRun",
    "read_new_files",
    "start_ceiling_counts",
    "start_complaint_summary",
    "start_segment_trend",
    "streaming_ceiling_counts",
    "streaming_complaint_summary",
    "streaming_segment_trend",
]
