"""Structured Streaming jobs: the file log and the typed complaint table."""

from regrank.streaming.complaint_silver import start_complaint_stream
from regrank.streaming.file_ingest import start_file_log_stream

__all__ = ["start_complaint_stream", "start_file_log_stream"]
