"""Readers and writers: Parquet tables, trace XML, message topics."""

from zoneflow.sources.messages import publish_messages, read_messages, stream_messages
from zoneflow.sources.tables import read_table, stream_table, table_path
from zoneflow.sources.traces import read_trace_step_times, read_trace_xml, unnest_steps

__all__ = [
    "publish_messages", "read_messages", "stream_messages",
    "read_table", "stream_table", "table_path",
    "read_trace_step_times", "read_trace_xml", "unnest_steps",
]
