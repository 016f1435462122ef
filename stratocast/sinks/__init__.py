"""Writers: topics (Kafka or file topics) and partitioned tables, batch and streaming."""

from stratocast.sinks.tables import append_table, archive_stream, replace_table
from stratocast.sinks.topics import publish, publish_stream

__all__ = ["append_table", "archive_stream", "replace_table", "publish", "publish_stream"]
