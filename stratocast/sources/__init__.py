"""Readers: message topics (a Kafka topic or a folder of topic-record files) and
partitioned tables read by their root with a declared schema."""

from stratocast.sources.tables import read_table
from stratocast.sources.topics import KafkaTopic, read_topic, read_topic_stream

__all__ = ["KafkaTopic", "read_table", "read_topic", "read_topic_stream"]
