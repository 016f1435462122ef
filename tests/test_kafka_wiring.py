"""The Kafka endpoints are built up to Spark's data-source lookup. Without the Kafka
connector on the classpath that lookup fails with Spark's own message, which shows the
reader and writer options are assembled without errors of our own."""

import pytest

from stratocast.sinks.topics import publish
from stratocast.sources.topics import KafkaTopic, _from_kafka, read_topic, read_topic_stream

TOPIC = KafkaTopic("broker:9092", "weather_stream", {"kafka.security.protocol": "PLAINTEXT"})


def _kafka_missing(spark) -> bool:
    try:
        spark.read.format("kafka").option("kafka.bootstrap.servers", "x:1").option("subscribe", "t").load()
    except Exception as err:
        return "kafka" in str(err).lower()
    return False


def test_kafka_reader_and_writer_reach_the_data_source(spark):
    if not _kafka_missing(spark):
        pytest.skip("a Kafka connector is installed; this checks the path without one")
    for build in (lambda: read_topic(spark, TOPIC), lambda: read_topic_stream(spark, TOPIC),
                  lambda: publish(spark.createDataFrame([("k", "v")], "key string, value string"), TOPIC, key="key")):
        with pytest.raises(Exception, match="(?i)kafka"):
            build()


def test_equal_offsets_of_two_partitions_stay_apart(spark):
    records = spark.sql("""SELECT * FROM VALUES (0, 7L, 'a'), (1, 7L, 'b'), (1, 8L, 'c') AS t(partition, offset, value)""")
    read = _from_kafka(records.selectExpr("*", "timestamp'2024-01-01' AS timestamp", "'k' AS key")).orderBy("msg_offset")
    assert [(r.value, r.msg_partition) for r in read.collect()] == [("a", 0), ("b", 1), ("c", 1)]
    assert read.select("msg_offset").distinct().count() == 3 and read.first().msg_offset == 7
