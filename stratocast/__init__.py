"""stratocast: weather and climate analytics as composable Spark DataFrame operators.

The package turns raw weather topic records and provider responses into graded live
readings, sliding-window statistics, monthly climate profiles, climate records and
anomaly reports. Every operator takes and returns DataFrames (or Columns), so the same
code serves batch tables and Structured Streaming queries.

Layout:

* ``functions``  column expressions: time parsing, alert bands, anomaly rules, JSON encoding
* ``operators``  DataFrame -> DataFrame steps: decoding, grading, profiles, anomalies,
  windows, records, feeds, ingest shaping, data-quality reports
* ``sources``    readers for topics (Kafka or file topics) and partitioned tables
* ``sinks``      writers for topics and partitioned tables
* ``plans``      batch jobs that read the tables under a root folder and compose operators
* ``streaming``  streaming jobs (grading, window state, archives, anomaly fan-out)
"""

__version__ = "0.1.0"
