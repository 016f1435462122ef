"""Anomaly episodes: consecutive readings of a city that report the same anomaly, as one event.

A city's readings form one series without an end, which no task should hold alone. The series are
therefore cut into pieces wherever a range partition ends. ``runs`` finds the runs of each piece,
and ``join_runs`` joins those that meet at a cut. Only the first and last run of a piece can
meet another, so a city brings two rows per piece to the join, however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratocast.operators.anomalies import attach_baseline, classify

CITY = ("country", "city")
ORDER = ("event_time", "msg_time", "msg_offset")


def reported_variables(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """The series of every city: readings with a name and an event time, with the ``variable`` that
    the anomaly report gives for them (NULL if none) and ``gap``, how far the observed value is
    from the expected one."""
    named = readings.where(F.col("country").isNotNull() & F.col("city").isNotNull() & F.col("event_time").isNotNull())
    variable = F.when(F.col("is_anomaly"), F.col("anomaly_type"))
    gap = (F.when(variable == "temperature", F.abs(F.col("temperature") - F.col("temp_mean")))
           .when(variable == "wind", F.abs(F.col("windspeed") - F.col("wind_mean"))))
    return classify(attach_baseline(named, baseline)).select(*CITY, *ORDER, variable.alias("variable"), gap.alias("gap"))


def cut_series(series: DataFrame, pieces: int | None = None) -> DataFrame:
    """``series`` range-partitioned by city and time, with the ``piece`` each row came to: rows of
    one piece follow each other without a row of another between them. Without a number of
    ``pieces``, adaptive execution sizes them. Store the result before using it, since the pieces
    may be cut elsewhere when it is computed again."""
    keys = (*CITY, *ORDER)
    cut = series.repartitionByRange(pieces, *keys) if pieces else series.repartitionByRange(*keys)
    return cut.withColumn("piece", F.spark_partition_id())


def runs(cut: DataFrame) -> DataFrame:
    """Longest runs of readings with the same variable within each piece, those without one
    included, as ``edge`` (the piece's first or last run of the city) or not."""
    series = Window.partitionBy("piece", *CITY)
    ordered = series.orderBy(*ORDER)
    begins = F.when(F.col("variable").eqNullSafe(F.lag("variable").over(ordered)) & (F.row_number().over(ordered) > 1), 0).otherwise(1)
    found = (cut.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(ordered))
             .withColumn("_last", F.sum("_begins").over(series)))
    return found.groupBy("piece", *CITY, "_run", "_last").agg(
        F.first("variable").alias("variable"), F.min(F.struct(*ORDER)).alias("first"), F.max("event_time").alias("end_time"),
        F.count("*").alias("readings"), F.max("gap").alias("largest_gap"),
    ).withColumn("edge", F.col("_run").isin(1) | (F.col("_run") == F.col("_last"))).drop("_run", "_last")


def join_runs(found: DataFrame) -> DataFrame:
    """One row per episode from the stored ``runs``: its first reading's offset, city, variable,
    first and last event time, number of readings and largest gap."""
    # Two edge runs meet if they lie in different pieces: within one, others lie between them.
    ordered = Window.partitionBy(*CITY).orderBy("first")
    meets = (F.lag("piece").over(ordered) != F.col("piece")) & F.col("variable").eqNullSafe(F.lag("variable").over(ordered))
    edges = (found.where("edge").withColumn("_begins", F.when(meets, 0).otherwise(1))
             .withColumn("_run", F.sum("_begins").over(ordered)))
    joined = edges.groupBy(*CITY, "_run").agg(
        F.first("variable").alias("variable"), F.min("first").alias("first"), F.max("end_time").alias("end_time"),
        F.sum("readings").alias("readings"), F.max("largest_gap").alias("largest_gap"))
    return (found.where("not edge").unionByName(joined, allowMissingColumns=True).where(F.col("variable").isNotNull())
            .select(F.col("first.msg_offset").alias("first_offset"), *CITY, "variable",
                    F.col("first.event_time").alias("start_time"), "end_time", "readings", "largest_gap"))
