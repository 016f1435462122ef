"""The history-side jobs as separate stages, each reading what the previous one
wrote: load the history topic into a partitioned table, build the monthly profile
table from it, validate and enrich the profile into the enriched table, and publish
the climate records. Each stage takes its source and destination as parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.config import Plausibility
from stratocast.functions.timeparse import parse_day
from stratocast.operators import profile_state, profiles
from stratocast.operators.decode import decode_history
from stratocast.operators.encode import records_message
from stratocast.operators.records import climate_records
from stratocast.schemas import ENRICHED_PROFILE, HISTORY_TABLE, PROFILE_STATE, SEASONAL_PROFILE
from stratocast.sinks.tables import append_table, replace_table
from stratocast.sinks.topics import publish
from stratocast.sources.tables import read_named_table
from stratocast.sources.topics import KafkaTopic, read_topic

HISTORY_COLUMNS = tuple(f.name for f in HISTORY_TABLE.fields)
INCOMPLETE_REPORT = "country string, city string, nb_months bigint"


def run_history_load(spark: SparkSession, source: KafkaTopic | str, table: str) -> None:
    """Read the whole history topic once (no offsets kept) and append its decoded
    rows to ``table``, partitioned by country and city. Loading twice stores every
    row twice."""
    rows = decode_history(read_topic(spark, source), keep=()).select(*HISTORY_COLUMNS)
    append_table(rows, table)


def landed_history(spark: SparkSession, table: str) -> DataFrame:
    """The landed history table with ``day`` parsed from the raw date text."""
    h = read_named_table(spark, table, HISTORY_TABLE)
    return h.select(*HISTORY_COLUMNS[:3], parse_day(F.col("date")).alias("day"), *HISTORY_COLUMNS[3:])


def run_profile(spark: SparkSession, history_table: str, profile_table: str) -> None:
    """Build the monthly profile from the landed history and replace the whole
    profile table, partitioned by country and city."""
    replace_table(profiles.seasonal_profile(landed_history(spark, history_table)), profile_table)


def read_profile(spark: SparkSession, profile_table: str) -> DataFrame:
    return read_named_table(spark, profile_table, SEASONAL_PROFILE).select(*profiles.PROFILE_COLUMNS)


def run_enrichment(spark: SparkSession, profile_table: str, enriched_table: str,
                   incomplete_report: str, basis: str = "profile",
                   history_table: str | None = None,
                   bounds: Plausibility = Plausibility()) -> None:
    """Validate and enrich the profile table.

    Writes the cities covering fewer than twelve months to ``incomplete_report``,
    drops implausible profiles, and replaces the whole enriched table. With
    ``basis="daily"`` the spread and quartiles come from the daily values of the
    landed history in ``history_table``; otherwise from the profile rows themselves.
    """
    profile = read_profile(spark, profile_table)
    profiles.incomplete_cities(profile).write.mode("overwrite").parquet(incomplete_report)
    if basis == "profile":
        enriched = profiles.enrich_profile(profile, bounds)
    elif basis == "daily":
        if history_table is None:
            raise ValueError("the daily basis needs the landed history table")
        enriched = profiles.enrich_profile_daily(landed_history(spark, history_table), bounds=bounds)
    else:
        raise ValueError("basis must be 'profile' or 'daily'")
    replace_table(enriched, enriched_table)


def read_enriched(spark: SparkSession, enriched_table: str) -> DataFrame:
    return read_named_table(spark, enriched_table, ENRICHED_PROFILE).select(*profiles.ENRICHED_COLUMNS)


def run_profile_update(spark: SparkSession, load: DataFrame, state: str, previous: str | None,
                       enriched_table: str) -> DataFrame:
    """Take one load of history topic records into the daily-basis profile.

    The state with the load goes to the folder ``state``; ``previous`` is that of the load before, or
    None. Older records are not read. The whole enriched table is replaced by the plausible rows.
    Returns the rows that the load changed. A load run again writes the same folder from the same
    ``previous`` one, so it counts once."""
    old = spark.read.schema(PROFILE_STATE).parquet(previous) if previous else spark.createDataFrame([], PROFILE_STATE)
    merged = profile_state.merge_states(old, profile_state.load_state(decode_history(load, keep=())))
    merged.write.mode("overwrite").parquet(state)
    stored = spark.read.schema(merged.schema).parquet(state)
    rows = profile_state.profile_rows(stored)
    replace_table(rows.where("plausible").select(*profiles.ENRICHED_COLUMNS), enriched_table)
    return profile_state.profile_rows(stored.where("changed"))


def run_records(spark: SparkSession, history_table: str, topic: KafkaTopic | str) -> None:
    """Publish the climate records of the landed history as one message, in one
    bounded write; nothing is published for an empty history."""
    publish(records_message(climate_records(landed_history(spark, history_table))), topic)
