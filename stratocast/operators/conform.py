"""Live readings whose place name is spelt differently from the history's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, RESPELLED, AMBIGUOUS, UNKNOWN = "exact", "respelled", "ambiguous", "unknown"
# White space of any kind: separators, tab to carriage return, information separators, next line.
SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x{85}]"


def loose(name: str) -> Column:
    """A name without outer white space and letter case; accents and inner spaces stay."""
    return F.lower(F.upper(F.regexp_replace(F.col(name), rf"^{SPACE}+|{SPACE}+\z", "")))


def conform_names(readings: DataFrame, known: DataFrame) -> DataFrame:
    """``readings`` with the spelling of ``known`` (country, city) pairs; the received names stay in
    ``raw_country`` and ``raw_city``, and no row is dropped.

    ``match`` is ``exact`` for a known pair, ``respelled`` if exactly one known pair agrees but for
    outer white space and case, ``ambiguous`` if several do, else ``unknown``. Both lookup tables
    have a row per known place at most, so Spark can broadcast them instead of shuffling readings."""
    pairs = known.select("country", "city").dropna().distinct()
    exact = pairs.select(F.col("country").alias("raw_country"), F.col("city").alias("raw_city"), F.lit(True).alias("_exact"))
    alike = pairs.groupBy(loose("country").alias("_country"), loose("city").alias("_city")).agg(
        F.count("*").alias("_n"), F.min(F.struct("country", "city")).alias("_known"))
    raw = readings.withColumnsRenamed({"country": "raw_country", "city": "raw_city"})
    found = (raw.withColumns({"_country": loose("raw_country"), "_city": loose("raw_city")})
             .join(exact, ["raw_country", "raw_city"], "left").join(alike, ["_country", "_city"], "left"))
    match = (F.when(F.col("_exact"), EXACT).when(F.col("_n") == 1, RESPELLED).when(F.col("_n") > 1, AMBIGUOUS).otherwise(UNKNOWN))
    name = lambda c: F.when(F.col("match") == RESPELLED, F.col(f"_known.{c}")).otherwise(F.col(f"raw_{c}")).alias(c)
    rest = [c for c in readings.columns if c not in ("country", "city")]
    return found.withColumn("match", match).select("raw_country", "raw_city", name("country"), name("city"), "match", *rest)
