"""Partitioned table readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Precedes names that a partition folder cannot tell from NULL, and names that begin with it.
MARK = "~"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def folder_name(column: str) -> Column:
    """A name as the partition folders of the batch tables hold it."""
    name = F.col(column)
    marked = name.isin("", NULL_FOLDER) | name.startswith(MARK)
    return F.when(marked, F.concat(F.lit(MARK), name)).otherwise(name)


def read_named_table(spark: SparkSession, root: str, schema: T.StructType,
                     by: tuple[str, ...] = ("country", "city"), fmt: str = "parquet") -> DataFrame:
    """``read_table`` for tables that the batch writers made: the partition columns ``by``
    hold the exact names again, and filters on them still prune folders."""
    exact = {c: F.when(F.col(c).startswith(MARK), F.substr(F.col(c), F.lit(2))).otherwise(F.col(c)) for c in by}
    return read_table(spark, root, schema, fmt).withColumns(exact)


def read_table(spark: SparkSession, root: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Read a table by its root folder with a declared schema.

    Partition columns named in ``schema`` take their declared types, so a partition
    value such as ``01`` stays text, and the default partition (NULL or empty names)
    reads back as NULL. Filters on partition columns prune folders before any file is
    opened. Reading by root, not by glob, skips files a streaming sink has not
    committed.
    """
    return spark.read.schema(schema).format(fmt).load(root)
