"""Removal of repeated records (resent polls, repeated history loads)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def earliest_copies(df: DataFrame, keys: tuple[str, ...],
                    order: tuple[str, ...] = ("msg_time", "msg_offset")) -> DataFrame:
    """Keep, of each set of rows equal on ``keys`` (NULL equal to NULL, text compared
    exactly), the one first in ``order``; all columns are kept.

    Implemented as a min over a struct led by the order columns. The aggregate is
    partial, so a hot key (say, a city resending the same reading) is combined map-side
    and no group is gathered whole into one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*order, *rest)).alias("_first")
    out = df.groupBy(*keys).agg(first)
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col(f"_first.{c}") for c in (*order, *rest)})
    return out.select(*[cols[c].alias(c) for c in df.columns])


def earliest_copies_stream(df: DataFrame, keys: tuple[str, ...], watermark: str,
                           event_time: str = "event_time") -> DataFrame:
    """Streaming form: drop later copies with state bounded by a watermark. It equals
    ``earliest_copies`` only when no copy arrives later than the watermark allows and
    copies arrive in (msg_time, msg_offset) order."""
    return df.withWatermark(event_time, watermark).dropDuplicatesWithinWatermark(list(keys))
