"""JSON decoding of topic values and encoding of outgoing messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Timestamps in outgoing messages: ISO 8601 with milliseconds and a UTC offset
# (2026-10-01T00:15:00.000Z), or microseconds where a time has them; dates as yyyy-MM-dd.
MESSAGE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
FINE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
READ_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"
MESSAGE_DATE_FORMAT = "yyyy-MM-dd"


def _parse(value: Column, fields: tuple[str, ...]) -> Column:
    """The text as the only element of a JSON array of objects. Text that goes on after its
    object then breaks the array, which a bare object would not show."""
    schema = T.ArrayType(T.StructType([T.StructField(n, T.StringType(), True) for n in fields]))
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), schema,
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _only(parsed: Column) -> Column:
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)))


def decode_json_object(value: Column | str, fields: tuple[str, ...]) -> Column:
    """Parse JSON text into a struct of the named fields, each as text.

    Missing and JSON-null fields are NULL and extra fields are ignored. A JSON number
    keeps its literal text, so a later ``try_cast`` accepts numbers and numeric
    strings alike. Text that is not a JSON object (broken JSON, an array, a scalar,
    empty text or NULL) gives NULL, so every field read from it is NULL.

    Reference the result through a column (see ``with_json_object``) rather than
    repeating this expression, so the text is parsed once per row.
    """
    v = F.col(value) if isinstance(value, str) else value
    return _only(_parse(v, fields))


def with_json_object(df: DataFrame, value: str, fields: tuple[str, ...], name: str) -> DataFrame:
    """Add column ``name``: the JSON text in ``value`` as a struct of text fields, NULL
    unless the text is a JSON object.

    The text is parsed exactly once per row. The parse is the input of a one-element
    ``explode``, a generator: the optimizer neither copies it into each field access
    nor into filters pushed down from later steps (a filter on a decoded field runs
    on the parsed struct instead of parsing the text again). The generator emits
    exactly one row per input row, a NULL element included.
    """
    parsed = df.select("*", F.explode(F.array(_parse(F.col(value).cast("string"), fields))).alias(name))
    return parsed.withColumn(name, _only(F.col(name)))


def to_json_message(*cols: Column | str, keep_nulls: bool = False,
                    timestamp_format: str = MESSAGE_TIMESTAMP_FORMAT) -> Column:
    """Pack columns, in order, into one JSON object text. NULL fields are omitted
    unless ``keep_nulls``; timestamps carry milliseconds and a UTC offset by default."""
    return F.to_json(
        F.struct(*cols),
        {
            "timestampFormat": timestamp_format,
            "dateFormat": MESSAGE_DATE_FORMAT,
            "timeZone": "UTC",
            "ignoreNullFields": "false" if keep_nulls else "true",
        },
    )
