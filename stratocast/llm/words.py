"""Words of a text as Spark expressions: what lies between ASCII white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def only_blanks(text: Column) -> Column:
    """The text with a blank for every other white-space character (tab to carriage return)."""
    return reduce(lambda out, space: F.replace(out, F.lit(space), F.lit(" ")), "\t\n\x0b\f\r", text)


def split_words(blanked: Column) -> Column:
    """The words of a text that went through ``only_blanks``. Splitting at a single character
    spares the regular expression."""
    return F.array_remove(F.split(blanked, " "), "")
