"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing but white space around it.

    Spark's parsers stop after the first value. Put into an array the text must give one
    element, and two together with another one; a text that closes the array cannot.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    joined = F.json_array_length(F.concat(F.lit("["), text, F.lit(",1]")))
    return F.coalesce((alone == 1) & (joined == 2), F.lit(False))
