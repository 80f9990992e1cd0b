"""Segment sets and their '#'-delimited string form.

A recipient's segment set is an ``array<int>`` inside the engine and becomes a
string of ids joined by '#' only at output.  Id 0 means "no match" and is never
part of a set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "#"
NO_MATCH = "0"


def _numeric_order(left: Column, right: Column) -> Column:
    """Comparator for id tokens: by numeric value, then by text for ties and non-numbers."""
    ln = left.try_cast("decimal(38,0)")
    rn = right.try_cast("decimal(38,0)")
    return (
        F.when(ln < rn, F.lit(-1))
        .when(ln > rn, F.lit(1))
        .when(left < right, F.lit(-1))
        .when(left > right, F.lit(1))
        .otherwise(F.lit(0))
    )


def dedupe_tokens(col: Column) -> Column:
    """Distinct ids of a '#' string without the no-match id, ascending numerically.

    '3#0#3#1' gives '1#3', '0#0' gives '' and '10#0' gives '10'.  Applying it
    to its own output changes nothing.
    """
    tokens = F.array_distinct(F.filter(F.split(col, SEPARATOR), lambda t: t != F.lit(NO_MATCH)))
    return F.array_join(F.array_sort(tokens, _numeric_order), SEPARATOR)


def clean_tokens(col: Column) -> Column:
    """Drop empty tokens: leading, trailing and repeated '#' go, order and duplicates stay.

    '#1##2###3#' gives '1#2#3' and '###' gives ''.
    """
    return F.array_join(F.filter(F.split(col, SEPARATOR), lambda t: t != F.lit("")), SEPARATOR)


def encode_set(ids: Column) -> Column:
    """An id array as its '#' string (NULL elements are skipped)."""
    return F.array_join(ids.cast("array<string>"), SEPARATOR)
