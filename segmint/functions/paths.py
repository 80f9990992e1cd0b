"""Snapshot path templates stored in the run log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_path(template: Column, market: Column, locale: Column, date_text: Column) -> Column:
    """Fill a template's three holes with market, locale and date.

    Templates use either positional ``{0}``, ``{1}``, ``{2}`` or three ``{}``
    in order.
    """
    positional = F.replace(
        F.replace(F.replace(template, F.lit("{0}"), market), F.lit("{1}"), locale), F.lit("{2}"), date_text
    )
    parts = F.split(template, r"\{\}")
    sequential = F.concat(
        F.get(parts, 0), market, F.get(parts, 1), locale, F.get(parts, 2), date_text, F.get(parts, 3)
    )
    return F.when(template.contains("{0}"), positional).otherwise(sequential)
