"""Locales of the form language_country."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_locale(col: Column) -> Column:
    """Split a locale into language, market and canonical form.

    ``en_nz`` gives language ``en``, market ``NZ`` and canonical ``en_NZ``.  The
    language keeps its case, parts after the second are ignored, nothing is
    trimmed, and a value without '_' has a NULL market and canonical form.
    """
    parts = F.split(col, "_")
    language = F.get(parts, 0)
    market = F.upper(F.get(parts, 1))
    canonical = F.concat(language, F.lit("_"), market)
    return F.struct(language.alias("language"), market.alias("market"), canonical.alias("canonical"))


def market_of(col: Column) -> Column:
    """Upper-cased country part of a locale (NULL when it has none)."""
    return F.upper(F.get(F.split(col, "_"), 1))


def normalized_locale(col: Column) -> Column:
    """The locale as memberships carry it: trimmed and lower-cased."""
    return F.lower(F.trim(col))


def market_of_text(locale: str) -> str:
    """Market of a locale given as plain text, for building one run's paths."""
    parts = locale.split("_")
    if len(parts) < 2 or not parts[1]:
        raise ValueError(f"locale {locale!r} has no country part")
    return parts[1].upper()


def canonical_text(locale: str) -> str:
    """Canonical form of a locale given as plain text (``en_us`` -> ``en_US``)."""
    parts = locale.split("_")
    return f"{parts[0]}_{market_of_text(locale)}"
