"""Parse numbers, dates and labels from raw strings. Unparseable values become null and never fail a job."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    floor,
    initcap,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    substring,
    trim,
    try_element_at,
    when,
)

from marketloom.functions.columns import ColumnOrName, as_column

MONEY_TYPE = "decimal(10,2)"
ISO_DATE = "YYYY-MM-DD"

# Spark's casts also accept exponents, tabs and non-ASCII digits, so the format is validated before casting.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+) *\z"
_INTEGER_PATTERN = r"\A[0-9]+\z"
_NONZERO_FRACTION_PATTERN = r"[.]0*[1-9][0-9]*"
_WORD_SEPARATOR_PATTERN = r"([^\p{L}\p{N}])"


def parse_money(text: ColumnOrName) -> Column:
    """Parse a plain decimal number, rounding half away from zero to cents."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a plain decimal number and floor it to a 32-bit integer: ``'120.7'`` is 120 and ``'-0.2'`` is -1."""
    text = as_column(text)
    # Replacing a nonzero fraction with .5 preserves the floor and stops the cast from rounding up a long run of nines.
    normalized = regexp_replace(text, _NONZERO_FRACTION_PATTERN, ".5").try_cast(
        "decimal(12,1)"
    )
    floored = when(text.rlike(_NUMBER_PATTERN), floor(normalized).try_cast("int"))
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).otherwise(floored)


def parse_date(text: ColumnOrName, formats: tuple[str, ...] = (ISO_DATE,)) -> Column:
    """Parse a valid calendar date that exactly matches one of ``formats``, such as ``'MM/DD/YYYY'``."""
    text = as_column(text)
    return coalesce(
        *(_to_iso_date(text, date_format) for date_format in formats)
    ).try_cast("date")


def _to_iso_date(text: Column, date_format: str) -> Column:
    pattern = re.sub("[YMD]", "[0-9]", date_format.replace("YYYY", "(?!0000)YYYY"))
    matches = text.rlike(rf"\A{pattern}\z")
    if date_format == ISO_DATE:
        return when(matches, text)
    parts = (
        substring(text, date_format.index(part) + 1, len(part))
        for part in ISO_DATE.split("-")
    )
    return when(matches, concat_ws("-", *parts))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each alphanumeric sequence: ``'clip-LOOP'`` becomes ``'Clip-Loop'``.

    Spark's ``initcap`` treats only spaces as word boundaries, so a space is temporarily inserted after
    each separator.
    """
    text = as_column(text)
    spaced = regexp_replace(text, _WORD_SEPARATOR_PATTERN, "$1 ")
    restored = regexp_replace(initcap(spaced), _WORD_SEPARATOR_PATTERN + " ", "$1")
    return when(text.rlike("[^A-Za-z0-9 ]"), restored).otherwise(initcap(text))


def normalize_label(
    text: ColumnOrName, aliases: Mapping[str, str], patterns: Mapping[str, str]
) -> Column:
    """Map the lowercased label to a canonical name by alias, then by LIKE pattern; otherwise trim and title-case it."""
    lowercased = lower(text)
    alias_match = try_element_at(
        map_from_arrays(lit(list(aliases)), lit(list(aliases.values()))), lowercased
    )
    pattern_matches = (
        when(lowercased.like(pattern), name) for pattern, name in patterns.items()
    )
    return coalesce(alias_match, *pattern_matches, title_case(trim(text)))
