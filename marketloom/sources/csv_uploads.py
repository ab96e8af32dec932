"""Validate and parse uploaded CSV files, stored one per row as ``file_id``, ``target_table`` and ``body``.

Spark's CSV reader silently repairs malformed quoting, so it cannot be used for validation. RFC 4180 is a
regular language, so each check is a single regex over the whole body instead. Each file is an independent row,
so no shuffle is needed. All quantifiers are possessive, which keeps matching linear in the length of the body
and avoids stack overflows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from marketloom.sources.staging import STAGING_TABLES, StagingTable

OK = "ok"

_BYTE_ORDER_MARK = r"\x{FEFF}"
_START = rf"\A{_BYTE_ORDER_MARK}?+"
_LINE_END = r"\r?\n"
_QUOTED_CHARACTER = '(?:[^"]|"")'
_PLAIN_CHARACTER = r'(?:[^",\r\n]|\r(?!\n))'
# Matches a non-empty record. Assumes that the file's quoting is valid.
_RECORD = rf'(?!\A{_BYTE_ORDER_MARK})(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


def _field(width: int | None = None) -> str:
    quantifier = "*+" if width is None else f"{{0,{width}}}+"
    return f'(?>"{_QUOTED_CHARACTER}{quantifier}"|{_PLAIN_CHARACTER}{quantifier})'


_VALID_QUOTING = rf"{_START}{_field()}(?:(?:,|{_LINE_END}){_field()})*+\z"


def _file_pattern(widths: Sequence[int | None]) -> str:
    """Build a regex matching any header, followed by blank lines or records whose fields fit ``widths``."""
    header = f"{_field()}(?:,{_field()})*+"
    record = ",".join(map(_field, widths))
    return rf"{_START}(?:{_LINE_END})*+{header}(?:{_LINE_END}(?:{record})?+)*+\z"


def _validation_status(table: StagingTable) -> Column:
    body = col("body")
    return (
        when(body.rlike(_file_pattern(table.widths)), OK)
        .when(body.rlike(_file_pattern([None] * len(table.columns))), "too_long")
        .when(body.rlike(_VALID_QUOTING), "field_count")
        .otherwise("bad_quoting")
    )


def with_status(uploads: DataFrame) -> DataFrame:
    """Add each file's ``status``: ``'ok'`` or its highest-priority validation error.

    In priority order, the errors are ``unknown_table``, ``bad_quoting``, ``field_count`` and ``too_long``.
    """
    statuses = (
        when(col("target_table") == table.name, _validation_status(table))
        for table in STAGING_TABLES
    )
    return uploads.withColumn("status", coalesce(*statuses, lit("unknown_table")))


def validate(uploads: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, for valid files, the number of data ``records``."""
    record_count = greatest(regexp_count("body", lit(_RECORD)) - 1, lit(0)).cast("long")
    return with_status(uploads).select(
        "file_id",
        "target_table",
        "status",
        when(col("status") == OK, record_count).alias("records"),
    )


def parse_records(valid_uploads: DataFrame, table: StagingTable) -> DataFrame:
    """Parse files already validated for ``table`` into rows with its columns plus ``file_id``.

    Unquoted empty fields become null. All other values are preserved exactly.
    """
    lines = regexp_extract_all("body", lit(_RECORD), 0)
    records = valid_uploads.select("file_id", posexplode(lines).alias("line", "text"))
    fields = regexp_extract_all(concat(lit(","), "text"), lit(f",({_field()})"), 1)
    return (
        records.filter("line > 0")
        .select("file_id", fields.alias("fields"))
        .select(
            *(
                _unquote(col("fields")[index]).alias(name)
                for index, name in enumerate(table.columns)
            ),
            "file_id",
        )
    )


def _unquote(field: Column) -> Column:
    unquoted = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(unquoted, lit('""'), lit('"'))).when(
        field != "", field
    )
