"""Column expressions that split and check one CSV line of the catalogue exports.

A field is either double-quoted (commas allowed inside, ``""`` standing for one quote)
or an unquoted run without commas or quotes. ``split_fields`` finds every field that
starts at the beginning of the line or right after a comma in one regex pass; the line
is well formed when the fields, joined back with commas, give the line again -- broken
quoting leaves characters that no field covers. ``line_pattern`` states the same rule
as one anchored pattern, for engines without look-behind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTED_OR_PLAIN_FIELD = r'("(?:[^"]|"")*"|[^,"]*)'
# The possessive repeat keeps a long quoted field from using stack for every character.
FIELD_AT_START_OR_AFTER_COMMA = r'(?<=^|,)("(?:[^"]|"")*+"|[^,"]*)'
# ``\z`` is the very end; ``$`` would also match before a final line end.
DIGITS = r"^[0-9]+\z"
# Money as written in the exports: digits, optionally a point and one or two digits.
MONEY_TEXT = r"^[0-9]+(\.[0-9]{1,2})?\z"


def line_pattern(field_count: int) -> str:
    """Pattern matching a whole line of exactly ``field_count`` fields."""
    return "^" + ",".join([QUOTED_OR_PLAIN_FIELD] * field_count) + "$"


def strip_line_end(line: Column) -> Column:
    """Drop the one carriage return that ends a CRLF line."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(body: Column) -> Column:
    """Raw fields of a line, quotes still in place, as an array.

    Lines without any double quote -- most of them -- are split on plain commas; the
    others go through the field pattern.
    """
    return F.when(F.instr(body, '"') == 0, F.split(body, ",", -1)).otherwise(
        F.regexp_extract_all(body, F.lit(FIELD_AT_START_OR_AFTER_COMMA), 1)
    )


def covers_line(fields: Column, body: Column) -> Column:
    """The fields, joined with commas, give back the whole line."""
    return F.array_join(fields, ",") == body


def unquote(raw: Column) -> Column:
    """Value of a raw field.

    An unquoted empty field is null and ``""`` is the empty string; a quoted field loses
    its outer quotes and has doubled quotes halved. Nothing is trimmed or recased.
    """
    inner = F.regexp_replace(raw, r'^"|"$', "")
    return (
        F.when(raw == "", F.lit(None).cast("string"))
        .when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(raw)
    )
