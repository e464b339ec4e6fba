"""Column expressions for delivered text: trimming, blanks, fixed-width cuts, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the archive writes it: optional sign, digits, optional
# fraction. Exponents, NaN, infinities and stray letters do not qualify.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# A decimal coordinate or elevation in the metadata files, which may omit the
# integer part (".5") or end in a point ("12.").
METADATA_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# An integer year in the metadata files.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def blank_to_null(col: Column) -> Column:
    """Trim spaces; an empty result becomes NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed != F.lit(""), trimmed)


def cut(line: Column, start: int, length: int) -> Column:
    """Characters start..start+length-1 (1-based) of a line, trimmed; blank or absent is NULL.

    A cut beyond the end of a short line is the empty string, hence NULL.
    """
    return blank_to_null(F.substring(line, start, length))


def parse_decimal(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """The trimmed text as a double when it matches ``pattern``, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.cast("double"))


def parse_integer(text: Column) -> Column:
    """The trimmed text as an int when it is an integer that fits, else NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def unparsable(text: Column, parsed: Column) -> Column:
    """True when the text is not blank but did not parse."""
    return blank_to_null(text).isNotNull() & parsed.isNull()
