"""Column expressions that type and validate delivered daily readings."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlab.functions.text import DECIMAL_PATTERN, blank_to_null, parse_decimal
from stationlab.schemas import BAD_DATE, BAD_VALUE

# The date pattern of the yearly files.
DATE_PATTERN = "yyyyMMdd"


def parse_obs_date(text: Column, pattern: str = DATE_PATTERN) -> Column:
    """A date only when the text is exactly eight digits forming a valid calendar date.

    The text is not trimmed; other shapes, impossible days and letters give NULL.
    """
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, pattern))


def parse_value(text: Column) -> Column:
    """The trimmed value text as a double: optional sign, digits, optional fraction."""
    return parse_decimal(text, DECIMAL_PATTERN)


def is_element(element: Column, codes: Iterable[str]) -> Column:
    """Whether a delivered element code, without its outer spaces, is one of ``codes``."""
    return F.trim(element).isin(list(codes))


def country_code(station_id: Column) -> Column:
    """The country code: the first two characters of a station id."""
    return F.substring(station_id, 1, 2)


def problem(obs_date: Column, value_text: Column, value: Column) -> Column:
    """'bad_date' when the date did not parse, else 'bad_value' when a non-blank value did not."""
    return F.when(obs_date.isNull(), F.lit(BAD_DATE)).when(
        blank_to_null(value_text).isNotNull() & value.isNull(), F.lit(BAD_VALUE)
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
