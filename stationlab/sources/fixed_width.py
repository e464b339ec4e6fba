"""Readers for the fixed-width metadata files: stations, inventory, countries, states.

Each file has one record per line. Fields are cut by 1-based character
position, trimmed of spaces, and a blank (or a cut past the end of a short
line) becomes NULL. Numeric fields that do not parse become NULL too; the
reader never fails on a bad line, so a separate flag reports such lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.functions.text import INTEGER_PATTERN, METADATA_NUMBER_PATTERN, cut, parse_decimal, unparsable
from stationlab.schemas import (
    COUNTRIES_LAYOUT,
    INVENTORY_LAYOUT,
    STATES_LAYOUT,
    STATIONS_LAYOUT,
    Field,
    Layout,
)


def _line_column(lines: DataFrame, line_col: str | None) -> Column:
    if line_col is None:
        if len(lines.columns) != 1:
            raise ValueError(f"expected one text column, got {lines.columns}; pass line_col")
        line_col = lines.columns[0]
    return F.col(line_col)


def _typed_field(line: Column, field: Field) -> Column:
    text = F.substring(line, field.start, field.length)
    if field.kind == "double":
        value = parse_decimal(text, METADATA_NUMBER_PATTERN)
    elif field.kind == "int":
        trimmed = F.trim(text)
        value = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))
    else:
        value = cut(line, field.start, field.length)
    return value.alias(field.name)


def parse_fixed_width(lines: DataFrame, layout: Layout, line_col: str | None = None) -> DataFrame:
    """Cut each line into the layout's typed fields; one output row per line."""
    line = _line_column(lines, line_col)
    return lines.select(*[_typed_field(line, f) for f in layout.fields])


def bad_line(line: Column, layout: Layout) -> Column:
    """True when the first field is blank or a numeric field is present but unparsable."""
    first = layout.fields[0]
    checks = [cut(line, first.start, first.length).isNull()]
    for field in layout.numeric_fields:
        text = F.substring(line, field.start, field.length)
        checks.append(unparsable(text, _typed_field(line, field)))
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def parse_with_checks(lines: DataFrame, layout: Layout, line_col: str | None = None) -> DataFrame:
    """The parsed fields plus a boolean ``bad_line`` column, in one projection."""
    line = _line_column(lines, line_col)
    return lines.select(*[_typed_field(line, f) for f in layout.fields], bad_line(line, layout).alias("bad_line"))


def parse_stations(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """Stations: id, latitude, longitude, elevation, state, name, GSN, HCN/CRN, WMO id."""
    return parse_fixed_width(lines, STATIONS_LAYOUT, line_col)


def parse_inventory(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """Inventory: id, latitude, longitude, element, first year, last year; repeats kept."""
    return parse_fixed_width(lines, INVENTORY_LAYOUT, line_col)


def parse_countries(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """Countries and territories: code and name."""
    return parse_fixed_width(lines, COUNTRIES_LAYOUT, line_col)


def parse_states(lines: DataFrame, line_col: str | None = None) -> DataFrame:
    """States and provinces: code and name."""
    return parse_fixed_width(lines, STATES_LAYOUT, line_col)


def read_fixed_width(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a fixed-width text file (or folder of them) and parse it with a layout."""
    return parse_fixed_width(spark.read.text(path), layout, "value")
