"""Readers: yearly CSV files, fixed-width metadata files and archive tables."""

from stationlab.sources.daily import (
    ingest_readings,
    profile_files,
    read_daily_csv,
    select_files,
    type_readings,
    typed_readings,
    year_file,
)
from stationlab.sources.fixed_width import (
    parse_countries,
    parse_fixed_width,
    parse_inventory,
    parse_states,
    parse_stations,
    parse_with_checks,
    read_fixed_width,
)

__all__ = [
    "ingest_readings",
    "parse_countries",
    "parse_fixed_width",
    "parse_inventory",
    "parse_states",
    "parse_stations",
    "parse_with_checks",
    "profile_files",
    "read_daily_csv",
    "read_fixed_width",
    "select_files",
    "type_readings",
    "typed_readings",
    "year_file",
]
