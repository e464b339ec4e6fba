"""Built-in Spark column expressions shared by the operators."""

from stationlab.functions.geo import cell_index, chord_for_distance, haversine_m, unit_vector, with_distance
from stationlab.functions.readings import country_code, parse_obs_date, parse_value, problem, utc_date
from stationlab.functions.text import blank_to_null, cut, parse_decimal, parse_integer

__all__ = [
    "blank_to_null",
    "cell_index",
    "chord_for_distance",
    "country_code",
    "cut",
    "haversine_m",
    "parse_decimal",
    "parse_integer",
    "parse_obs_date",
    "parse_value",
    "problem",
    "unit_vector",
    "utc_date",
    "with_distance",
]
