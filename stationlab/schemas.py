"""Schemas, fixed-width layouts and element lists of the station archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The five core elements: precipitation, snowfall, snow depth, maximum and
# minimum temperature. Codes are compared exactly (case-sensitive).
CORE_ELEMENTS: tuple[str, ...] = ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN")

# Maximum and minimum temperature, the pair the temperature extract keeps.
TEMPERATURE_ELEMENTS: tuple[str, ...] = ("TMAX", "TMIN")

# The eight fields of one delivered daily reading, in file order. A reading's
# identity for de-duplication is all eight, compared as delivered text.
READING_FIELDS: tuple[str, ...] = (
    "station_id",
    "obs_date",
    "element",
    "value",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "obs_time",
)

# One daily reading as the yearly CSV files deliver it: eight text fields.
DAILY_CSV_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in READING_FIELDS])

# The raw archive table: the eight delivered fields plus the yearly file the
# row came from and when it reached the archive.
DAILY_RAW_SCHEMA = T.StructType(
    list(DAILY_CSV_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Typed readings: the date parsed, the year derived, the value a number.
TYPED_READING_COLUMNS: tuple[str, ...] = (
    "station_id",
    "obs_date",
    "year",
    "element",
    "value",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "obs_time",
)

# Typed readings with provenance and the validation outcome.
INGESTED_COLUMNS: tuple[str, ...] = TYPED_READING_COLUMNS + ("source_file", "loaded_at", "problem")

# Validation outcomes of one daily row.
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class Field:
    """One field of a fixed-width line: 1-based start, length and Spark type."""

    name: str
    start: int
    length: int
    kind: str = "string"  # "string", "double" or "int"


@dataclass(frozen=True)
class Layout:
    """A fixed-width text layout: fields cut by character position."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def numeric_fields(self) -> list[Field]:
        return [f for f in self.fields if f.kind != "string"]


# Station metadata: one station per line.
STATIONS_LAYOUT = Layout(
    "stations",
    (
        Field("station_id", 1, 11),
        Field("latitude", 13, 8, "double"),
        Field("longitude", 22, 9, "double"),
        Field("elevation", 32, 6, "double"),
        Field("state_code", 39, 2),
        Field("station_name", 42, 30),
        Field("gsn_flag", 73, 3),
        Field("hcn_crn_flag", 77, 3),
        Field("wmo_id", 81, 5),
    ),
)

# Inventory: one element a station reports, with its first and last year.
INVENTORY_LAYOUT = Layout(
    "inventory",
    (
        Field("station_id", 1, 11),
        Field("latitude", 13, 8, "double"),
        Field("longitude", 22, 9, "double"),
        Field("element", 32, 4),
        Field("first_year", 37, 4, "int"),
        Field("last_year", 42, 4, "int"),
    ),
)

# Countries and territories: code and name.
COUNTRIES_LAYOUT = Layout("countries", (Field("country_code", 1, 2), Field("country_name", 4, 47)))

# States and provinces: code and name.
STATES_LAYOUT = Layout("states", (Field("state_code", 1, 2), Field("state_name", 4, 47)))

LAYOUTS: dict[str, Layout] = {
    layout.name: layout for layout in (STATIONS_LAYOUT, INVENTORY_LAYOUT, COUNTRIES_LAYOUT, STATES_LAYOUT)
}

# Mean Earth radius in metres used by the great-circle distance.
EARTH_RADIUS_M = 6_371_000.0
