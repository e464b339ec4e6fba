"""A small invented archive with the edge cases the readers and operators must handle.

Every row is made up for the tests. It is rendered into real files: the
metadata as fixed-width text and the readings as headerless gzip CSV, one
file per year.
"""

from __future__ import annotations

import gzip
import os
from collections import defaultdict

STATIONS = [
    # station_id, latitude, longitude, elevation, state, name, gsn, hcn/crn, wmo
    ("NZ000000001", -18.75, 169.0, 7.0, "", "COAST", "GSN", "", "93001"),
    ("NZ000000002", -18.5, 169.25, 12.0, "", "HARBOUR", "", "", "93002"),
    ("NZ000000003", -16.25, -179.25, 49.0, "", "ISLAND", "", "", ""),
    ("US000000001", 40.0, -100.0, 800.5, "KS", "PLAINS", "GSN", "HCN", "07201"),
    ("US000000002", 40.0, -100.0, 800.5, "KS", "PLAINS TWIN", "", "CRN", ""),
    ("UK000000001", 51.5, -0.45, 25.0, "", "MERIDIAN", "", "", ""),
    ("GQ000000001", 13.5, 144.8, 77.0, "XX", "REEF", "", "", ""),
    ("ZZ000000001", None, None, None, "", "NOWHERE", "", "", ""),
]

COUNTRIES = [
    ("NZ", "New Zealand"),
    ("US", "United States"),
    ("UK", "United Kingdom"),
    ("GQ", "Reef Island [United States]"),
    ("VQ", "Typo Island [United States}"),
]

STATES = [("KS", "KANSAS"), ("WY", "WYOMING")]

INVENTORY = [
    ("NZ000000001", -18.75, 169.0, "PRCP", 1990, 2017),
    ("NZ000000001", -18.75, 169.0, "SNOW", 1995, 2000),
    ("NZ000000001", -18.75, 169.0, "SNWD", 1995, 2000),
    ("NZ000000001", -18.75, 169.0, "TMAX", 1972, 2016),
    ("NZ000000001", -18.75, 169.0, "TMIN", 1972, 2016),
    ("NZ000000001", -18.75, 169.0, "TAVG", 1980, 2010),
    ("NZ000000002", -18.5, 169.25, "PRCP", 2017, 2018),
    ("NZ000000003", -16.25, -179.25, "WT01", 1950, 1960),
    ("US000000001", 40.0, -100.0, "PRCP", 2000, 2018),
    ("US000000001", 40.0, -100.0, "PRCP", 2000, 2018),
    ("US000000001", 40.0, -100.0, "SNOW", 2000, 2018),
    ("US000000001", 40.0, -100.0, "TMAX", 2000, 2018),
    ("US000000001", 40.0, -100.0, "TMIN", 2000, 2018),
]

# station_id, obs_date, element, value, measurement, quality, source, obs_time ("" is NULL)
DAILY = [
    ("NZ000000001", "20100101", "TMAX", "215", "", "", "G", ""),
    ("NZ000000001", "20100101", "TMAX", "215", "", "", "G", ""),
    ("NZ000000001", "20100101", "TMIN", "-12", "", "", "G", ""),
    ("NZ000000001", "20100101", "PRCP", "10", "", "", "G", ""),
    ("NZ000000001", "20100101", "PRCP", "10", "", "", "G", ""),
    ("NZ000000001", "20100101", "PRCP", "10", "", "", "S", ""),
    ("NZ000000002", "20100102", "PRCP", "40", "", "X", "G", ""),
    ("NZ000000002", "20100103", "PRCP", "", "", "", "G", ""),
    ("US000000001", "20150101", "PRCP", "0", "T", "", "7", "0700"),
    ("US000000001", "20160101", "SNOW", "25", "", "", "7", "0700"),
    ("NZ000000002", "20170301", "TMAX", "190", "", "", "S", "0900"),
    ("US000000001", "20170101", "TAVG", "5", "", "", "7", ""),
    ("FR000000009", "20170101", "PRCP", "8", "", "", "E", ""),
]


def _num(value, decimals):
    return "" if value is None else f"{value:.{decimals}f}"


def station_line(row) -> str:
    sid, lat, lon, elev, state, name, gsn, hcn, wmo = row
    return f"{sid:<11} {_num(lat, 4):>8} {_num(lon, 4):>9} {_num(elev, 1):>6} {state:<2} {name:<30} {gsn:<3} {hcn:<3} {wmo:<5}"


def inventory_line(row) -> str:
    sid, lat, lon, element, first, last = row
    return f"{sid:<11} {_num(lat, 4):>8} {_num(lon, 4):>9} {element:<4} {first:>4} {last:>4}"


def code_line(code: str, name: str) -> str:
    return f"{code:<2} {name:<47}"


def write_lines(path: str, lines) -> str:
    with open(path, "w", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")
    return path


def write_archive(folder: str) -> dict[str, str]:
    """Render the edge cases into ``folder``; returns the path of each file or folder."""
    os.makedirs(f"{folder}/daily", exist_ok=True)
    paths = {
        "stations": write_lines(f"{folder}/stations.txt", [station_line(r) for r in STATIONS]),
        "inventory": write_lines(f"{folder}/inventory.txt", [inventory_line(r) for r in INVENTORY]),
        "countries": write_lines(f"{folder}/countries.txt", [code_line(*r) for r in COUNTRIES]),
        "states": write_lines(f"{folder}/states.txt", [code_line(*r) for r in STATES]),
        "daily": f"{folder}/daily",
    }
    by_year = defaultdict(list)
    for row in DAILY:
        by_year[row[1][:4]].append(",".join(row))
    for year, rows in by_year.items():
        with gzip.open(f"{folder}/daily/{year}.csv.gz", "wt", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    return paths
