"""Readers and operators on the invented edge-case archive, through real files."""

import pytest
from pyspark.sql import functions as F

from stationlab.operators import inventory as inv
from stationlab.operators import observations as obs
from stationlab.operators import stations as st
from stationlab.schemas import COUNTRIES_LAYOUT, INVENTORY_LAYOUT, STATES_LAYOUT, STATIONS_LAYOUT
from stationlab.sources import read_daily_csv, read_fixed_width
from stationlab.sources.daily import type_readings
from tests import edge_cases


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    paths = edge_cases.write_archive(str(tmp_path_factory.mktemp("archive")))
    return {
        "stations": read_fixed_width(spark, paths["stations"], STATIONS_LAYOUT),
        "inventory": read_fixed_width(spark, paths["inventory"], INVENTORY_LAYOUT),
        "countries": read_fixed_width(spark, paths["countries"], COUNTRIES_LAYOUT),
        "states": read_fixed_width(spark, paths["states"], STATES_LAYOUT),
        "daily_root": paths["daily"],
        "daily": read_daily_csv(spark, paths["daily"]),
    }


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_station_fields_parse(archive):
    rows = {r.station_id: r for r in archive["stations"].collect()}
    assert len(rows) == 8
    uk = rows["UK000000001"]
    assert uk.longitude == pytest.approx(-0.45) and uk.state_code is None and uk.wmo_id is None
    us = rows["US000000001"]
    assert (us.state_code, us.gsn_flag, us.hcn_crn_flag, us.wmo_id, us.elevation) == ("KS", "GSN", "HCN", "07201", 800.5)
    assert rows["ZZ000000001"].latitude is None and rows["ZZ000000001"].station_name == "NOWHERE"


def test_year_scans_select_files(spark, archive):
    root = archive["daily_root"]
    assert read_daily_csv(spark, root, [2017]).count() == 3
    assert read_daily_csv(spark, root, range(2010, 2016)).count() == 9
    assert read_daily_csv(spark, root, [2010, 1999]).count() == 8
    assert archive["daily"].count() == 13
    assert obs.readings(archive["daily"]).distinct().count() == 11
    per_file = as_dict(obs.file_profile(archive["daily"]), "source_file", "row_count")
    assert per_file == {"2010.csv.gz": 8, "2015.csv.gz": 1, "2016.csv.gz": 1, "2017.csv.gz": 3}


def test_file_profile_reports_sizes(spark, archive):
    import os

    from stationlab.sources import profile_files

    rows = {r.source_file: (r.file_size, r.row_count) for r in profile_files(spark, archive["daily_root"]).collect()}
    sizes = {name: os.path.getsize(os.path.join(archive["daily_root"], name)) for name in rows}
    assert {k: v[1] for k, v in rows.items()} == {"2010.csv.gz": 8, "2015.csv.gz": 1, "2016.csv.gz": 1, "2017.csv.gz": 3}
    assert {k: v[0] for k, v in rows.items()} == sizes


def test_core_element_counts(archive):
    counts = as_dict(obs.element_counts(archive["daily"]), "element", "observation_count")
    assert counts == {"PRCP": 6, "SNOW": 1, "TMAX": 2, "TMIN": 1}


def test_mean_precipitation_keeps_flags_and_distinct_rows(archive):
    rows = {(r.country_code, r.year): r.mean_value for r in obs.mean_by_country_year(archive["daily"]).collect()}
    assert rows == {("FR", 2017): 8.0, ("NZ", 2010): 20.0, ("US", 2015): 0.0}


def test_with_year_keeps_malformed_dates_as_null(spark):
    df = spark.createDataFrame([("20170301",), ("2017031",), ("20170230",)], "obs_date string")
    assert [r.year for r in obs.with_year(df).collect()] == [2017, None, None]


def test_temperature_extract_and_years(archive):
    extract = obs.temperature_extract(archive["daily"], "NZ")
    assert extract.count() == 3
    per_year = as_dict(obs.observations_per_year(extract), "year", "observation_count")
    assert per_year == {2010: 2, 2017: 1}
    assert obs.years_covered(obs.observations_per_year(extract)).first().years_covered == 2


def test_element_summary_counts_distinct_elements(archive):
    rows = {r.station_id: tuple(r)[1:] for r in inv.element_summary(archive["inventory"]).collect()}
    assert rows == {
        "NZ000000001": (6, 5, 1),
        "NZ000000002": (1, 1, 0),
        "NZ000000003": (1, 0, 1),
        "US000000001": (4, 4, 0),
    }
    assert [r.station_id for r in inv.stations_with_all_core(archive["inventory"]).collect()] == ["NZ000000001"]


def test_year_range_and_activity(archive):
    ranges = {r.station_id: (r.first_year, r.last_year) for r in inv.station_year_range(archive["inventory"]).collect()}
    assert ranges["NZ000000001"] == (1972, 2017) and ranges["US000000001"] == (2000, 2018)
    assert inv.active_station_count(archive["inventory"], 2017, "boundary").first().station_count == 2
    assert inv.active_station_count(archive["inventory"], 2017, "span").first().station_count == 3
    with pytest.raises(ValueError):
        inv.active_station_count(archive["inventory"], 2017, "sometime")


def test_network_counts_are_null_safe(archive):
    row = st.network_counts(archive["stations"]).first().asDict()
    assert row == {
        "total_stations": 8,
        "gsn": 2,
        "hcn": 1,
        "crn": 1,
        "blank_hcn_crn": 6,
        "neither_hcn_crn": 6,
        "gsn_and_hcn": 1,
        "gsn_and_crn": 0,
    }
    assert row["hcn"] + row["crn"] + row["neither_hcn_crn"] == row["total_stations"]


def test_western_stations_and_missing_wmo(archive):
    assert st.western_station_count(archive["stations"]).first().western_count == 4
    assert st.missing_wmo(archive["stations"]).count() == 5


def test_country_and_state_counts_keep_zeros(archive):
    counts = as_dict(st.countries_with_counts(archive["countries"], archive["stations"]), "country_code", "station_count")
    assert counts == {"GQ": 1, "NZ": 3, "UK": 1, "US": 2, "VQ": 0}
    states = as_dict(st.states_with_counts(archive["states"], archive["stations"]), "state_code", "station_count")
    assert states == {"KS": 2, "WY": 0}
    terr = st.territories(st.countries_with_counts(archive["countries"], archive["stations"]), "United States")
    assert sorted(r.country_code for r in terr.collect()) == ["GQ", "VQ"]


def test_stations_per_name_groups(archive):
    per_country = as_dict(st.stations_per_country(archive["stations"], archive["countries"]), "country_name", "station_count")
    assert per_country == {
        "New Zealand": 3,
        "United States": 2,
        "United Kingdom": 1,
        "Reef Island [United States]": 1,
        None: 1,
    }
    per_state = as_dict(st.stations_per_state(archive["stations"], archive["states"]), "state_name", "station_count")
    assert per_state == {"KANSAS": 2, None: 6}


def test_station_daily_keeps_silent_stations_and_drops_unknown(archive):
    enriched = st.with_inventory(archive["stations"], archive["inventory"])
    joined = st.with_observations(enriched, archive["daily"])
    assert joined.count() == 17
    assert joined.where(F.col("station_id").startswith("FR")).count() == 0
    silent = joined.where(F.col("station_id") == "ZZ000000001").collect()
    assert len(silent) == 1 and silent[0].element is None and silent[0].element_count is None


def test_enrichment_chains_without_clashes(archive):
    rows = st.enrich_stations(archive["stations"], archive["countries"], archive["states"], archive["inventory"])
    assert rows.count() == 8
    us = rows.where(F.col("station_id") == "US000000001").first()
    assert (us.country_name, us.state_name, us.element_count, us.first_year, us.last_year) == (
        "United States",
        "KANSAS",
        4,
        2000,
        2018,
    )


def test_typed_readings_flag_problems(spark):
    # Made-up raw rows covering the malformed shapes of the archive.
    raw = spark.createDataFrame(
        [
            ("A", "20170230", "PRCP", "5"),
            ("A", "2017031", "PRCP", "5"),
            ("A", "2O150704", "PRCP", "5"),
            ("A", "20170301", "PRCP", " 12"),
            ("A", "20170301", "PRCP", "+3"),
            ("A", "20170301", "PRCP", "12.5"),
            ("A", "20170301", "PRCP", "1O5"),
            ("A", "20170301", "PRCP", "NaN"),
            ("A", "20170301", "PRCP", "T"),
            ("A", "20170301", "PRCP", None),
            ("A", "20170301", "PRCP", "  "),
        ],
        "station_id string, obs_date string, element string, value string",
    )
    for c in ("measurement_flag", "quality_flag", "source_flag", "obs_time"):
        raw = raw.withColumn(c, F.lit(None).cast("string"))
    got = [(r.year, r.value, r.problem) for r in type_readings(raw).collect()]
    assert got == [
        (None, 5.0, "bad_date"),
        (None, 5.0, "bad_date"),
        (None, 5.0, "bad_date"),
        (2017, 12.0, None),
        (2017, 3.0, None),
        (2017, 12.5, None),
        (2017, None, "bad_value"),
        (2017, None, "bad_value"),
        (2017, None, "bad_value"),
        (2017, None, None),
        (2017, None, None),
    ]


def test_short_and_bad_metadata_lines(spark):
    from stationlab.sources.fixed_width import parse_with_checks

    # Made-up lines: a cut-off line, a bad latitude, a blank id and non-ASCII names.
    lines = spark.createDataFrame(
        [
            ("XX000000001  12.5000   10.0000  100.0 AB SHORT",),
            ("XX000000002  12.5X00   10.0000  100.0    BAD NUMBER                     GSN     12345",),
            ("             12.5000   10.0000  100.0    NO ID",),
            (edge_cases.station_line(("XX000000003", -1.0, -0.45, -999.9, "", "FALDÜNITH PÅSS", "", "", "54321")),),
        ],
        "line string",
    )
    rows = parse_with_checks(lines, STATIONS_LAYOUT).collect()
    assert rows[0].station_name == "SHORT" and rows[0].gsn_flag is None and rows[0].wmo_id is None
    assert [r.bad_line for r in rows] == [False, True, True, False]
    assert rows[1].latitude is None and rows[1].wmo_id == "12345"
    assert rows[3].elevation == -999.9 and rows[3].station_name == "FALDÜNITH PÅSS" and rows[3].wmo_id == "54321"


def test_pair_distances_and_closest_pair_on_the_archive(archive):
    from stationlab.operators import geo

    nz = st.in_country(archive["stations"], "NZ")
    pairs = {(r.station_a, r.station_b): r.distance_m for r in geo.pairwise_distances(nz).collect()}
    assert pairs[("NZ000000001", "NZ000000002")] == pytest.approx(38297.7, abs=0.1)
    assert pairs[("NZ000000001", "NZ000000003")] == pytest.approx(1276382.7, abs=0.1)
    assert pairs[("NZ000000002", "NZ000000003")] == pytest.approx(1245495.7, abs=0.1)
    closest = geo.closest_pair(nz).collect()
    assert [(r.station_a, r.station_b) for r in closest] == [("NZ000000001", "NZ000000002")]
    us = st.in_country(archive["stations"], "US")
    assert [r.distance_m for r in geo.pairwise_distances(us).collect()] == [0.0]
    assert geo.closest_pair(us).count() == 0
    per_country = {r.country_code: (r.station_a, r.station_b) for r in geo.closest_pairs(archive["stations"]).collect()}
    assert per_country == {"NZ": ("NZ000000001", "NZ000000002")}


def test_csv_reader_keeps_malformed_rows(spark, tmp_dir):
    import gzip
    import os

    os.makedirs(f"{tmp_dir}/daily")
    # Made-up yearly files: a short row, a row with an extra field, an impossible date,
    # and an empty file for another year.
    with gzip.open(f"{tmp_dir}/daily/2018.csv.gz", "wt") as f:
        f.write("AA000000001,20180101,PRCP\n")
        f.write("AA000000001,20180102,PRCP,5,,,S,0700,EXTRA\n")
        f.write("AA000000001,20180230,TMAX,12,,,S,\n")
    with gzip.open(f"{tmp_dir}/daily/2019.csv.gz", "wt") as f:
        f.write("")
    raw = read_daily_csv(spark, f"{tmp_dir}/daily", [2018, 2019, 2020])
    rows = sorted(type_readings(raw).collect(), key=lambda r: r.station_id + str(r.obs_date) + (r.element or ""))
    assert len(rows) == 3
    short = [r for r in rows if r.value is None and r.element == "PRCP"][0]
    assert short.obs_date is not None and short.problem is None and short.source_file == "2018.csv.gz"
    extra = [r for r in rows if r.value == 5.0][0]
    assert extra.obs_time == "0700"
    bad = [r for r in rows if r.element == "TMAX"][0]
    assert bad.obs_date is None and bad.problem == "bad_date"
    assert raw.count() == 3
