"""Writers: CSV exports and partitioned Parquet tables."""

from stationlab.sinks.files import read_csv_text, write_csv, write_partitioned

__all__ = ["read_csv_text", "write_csv", "write_partitioned"]
