"""Structured Streaming jobs: ingest and running aggregates over arriving readings."""

from stationlab.streaming.daily import (
    distinct_element_counts,
    distinct_mean_by_country_year,
    read_daily_stream,
    read_ingested_stream,
    start_current_result,
    start_daily_ingest,
    use_rocksdb_state,
)

__all__ = [
    "distinct_element_counts",
    "distinct_mean_by_country_year",
    "read_daily_stream",
    "read_ingested_stream",
    "start_current_result",
    "start_daily_ingest",
    "use_rocksdb_state",
]
