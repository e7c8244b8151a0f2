"""Readers, parsers and sinks."""

from stationkit.sources.reading_files import (
    parse_reading_lines,
    quarantined_lines,
    valid_readings,
)
from stationkit.sources.sinks import append_table, read_report, write_report
from stationkit.sources.stations import (
    parse_station_list,
    station_coordinates,
    station_list_conflicts,
    unusable_station_lines,
)
from stationkit.sources.tables import (
    read_prediction_targets,
    read_precipitation,
    read_reading_lines,
    read_readings,
    read_readings_text,
    read_region_stations,
    read_region_text,
    read_station_lines,
    read_station_text,
    read_table,
    read_temperature,
    table_path,
)
from stationkit.sources.views import register_views

__all__ = [
    "append_table",
    "parse_reading_lines",
    "parse_station_list",
    "quarantined_lines",
    "read_prediction_targets",
    "read_precipitation",
    "read_reading_lines",
    "read_readings",
    "read_readings_text",
    "read_region_stations",
    "read_region_text",
    "read_report",
    "read_station_lines",
    "read_station_text",
    "read_table",
    "read_temperature",
    "register_views",
    "station_coordinates",
    "station_list_conflicts",
    "table_path",
    "unusable_station_lines",
    "valid_readings",
    "write_report",
]
