"""Explicit schemas and keys. Avoiding schema inference saves a scan and stops bad input from changing column types."""

from __future__ import annotations

from collections.abc import Sequence

# Hourly variables requested from the weather feed, for scheduled flights and for observed tracks respectively.
WEATHER_VARIABLES = (
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "wind_gusts_10m",
    "pressure_msl",
    "relative_humidity_2m",
    "cloudcover",
    "wind_direction_10m",
    "weather_code",
)
TRACK_WEATHER_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "cloud_cover",
    "visibility",
    "pressure_msl",
    "wind_speed_10m",
    "wind_direction_10m",
    "wind_gusts_10m",
    "weather_code",
)

FLIGHT_COLUMNS = (
    "flight_iata",
    "airline",
    "dep_airport",
    "dep_time_sched",
    "dep_delay",
    "arr_airport",
    "arr_time_sched",
    "arr_delay",
)
RECORD_COLUMNS = (
    "flight_iata",
    "airline",
    *[
        f"{prefix}_{field}"
        for prefix in ("dep", "arr")
        for field in ("airport", "time_sched", "time_actual", "delay")
    ],
)

# Identifies a marketed departure. Codeshares are separate departures that share one physical flight.
DEPARTURE_KEY = ("flight_iata", "dep_airport", "dep_time_sched")
FLIGHT_NUMBER_TIME_KEY = ("flight_iata", "dep_time_sched")
PHYSICAL_FLIGHT_KEY = ("dep_airport", "dep_time_sched", "arr_airport", "arr_time_sched")
READING_KEY = ("airport_iata", "weather_timestamp")


def build_variable_ddl(
    variables: Sequence[str], suffix: str = "", shape: str = "{}"
) -> str:
    """Build the DDL field list for weather variables. The WMO code is an integer and all others are doubles."""
    types = {name: "int" if name == "weather_code" else "double" for name in variables}
    return ", ".join(
        f"{name}{suffix} {shape.format(data_type)}" for name, data_type in types.items()
    )


def build_hourly_schema(time_type: str, variables: Sequence[str]) -> str:
    """Build the weather payload schema: an array of times and one parallel array per variable."""
    return f"struct<time array<{time_type}>, {build_variable_ddl(variables, shape='array<{}>')}>"


FLIGHT_FIELDS = (
    "flight_iata string, airline string, dep_airport string, dep_time_sched timestamp, dep_delay bigint, "
    "arr_airport string, arr_time_sched timestamp, arr_delay bigint"
)
READING_FIELDS = f"airport_iata string, weather_timestamp timestamp, {build_variable_ddl(WEATHER_VARIABLES)}"

_TIMETABLE_ENDPOINT_SCHEMA = "struct<iata_code string, scheduled_time string, delay string, terminal string, gate string>"
_SCENARIO_ENDPOINT_SCHEMA = "struct<icao string, lat double, lon double>"
SCENARIO_FIELDS = f"flight_id string, origin {_SCENARIO_ENDPOINT_SCHEMA}, destination {_SCENARIO_ENDPOINT_SCHEMA}, takeoff_iso string, landing_iso string"

INPUT_SCHEMAS = {
    "flights": f"ingest_seq bigint, {FLIGHT_FIELDS}",
    "weather": f"ingest_seq bigint, {READING_FIELDS}",
    "history_responses": (
        "response_id bigint, airport_iata string, direction string, date_from date, date_to date, "
        "fetched_at timestamp, body string"
    ),
    "timetable": (
        "ingest_seq bigint, airport_iata string, fetched_at timestamp, status string, "
        "flight struct<iata_number string>, airline struct<name string>, "
        f"departure {_TIMETABLE_ENDPOINT_SCHEMA}, arrival {_TIMETABLE_ENDPOINT_SCHEMA}"
    ),
    "weather_responses": (
        "response_id bigint, airport_iata string, feed string, start_date date, end_date date, "
        f"fetched_at timestamp, hourly {build_hourly_schema('string', WEATHER_VARIABLES)}"
    ),
    "tracks": (
        "ingest_seq bigint, query_airport_icao string, direction string, day_utc date, icao24 string, "
        "callsign string, first_seen bigint, last_seen bigint, est_departure_airport string, "
        "est_arrival_airport string"
    ),
    "track_weather": (
        f"payload_id bigint, icao string, day_utc date, hourly {build_hourly_schema('bigint', TRACK_WEATHER_VARIABLES)}"
    ),
    "scenarios": f"ingest_seq bigint, {SCENARIO_FIELDS}",
    "station_readings": "station_id string, airport_iata string, reading_time timestamp, temp double, wspd double",
    "prediction_log": (
        "ingest_seq bigint, flight_iata string, airline string, dep_airport string, dep_time_sched timestamp, "
        "arr_airport string, arr_time_sched timestamp, predicted_dep_delay double, model_path string, "
        "inference_timestamp timestamp"
    ),
    "airports": (
        "airport_id bigint, ident string, type string, name string, latitude_deg double, longitude_deg double, "
        "elevation_ft double, iso_country string, municipality string, scheduled_service string, iata_code string, "
        "keywords string"
    ),
    "coordinate_files": "file_id bigint, kind string, airport_iata string, body string",
}
