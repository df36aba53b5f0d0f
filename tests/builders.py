"""Builders for small test input tables. All flights, airports and payloads are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylag.sources.inputs import InputTables
from skylag.sources.schemas import INPUT_SCHEMAS
from tests.support import at

DAY = date(2026, 1, 7)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Fields missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, *rows):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def append_input_file(data_dir, table, rows):
    """Append the rows to an input table as one Parquet file."""
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(rows, INPUT_SCHEMAS[table])
    )
    filename = f"part-{len(list(path.iterdir())):03d}.parquet"
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, path / f".{filename}")
    (path / f".{filename}").rename(path / filename)


def make_data_folder(spark, data_dir, **tables):
    """Create a data directory with the given rows per table, leaving all other tables empty."""
    for table in INPUT_SCHEMAS:
        append_input_file(data_dir, table, tables.get(table, []))
    return InputTables(spark, str(data_dir))


def flight(
    seq,
    number="ab1",
    origin="qxa",
    departs="08:00",
    delay=0,
    destination="qxd",
    arrives="10:00",
    **overrides,
):
    return {
        "ingest_seq": seq,
        "flight_iata": number,
        "airline": "Test Air",
        "dep_airport": origin,
        "dep_time_sched": at(departs) if isinstance(departs, str) else departs,
        "dep_delay": delay,
        "arr_airport": destination,
        "arr_time_sched": at(arrives) if isinstance(arrives, str) else arrives,
        "arr_delay": delay,
        **overrides,
    }


def reading(seq, airport="qxa", time="08:00", temperature=1.0, **overrides):
    timestamp = at(time) if isinstance(time, str) else time
    return {
        "ingest_seq": seq,
        "airport_iata": airport,
        "weather_timestamp": timestamp,
        "temperature_2m": temperature,
        **overrides,
    }


def record(
    number="ab1",
    origin="qxa",
    departs="08:00",
    delay=0,
    destination="qxd",
    arrives="10:00",
    day=DAY,
):
    """Build a flight record in the schedule feed's raw format."""
    return {
        "status": "landed",
        "departure": {
            "iataCode": origin,
            "scheduledTime": f"{day}t{departs}:00.000",
            "delay": delay,
        },
        "arrival": {
            "iataCode": destination,
            "scheduledTime": f"{day}t{arrives}:00.000",
        },
        "airline": {"name": "Test Air", "iataCode": "q3"},
        "flight": {"iataNumber": number},
    }


def make_response(
    response_id, body, airport="QXA", direction="departure", first=DAY, last=DAY
):
    return {
        "response_id": response_id,
        "airport_iata": airport,
        "direction": direction,
        "date_from": first,
        "date_to": last,
        "fetched_at": at("2026-01-11 04:00"),
        "body": json.dumps(body) if isinstance(body, (list, dict)) else body,
    }


def weather_response(
    response_id,
    times,
    temperatures,
    airport="QXA",
    feed="archive",
    fetched="2026-01-11 04:00",
    **hourly_fields,
):
    return {
        "response_id": response_id,
        "airport_iata": airport,
        "feed": feed,
        "start_date": DAY,
        "end_date": DAY,
        "fetched_at": at(fetched),
        "hourly": {"time": times, "temperature_2m": temperatures, **hourly_fields},
    }


def timetable_row(
    seq,
    number,
    departs,
    fetched="2026-01-11 06:00",
    airport="QXA",
    arrives="2026-01-15T10:00",
    delay=None,
):
    return {
        "ingest_seq": seq,
        "airport_iata": airport,
        "fetched_at": at(fetched),
        "flight": {"iata_number": number},
        "airline": {"name": "Test Air"},
        "departure": {"iata_code": airport, "scheduled_time": departs, "delay": delay},
        "arrival": {"iata_code": "QXD", "scheduled_time": arrives},
    }


def make_airport(
    airport_id,
    ident,
    lat=50.0,
    lon=10.0,
    kind="large_airport",
    service="yes",
    iata=None,
):
    return {
        "airport_id": airport_id,
        "ident": ident,
        "type": kind,
        "name": f"{ident} Field",
        "latitude_deg": lat,
        "longitude_deg": lon,
        "scheduled_service": service,
        "iata_code": iata,
    }


def to_epoch_seconds(text):
    return int((at(text) - at("1970-01-01 00:00")).total_seconds())


def track(
    seq, takeoff="08:00", seconds=3600, origin="XQXA", destination="XQXD", **overrides
):
    start = to_epoch_seconds(takeoff) if isinstance(takeoff, str) else takeoff
    return {
        "ingest_seq": seq,
        "query_airport_icao": "XQXA",
        "direction": "departure",
        "day_utc": DAY,
        "icao24": "f00001",
        "callsign": "TST1  ",
        "first_seen": start,
        "last_seen": start + seconds,
        "est_departure_airport": origin,
        "est_arrival_airport": destination,
        **overrides,
    }


def make_day_payload(payload_id, icao, temperatures, day=DAY, **hourly_fields):
    """Build a cached weather payload from a mapping of time to temperature."""
    hourly = {
        "time": [to_epoch_seconds(time) for time in temperatures],
        "temperature_2m": list(temperatures.values()),
        **hourly_fields,
    }
    return {"payload_id": payload_id, "icao": icao, "day_utc": day, "hourly": hourly}


def scenario(
    seq,
    origin="XQXA",
    destination="XQXD",
    takeoff="2026-01-07T08:00Z",
    landing="2026-01-07T09:00Z",
    **overrides,
):
    return {
        "ingest_seq": seq,
        "origin": {"icao": origin, "lat": 50.0, "lon": 10.0},
        "destination": {"icao": destination, "lat": 55.0, "lon": 12.0},
        "takeoff_iso": takeoff,
        "landing_iso": landing,
        **overrides,
    }
