"""Feed payload parsing and raw file ingestion, including logging of invalid input."""

import json
import os
from datetime import date
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from skylag.files import Folder
from skylag.jobs.landing import import_landed_files
from skylag.sources import airports, landed_files, landing, schedule_feed, weather_feed
from skylag.sources.inputs import InputTables
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.scenarios import load_scenarios
from skylag.sources.schemas import INPUT_SCHEMAS
from tests.builders import (
    DAY,
    make_airport,
    to_epoch_seconds,
    record,
    make_response,
    scenario,
    weather_response,
)
from tests.support import at, collect_sorted_rows, stopping


def test_missing_nested_fields_default_to_null_and_zero_delay(make_inputs):
    body = [None, {"departure": {"scheduledTime": "bad", "iataCode": " QXA"}}]
    records_df = schedule_feed.parse_flight_records(
        make_inputs(history_responses=[make_response(1, body)]).read(
            "history_responses"
        )
    )
    actual = collect_sorted_rows(
        records_df,
        "position",
        "airline",
        "dep_airport",
        "dep_time_sched",
        "dep_delay",
        "arr_delay",
    )
    assert actual == [(1, None, "qxa", None, 0, 0)]


def test_failed_schedule_responses_are_logged_once_each(make_inputs, caplog):
    # The bodies are deliberately corrupted for this test.
    bodies = [[record()], {"error": "none"}, json.dumps([record()])[:-9], None, [1, 2]]
    inputs = make_inputs(
        history_responses=[
            make_response(response_id, body) for response_id, body in enumerate(bodies)
        ]
    )
    assert collect_sorted_rows(
        schedule_feed.load_flight_records(inputs.read("history_responses")),
        "response_id",
    ) == [(0,)]
    skipped = [
        (1, "qxa", "error"),
        (2, "qxa", "unreadable"),
        (3, "qxa", "empty"),
        (4, "qxa", "empty"),
    ]
    assert f"Skipped schedule responses: 4, starting with {skipped}" in caplog.text


def test_ragged_payload_is_skipped_but_null_array_yields_nulls(make_inputs, caplog):
    times = ["2026-01-07T08:00", "n/a", "2026-01-07T10:00"]
    responses = [
        weather_response(1, times, None),
        weather_response(2, times, [1.0]),
        weather_response(3, [], []),
    ]
    hourly_df = weather_feed.load_hourly_readings(
        make_inputs(weather_responses=responses).read("weather_responses"), "archive"
    )
    assert collect_sorted_rows(
        hourly_df, "response_id", "position", "temperature_2m"
    ) == [(1, 0, None), (1, 2, None)]
    assert "[(2, 'QXA', 'ragged'), (3, 'QXA', 'failed')]" in caplog.text


def test_date_range_filter_respects_utc_offsets(make_inputs):
    times = [
        "2026-01-06T23:00-02:00",
        "2026-01-08T01:00+02:00",
        "2026-01-07T01:00+02:00",
        "2026-01-09T00:00",
    ]
    inputs = make_inputs(
        weather_responses=[
            weather_response(n, [time], [1.0]) for n, time in enumerate(times)
        ]
    )
    assert collect_sorted_rows(
        weather_feed.parse_hourly_readings(
            inputs.read("weather_responses"), "archive", DAY, DAY
        ),
        "response_id",
    ) == [(0,), (1,)]
    assert (
        weather_feed.parse_hourly_readings(
            inputs.read("weather_responses"), "archive", DAY, date.max
        ).count()
        == 3
    )


def test_stream_over_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        InputTables(spark, str(tmp_path)).stream("flights")


def test_airports_can_be_selected_by_code(make_inputs, caplog):
    entries = [make_airport(1, "xqxa", kind="heliport"), make_airport(2, "XQXB")]
    catalog_df = airports.build_airport_catalog(
        make_inputs(airports=entries).read("airports")
    )
    assert collect_sorted_rows(
        airports.select_airports(catalog_df, [" xqxa", "typo"]), "icao"
    ) == [("XQXA",)]
    assert "not in the catalog: 1, starting with [('TYPO',)]" in caplog.text
    assert airports.select_airports(catalog_df, []).count() == 0


def test_malformed_cache_is_logged_and_zero_coordinates_are_valid(make_inputs, caplog):
    valid_json = (
        '{"QXA": {"lat": 0, "lon": 0}, "qxb": {"lat": "1", "lon": 2}, "note": "text"}'
    )
    inputs = make_inputs(
        coordinate_files=[
            (1, "cache", None, valid_json[:-5]),
            (2, "cache", None, valid_json),
        ]
    )
    assert collect_sorted_rows(
        airports.parse_cached_coordinates(inputs.read("coordinate_files"))
    ) == [("qxa", 0.0, 0.0, 2)]
    assert "Malformed coordinate caches: 1" in caplog.text


def test_scenario_ids_use_raw_codes_and_invalid_scenarios_are_counted(
    make_inputs, caplog
):
    rows = [
        scenario(0, origin="xqxa "),
        *[scenario(n, landing="tbd") for n in range(1, 13)],
    ]
    scenarios_df = load_scenarios(make_inputs(scenarios=rows).read("scenarios"))
    assert collect_sorted_rows(scenarios_df, "flight_id", "origin_icao") == [
        (f"xqxa -XQXD-{to_epoch_seconds('08:00')}", "XQXA")
    ]
    assert "Invalid scenarios: 12, starting with [(1, 'landing_ts')" in caplog.text


@pytest.fixture
def put(tmp_path):
    """Return a function that writes a synthetic raw file to the landing directory with a given modification time."""

    def write_file(name, content, modified_at="2026-01-11 04:00"):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            content if isinstance(content, str) else json.dumps(content, indent=1),
            "utf-8",
        )
        os.utime(path, (to_epoch_seconds(modified_at), to_epoch_seconds(modified_at)))
        return str(path)

    return write_file


def test_catalog_csv_is_read_by_header_name(spark, put):
    csv_text = 'name,unused,ident,latitude_deg\n"Ærø, ""North""\nField",x,xqxa,55.5\nSecond,x,XQXA,\n'
    catalog_df = airports.build_airport_catalog(
        landing.read_airport_csv(spark, put("airports.csv", csv_text))
    )
    assert collect_sorted_rows(catalog_df, "icao", "name", "latitude_deg", "type") == [
        ("XQXA", 'Ærø, "North"\nField', 55.5, None)
    ]


def test_scenario_file_preserves_array_order(spark, put):
    path = put(
        "what-if.json",
        [scenario(0, flight_id="first"), "junk", scenario(0, flight_id="second")],
    )
    scenarios_df = load_scenarios(landing.read_scenario_files(spark, path))
    assert [
        flight_id
        for _, flight_id in collect_sorted_rows(scenarios_df, "ingest_seq", "flight_id")
    ] == ["first", "second"]


def test_landed_files_are_imported_into_input_tables(spark, put, tmp_path):
    partition_dir = f"history_responses/airport_iata=QXA/direction=departure/date_from={DAY}/date_to={DAY}"
    put(f"{partition_dir}/a.json", [record("late1")], modified_at="2026-01-11 05:00")
    put(f"{partition_dir}/b.json", [record("ab1"), record("ab2")])
    put("timetable/airport_iata=QXA/snapshot.json", [record("ab3", delay=7)])
    weather_payload = {
        "hourly": {
            "time": ["2026-01-07T08:00"],
            "temperature_2m": [3],
            "weather_code": [61],
        }
    }
    put(
        f"weather_responses/airport_iata=QXA/feed=archive/start_date={DAY}/end_date={DAY}/a.json",
        weather_payload,
    )
    put(
        f"track_weather/icao=XQXA/day_utc={DAY}/a.json",
        {"hourly": {"time": [3600], "visibility": [900.0]}},
    )
    track_record = {
        "icao24": "f00001",
        "callsign": "TST1 ",
        "firstSeen": 10,
        "lastSeen": 20,
        "estArrivalAirport": "xqxd",
    }
    put(
        f"tracks/query_airport_icao=XQXA/direction=departure/day_utc={DAY}/a.json",
        [track_record],
    )
    put("coordinate_files/kind=cache/all.json", {"qxa": {"lat": 1.0, "lon": 2.0}})
    put(
        "coordinate_files/kind=lookup/QXB.json",
        [{"latitudeAirport": 3.0, "longitudeAirport": 4.0}],
    )
    put(
        "station_readings/airport_iata=QXA/station_id=007/a.csv",
        "time,temp,wspd\n2026-01-07 08:00:00,1.5,\n",
    )
    put("airports/all.csv", "ident,name\nxqxa,First\nXQXA,Second\n")

    inputs = InputTables(spark, str(tmp_path / "data"))
    assert import_landed_files(str(tmp_path / "landing"), inputs).count() == 10
    assert import_landed_files(str(tmp_path / "landing"), inputs).count() == 0

    records_df = schedule_feed.parse_flight_records(inputs.read("history_responses"))
    assert collect_sorted_rows(
        records_df, "response_id", "position", "flight_iata"
    ) == [(1, 0, "AB1"), (1, 1, "AB2"), (2, 0, "LATE1")]
    timetable_df = schedule_feed.parse_timetable_flights(inputs.read("timetable"))
    expected_snapshot = (at("2026-01-11 04:00"), "AB3", at("08:00"), 7)
    assert collect_sorted_rows(
        timetable_df, "fetched_at", "flight_iata", "dep_time_sched", "dep_delay"
    ) == [expected_snapshot]
    archive_df = weather_feed.parse_hourly_readings(
        inputs.read("weather_responses"), "archive"
    )
    assert collect_sorted_rows(
        archive_df, "airport_iata", "temperature_2m", "weather_code"
    ) == [("qxa", 3.0, 61)]
    track_weather_df = weather_feed.parse_track_weather(inputs.read("track_weather"))
    assert collect_sorted_rows(track_weather_df, "icao", "epoch_sec", "visibility") == [
        ("XQXA", 3600, 900.0)
    ]
    assert collect_sorted_rows(
        inputs.tracks, "day_utc", "callsign", "last_seen", "est_arrival_airport"
    ) == [(DAY, "TST1", 20, "XQXD")]
    coordinates_df = airports.resolve_airport_coordinates(
        inputs.read("coordinate_files")
    )
    assert collect_sorted_rows(coordinates_df) == [
        ("qxa", 1.0, 2.0, "cache"),
        ("qxb", 3.0, 4.0, "lookup"),
    ]
    assert collect_sorted_rows(inputs.station_readings) == [
        ("007", "qxa", at("08:00"), 1.5, None)
    ]
    assert collect_sorted_rows(
        airports.build_airport_catalog(inputs.read("airports")), "icao", "name"
    ) == [("XQXA", "First")]
    assert [table for table in INPUT_SCHEMAS if inputs.read(table).isEmpty()] == [
        "flights",
        "weather",
        "scenarios",
        "prediction_log",
    ]


def test_files_are_imported_exactly_once_across_runs_and_failures(
    spark, put, tmp_path, caplog
):
    inputs = InputTables(spark, str(tmp_path / "data"))
    landing_dir = str(tmp_path / "landing")
    partition_dir = f"history_responses/airport_iata=%20Q XA/direction=departure/date_from={DAY}/date_to={DAY}"
    import_landed_files(landing_dir, inputs)
    put(f"{partition_dir}/b.json", [record()])
    import_landed_files(landing_dir, inputs)
    put(f"{partition_dir}/a+same.json", [record()], modified_at="2020-01-01 00:00")
    put(
        f"{partition_dir}/fetched_at=2026-01-11T06%3A00+01%3A00/response_id=77/empty.json",
        "",
    )
    for failure_point in ((KeyedTable, "insert_new"), (Folder, "move")):
        with stopping(*failure_point):
            import_landed_files(landing_dir, inputs)
        assert inputs.read("history_responses").count() == 1
    assert collect_sorted_rows(
        import_landed_files(landing_dir, inputs), "file_id", "import_run"
    ) == [(2, 3), (3, 3)]

    outcomes_df = schedule_feed.classify_responses(inputs.read("history_responses"))
    assert collect_sorted_rows(
        outcomes_df, "response_id", "airport_iata", "fetched_at", "outcome"
    ) == [
        (1, "q xa", at("2026-01-11 04:00"), "records"),
        (2, "q xa", at("2020-01-01 00:00"), "records"),
        (77, "q xa", at("2026-01-11 05:00"), "empty"),
    ]
    assert "Files that gave no rows for history_responses: 1" in caplog.text


def test_file_listing_is_distributed_and_collects_no_paths_to_driver(
    spark, put, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed_files, "FOLDERS_PER_TASK", 2)
    names = [
        f"/airport_iata={code}/day={day}/ü [{day}].json"
        for code in "abcd"
        for day in range(3)
    ]
    for name in (*names, "/_staging/a.json", "/.a.json.crc", "/a.json._COPYING_"):
        put(name[1:], "" if "day=1" in name else name)
    imported_files_df = landed_files.LandedFiles.find(
        spark, str(tmp_path / "landing")
    ).listing.filter("file_id <= 4")

    df_class = type(imported_files_df)
    collected_dtypes = []

    def collect_spy(df, original_collect=df_class.collect):
        collected_dtypes.extend(df.dtypes)
        return original_collect(df)

    with mock.patch.multiple(
        df_class,
        collect=collect_spy,
        toArrow=None,
        toLocalIterator=None,
        inputFiles=None,
    ):
        bodies_df = landed_files.LandedFiles.find(
            spark, str(tmp_path / "landing"), imported_files_df
        ).bodies()
    assert {data_type for _, data_type in collected_dtypes} <= {"int", "bigint"}
    expected = [
        (file_id, name, "" if "day=1" in name else name)
        for file_id, name in enumerate(names, start=1)
    ]
    assert (
        collect_sorted_rows(bodies_df, "file_id", "file_name", "body") == expected[4:]
    )


def test_csv_files_are_read_in_batches_and_imported_files_are_skipped(
    spark, put, tmp_path, monkeypatch
):
    monkeypatch.setattr(landed_files, "PATHS_PER_READ", 2)
    # Deliberately corrupted, so that reading it fails.
    put("station_id=0/old.csv", "not,the,header\n1,2,3\n")
    imported_files_df = landed_files.LandedFiles.find(
        spark, str(tmp_path / "landing")
    ).listing
    for n, name in enumerate(["a+b %20.csv", "é[1]*.csv", "{x}.csv"], start=1):
        put(f"station_id={n}/{name}", f"time,temp,wspd\n2026-01-07 08:00,{n},\n")
    readings_df = landing.station_readings(
        landed_files.LandedFiles.find(
            spark, str(tmp_path / "landing"), imported_files_df
        )
    )
    assert collect_sorted_rows(readings_df, "station_id", "temp", "file_id") == [
        ("1", 1.0, 2),
        ("2", 2.0, 3),
        ("3", 3.0, 4),
    ]
