"""Generate synthetic input tables by sampling every value from a small pool of edge cases.

This produces duplicate keys, tied and boundary timestamps, and combinations of nulls, NaN and malformed text.
"""

import json
import random
from datetime import date, timedelta

from skylag.sources.schemas import TRACK_WEATHER_VARIABLES, WEATHER_VARIABLES
from tests.builders import to_epoch_seconds
from tests.support import at

NAN = float("nan")
IATA_CODES = ["qxa", "qxa", "QXA", " qxb ", "qxb", "qxd", "QXD ", "zzz", "yyy", ""]
ICAO_CODES = ["XQXA", "xqxa", " XQXB", "XQXD", "XQXD", "NOPOS", "SMALL", "NONE"]
FLIGHT_NUMBERS = ["ab1", "AB1 ", "ab2", "cd3", "ef4", "gh5", "", None]
AIRLINES = [
    "Test Air",
    "",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash\\",
    "null",
    "nan",
    "škå",
    None,
]
DELAYS = [-7, -1, 0, 0, 4, 5, 6, 14, 15, 180, 181, 900, 2, 3, 30, 45, 60, 9, 11, None]
DELAY_TEXTS = ["12", "-3", "12.0", "12.5", "", "n/a", None]
PAST_TIMES = [
    "2025-01-10 23:59",
    "2025-01-11 00:00",
    "2025-12-31 23:30",
    "2026-01-03 05:59",
    "2026-01-08 00:00",
]
PAST_TIMES += [
    f"2026-01-07 {time_of_day}"
    for time_of_day in (
        "00:00",
        "06:00",
        "08:00",
        "08:30",
        "08:59:59.5",
        "09:00",
        "21:00",
        "23:00",
    )
]
UPCOMING_TIMES = [
    "2026-01-11 05:59:59",
    "2026-01-11 06:00",
    "2026-01-11 07:00",
    "2026-01-11 07:45",
    "2026-01-12 06:00",
]
UPCOMING_TIMES += ["2026-01-12 06:00:01", "2026-01-14 06:00", "2026-01-14 06:00:01"]
FETCH_TIMES = [
    "2026-01-10 06:00",
    "2026-01-11 03:00",
    "2026-01-11 06:00",
    "2026-01-11 06:00",
    "2026-01-11 06:00:01",
]
BAD_TIMES = [
    None,
    "",
    "tbd",
    "2026-02-30T08:00",
    "2026-01-07",
    "2026-01-07T24:00",
    "2026-01-07T08:00 x",
]
BAD_BODIES = [
    None,
    "",
    " \n",
    "[]",
    "[null, 3]",
    '{"error": null}',
    '{"ok": 1}',
    "<html>",
    '[{"status": "lan',
    "null",
    "[{}] x",
]
DAYS = [
    date(2025, 1, 10),
    date(2026, 1, 6),
    date(2026, 1, 7),
    date(2026, 1, 7),
    date(2026, 1, 8),
    date(2026, 1, 10),
]
WEATHER_VALUES = [
    -30.0,
    0.0,
    2.5,
    2.6,
    10.0,
    15.0,
    15.1,
    22.4,
    22.5,
    337.5,
    360.0,
    3.0,
    7.0,
    12.0,
    45.0,
    90.0,
    200.0,
    NAN,
    None,
]


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def build(self):
        return {
            "flights": self.table("ingest_seq", 700, self.flight),
            "weather": self.table("ingest_seq", 90, self.reading),
            "history_responses": self.table("response_id", 70, self.history_response),
            "timetable": self.table("ingest_seq", 500, self.timetable_row),
            "weather_responses": self.table("response_id", 90, self.weather_response),
            "tracks": self.table("ingest_seq", 900, self.track),
            "track_weather": self.table("payload_id", 25, self.payload),
            "scenarios": self.table("ingest_seq", 150, self.scenario),
            "station_readings": self.station_readings(),
            "prediction_log": self.table("ingest_seq", 400, self.prediction),
            "airports": self.airports(),
            "coordinate_files": self.table("file_id", 60, self.coordinate_file),
        }

    def table(self, id_column, n_rows, make_row):
        return [
            {id_column: row_id, **make_row()}
            for row_id in self.random.sample(range(-50, 10 * n_rows), n_rows)
        ]

    def maybe(self, value, null_probability=0.08):
        return None if self.random.random() < null_probability else value

    def time_text(self, times):
        if self.random.random() < 0.1:
            return self.pick(BAD_TIMES)
        offset_hours, tz_suffix = self.pick(
            [(0, ""), (0, "Z"), (1, "+01:00"), (-5.5, "-05:30")]
        )
        local_time = at(self.pick(times)) + timedelta(hours=offset_hours)
        precision = (
            "milliseconds"
            if local_time.second
            else self.pick(["minutes", "seconds", "milliseconds"])
        )
        return local_time.isoformat(self.pick("Tt "), precision) + tz_suffix

    def value(self, variable):
        return (
            self.pick([0, 3, 48, 61, 77, None])
            if variable == "weather_code"
            else self.pick(WEATHER_VALUES)
        )

    def hourly(self, times, variables):
        series = {
            name: self.maybe([self.value(name) for _ in times]) for name in variables
        }
        if self.random.random() < 0.15:
            series["precipitation"] = [0.0] * self.pick([0, 1, 30])
        return self.maybe({"time": self.maybe(times), **series})

    def flight(self):
        row = {"flight_iata": self.pick(FLIGHT_NUMBERS), "airline": self.pick(AIRLINES)}
        for prefix in ("dep", "arr"):
            row[f"{prefix}_airport"] = self.maybe(self.pick(IATA_CODES))
            row[f"{prefix}_time_sched"] = self.maybe(at(self.pick(PAST_TIMES)))
            row[f"{prefix}_delay"] = self.pick(DELAYS)
        return row

    def reading(self):
        key = {
            "airport_iata": self.maybe(self.pick(IATA_CODES[:7])),
            "weather_timestamp": self.maybe(at(self.pick(PAST_TIMES[1:]))),
        }
        return {**key, **{name: self.value(name) for name in WEATHER_VARIABLES}}

    def record(self):
        def make_endpoint():
            times = {
                "scheduledTime": self.time_text(PAST_TIMES),
                "actualTime": self.time_text(PAST_TIMES),
            }
            return self.maybe(
                {
                    "iataCode": self.maybe(self.pick(IATA_CODES)),
                    "delay": self.pick([7, 7.0, *DELAY_TEXTS]),
                    **times,
                }
            )

        if self.random.random() < 0.03:
            return self.pick(
                [
                    None,
                    5,
                    "text",
                    [],
                    {},
                    {"departure": "text", "flight": {"iataNumber": "ab1"}},
                ]
            )
        airline = {
            "name": self.pick(AIRLINES),
            "iataCode": self.pick(["q3", " Q3", "zz", None]),
        }
        optional_fields = {
            "airline": airline,
            "flight": {"iataNumber": self.pick(FLIGHT_NUMBERS)},
            "status": self.pick(["landed", "", None]),
        }
        return {
            "departure": make_endpoint(),
            "arrival": make_endpoint(),
            **{
                name: value
                for name, value in optional_fields.items()
                if self.maybe(True)
            },
        }

    def history_response(self):
        start_date = self.pick(DAYS)
        valid_body = json.dumps(
            [self.record() for _ in range(15)], indent=self.pick([None, 2])
        )
        return {
            "airport_iata": self.pick(IATA_CODES),
            "direction": self.pick(["departure", "departure", "arrival"]),
            "date_from": start_date,
            "date_to": start_date + timedelta(self.pick([0, 0, 0, 1])),
            "fetched_at": at(self.pick(FETCH_TIMES)),
            "body": self.pick([valid_body, valid_body, self.pick(BAD_BODIES)]),
        }

    def timetable_row(self):
        def make_endpoint():
            fields = {
                "scheduled_time": self.time_text(UPCOMING_TIMES),
                "delay": self.pick(DELAY_TEXTS),
            }
            return self.maybe(
                {"iata_code": self.maybe(self.pick(IATA_CODES[:6])), **fields}
            )

        return {
            "airport_iata": self.pick(IATA_CODES[:6]),
            "fetched_at": at(self.pick(FETCH_TIMES)),
            "flight": self.maybe({"iata_number": self.pick(FLIGHT_NUMBERS)}),
            "airline": self.maybe({"name": self.pick(AIRLINES)}),
            "departure": make_endpoint(),
            "arrival": make_endpoint(),
        }

    def weather_response(self):
        feed = self.pick(["archive", "forecast"])
        start_date = self.pick(DAYS)
        times = [
            self.time_text(PAST_TIMES if feed == "archive" else UPCOMING_TIMES)
            for _ in range(self.pick([0, 2, 3, 10]))
        ]
        return {
            "airport_iata": self.pick(IATA_CODES),
            "feed": feed,
            "start_date": start_date,
            "end_date": start_date + timedelta(self.pick([0, 0, 1])),
            "fetched_at": at(self.pick(FETCH_TIMES)),
            "hourly": self.hourly(times, WEATHER_VARIABLES),
        }

    def track(self):
        first_seen = to_epoch_seconds(
            self.pick(
                [
                    "2026-01-06 23:30",
                    "00:15",
                    "08:00",
                    "08:45",
                    "23:30",
                    "2026-01-09 12:00",
                ]
            )
        )
        return {
            "query_airport_icao": self.pick(ICAO_CODES),
            "direction": self.pick(["departure", "arrival"]),
            "day_utc": self.pick(DAYS[3:]),
            "icao24": self.maybe("f00001"),
            "callsign": self.pick(["TST1", "TST1  ", "  ", "", None]),
            "first_seen": self.maybe(first_seen),
            "last_seen": self.maybe(
                first_seen + self.pick([-5, 600, 601, 3600, 4001, 5400, 35_999, 36_000])
            ),
            "est_departure_airport": self.maybe(self.pick(ICAO_CODES)),
            "est_arrival_airport": self.maybe(self.pick(ICAO_CODES)),
        }

    def payload(self):
        candidate_times = [
            *PAST_TIMES[3:],
            "2026-01-05 23:00",
            "2026-01-06 00:00",
            "2026-01-09 23:00",
            "2026-01-10 00:00",
            *UPCOMING_TIMES[1:5],
        ]
        times = [
            self.maybe(to_epoch_seconds(self.pick(candidate_times)))
            for _ in range(self.pick([0, 3, 6, 9]))
        ]
        return {
            "icao": self.pick(ICAO_CODES),
            "day_utc": self.pick(DAYS),
            "hourly": self.hourly(times, TRACK_WEATHER_VARIABLES),
        }

    def scenario(self):
        def make_endpoint():
            return self.maybe(
                {
                    "icao": self.maybe(self.pick(ICAO_CODES)),
                    "lat": self.pick(WEATHER_VALUES),
                    "lon": self.pick(WEATHER_VALUES),
                }
            )

        times = {
            "takeoff_iso": self.time_text(PAST_TIMES),
            "landing_iso": self.time_text(PAST_TIMES),
        }
        return {
            "flight_id": self.pick(["A-1", "", None]),
            "origin": make_endpoint(),
            "destination": make_endpoint(),
            **times,
        }

    def station_readings(self):
        rows = [
            {
                "station_id": station,
                "airport_iata": airport,
                "reading_time": at(time),
                "temp": self.maybe(self.pick(WEATHER_VALUES), 0.5),
                "wspd": (
                    None
                    if station == "002"
                    else self.maybe(self.pick(WEATHER_VALUES), 0.5)
                ),
            }
            for station, airport in (("001", "QXA"), ("002", " qxa"), ("010", "qxd"))
            for time in self.random.sample(PAST_TIMES, 9)
        ]
        return rows + self.random.sample(rows, 6)

    def prediction(self):
        row = self.flight()
        if row["dep_airport"] in ("qxa", "zzz"):
            row["dep_time_sched"] = at(self.pick(UPCOMING_TIMES))
        inference_time = at(
            self.pick(
                [
                    "2026-01-06 06:00",
                    "2026-01-07 23:59:59",
                    "2026-01-08 00:00",
                    "2026-01-09 06:00",
                ]
            )
        )
        predicted_delay = self.pick([-0.5, 4.9, 5.0, 14.99, 15.0, NAN, None])
        return {
            **row,
            "predicted_dep_delay": predicted_delay,
            "model_path": self.pick("abc"),
            "inference_timestamp": inference_time,
        }

    def airports(self):
        rows = [
            ("xqxa ", "large_airport", "yes", 80.0, "qxa"),
            ("XQXA", "closed", "no", 1.0, "QXA"),
            ("XQXB", "medium_airport", "yes", -33.0, " QXB"),
            ("XQXD", "large_airport", "yes", 0.0, None),
            ("NOPOS", "large_airport", "yes", NAN, "QXD"),
            ("SMALL", "small_airport", "yes", 5.0, "QXD"),
            ("small", "large_airport", "yes", 6.0, "ZZZ"),
            (None, "large_airport", None, 7.0, "YYY"),
        ]
        columns = ("ident", "type", "scheduled_service", "latitude_deg", "iata_code")
        return [
            {
                "airport_id": airport_id,
                "name": self.pick(AIRLINES),
                "longitude_deg": 179.999,
                **dict(zip(columns, row)),
            }
            for airport_id, row in enumerate(rows)
        ]

    def coordinate_file(self):
        def sample_coordinate():
            return self.pick([0, 12.25, -3, 51.4700, "12.5", None, True])

        if self.random.random() < 0.4:
            cache_entries = {
                code: self.pick(
                    [{"lat": sample_coordinate(), "lon": sample_coordinate()}] * 4
                    + [None, 5, {}]
                )
                for code in IATA_CODES[:5]
            }
            return {
                "kind": "cache",
                "body": self.pick(
                    [json.dumps(cache_entries)] * 3 + [self.pick(BAD_BODIES)]
                ),
            }
        lookup_results = [
            self.maybe(
                {"latitudeAirport": sample_coordinate(), "longitudeAirport": 2.5}
            )
            for _ in range(self.pick([1, 2]))
        ]
        body = self.pick([json.dumps(lookup_results)] * 3 + [self.pick(BAD_BODIES)])
        return {
            "kind": "lookup",
            "airport_iata": self.maybe(self.pick(IATA_CODES)),
            "body": body,
        }
