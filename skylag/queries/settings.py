"""Airport network and date settings for the built-in queries. Results never depend on the system clock."""

from datetime import date, datetime, timedelta, timezone

RUN_TIME = datetime(2026, 1, 11, 6, tzinfo=timezone.utc)
RUN_DATE = RUN_TIME.date()
HISTORY_START = date(2025, 1, 11)
HISTORY_END = date(2026, 1, 7)
LAST_HISTORY_WEEK = tuple(HISTORY_END - timedelta(days) for days in range(6, -1, -1))

HUBS = ("qxa", "qxb", "qxc", "qxd", "qxe", "qxf", "qxg", "qxh", "qxi", "qxj")
HOME_AIRPORT = "qxd"
HOME_AIRLINE = "q3"

TOURNAMENT_HUBS = HUBS[:6]
HOUR_SLOT_ORIGINS = HUBS[:3]
HOME_ROUTE_ORIGINS = HUBS[:3]
SEQUENCE_AIRPORT = "qxb"
