"""Running delay statistics per airport, updated incrementally as flight rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylag.operators.dedup import top_n_per_key
from skylag.operators.joins import lookup_join
from skylag.operators.statistics import compute_moments, merge_moments
from skylag.plans.delay_reports import AIRPORT_HOUR_KEYS, with_departure_hour
from skylag.plans.flights import (
    MOMENTUM_WINDOW_SIZE,
    TIME_ORDER,
    physical_flights,
    filter_known_departures,
)
from skylag.session import materialize
from skylag.sources.cleaning import clean_flights
from skylag.sources.keyed_table import KeyedTable, TableSpec
from skylag.sources.schemas import DEPARTURE_KEY, PHYSICAL_FLIGHT_KEY
from skylag.streaming.runner import run_stream

COUNTED_DEPARTURES = TableSpec(
    name="counted_departures",
    version=1,
    schema="ingest_seq bigint, flight_iata string, dep_airport string, dep_time_sched timestamp, dep_delay bigint",
    key=DEPARTURE_KEY,
    precedence=("~ingest_seq",),
    event_time="dep_time_sched",
)
HOURLY_PROFILE = TableSpec(
    name="hourly_delay_profile",
    version=1,
    schema=(
        "dep_airport string, dep_hour int, n_rows bigint, n_values bigint, mean double, squared_deviation double, "
        "counted_through int"
    ),
    key=AIRPORT_HOUR_KEYS,
)
RECENT_DEPARTURES = TableSpec(
    name="recent_departures",
    version=1,
    schema=(
        "ingest_seq bigint, dep_airport string, dep_time_sched timestamp, arr_airport string, "
        "arr_time_sched timestamp, dep_delay bigint"
    ),
    key=PHYSICAL_FLIGHT_KEY,
)
DELAY_MOMENTUM = TableSpec(
    name="delay_momentum",
    version=1,
    schema="dep_airport string, n_recent int, last_departure timestamp, prev_10_avg_delay double",
    key=("dep_airport",),
)


class HourlyDelayProfile:
    """Maintains the departure count and the mean and standard deviation of delay per airport and hour of day.

    Each micro-batch reads the already counted keys for its own dates only, and merges just the new departures into
    the aggregates.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.counted = KeyedTable(spark, store, COUNTED_DEPARTURES)
        self.profile = KeyedTable(spark, store, HOURLY_PROFILE)

    def follow(self, flights: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that updates the statistics from a stream of raw flight rows."""
        departures = filter_known_departures(clean_flights(flights)).select(
            "ingest_seq", *DEPARTURE_KEY, "dep_delay"
        )
        return run_stream(departures, self.update, self.profile, interval)

    def update(self, departures: DataFrame) -> None:
        self.counted.insert_new(departures)
        # The profile records the last commit it includes, so a failure between the two writes loses no data.
        current = self.profile.read()
        latest_commit = self.counted.last_commit()
        applied_commit = current.agg(F.max("counted_through")).first()[0] or 0
        if applied_commit < latest_commit:
            increment = compute_moments(
                with_departure_hour(self.counted.read_since(applied_commit)),
                AIRPORT_HOUR_KEYS,
                "dep_delay",
            )
            merged = merge_moments(
                increment.unionByName(current.select(*increment.columns)),
                AIRPORT_HOUR_KEYS,
            )
            self.profile.replace(
                merged.withColumn("counted_through", F.lit(latest_commit))
            )

    def read(self) -> DataFrame:
        return self.profile.read().selectExpr(
            *AIRPORT_HOUR_KEYS,
            "n_rows AS n_flights",
            "mean AS mean_delay",
            "sqrt(try_divide(squared_deviation, n_values - 1)) AS std_delay",
        )


class DelayMomentum:
    """Maintains each airport's mean delay over its ten latest physical departures; null unless all ten have a delay.

    The state holds the latest flights per airport. Rows may arrive out of order.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.recent = KeyedTable(spark, store, RECENT_DEPARTURES)
        self.momentum = KeyedTable(spark, store, DELAY_MOMENTUM)

    def follow(self, flights: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that updates the statistics from a stream of raw flight rows."""
        departures = clean_flights(flights).select(
            "ingest_seq", *PHYSICAL_FLIGHT_KEY, "dep_delay"
        )
        return run_stream(
            filter_known_departures(departures), self.update, self.momentum, interval
        )

    def update(self, departures: DataFrame) -> None:
        deduped = physical_flights(
            departures.unionByName(self.recent.read().select(*departures.columns))
        )
        latest = top_n_per_key(
            deduped,
            ["dep_airport"],
            [F.desc(name) for name in TIME_ORDER],
            MOMENTUM_WINDOW_SIZE,
        )
        stats = materialize(
            latest.groupBy("dep_airport").agg(
                F.count("*").alias("n_recent"),
                F.min("dep_time_sched").alias("cutoff"),
                F.max("dep_time_sched").alias("last_departure"),
                F.when(
                    F.count("dep_delay") == MOMENTUM_WINDOW_SIZE, F.avg("dep_delay")
                ).alias("prev_10_avg_delay"),
            )
        )
        # Retain all flights tied with the tenth on departure time, because a late duplicate can change their order.
        cutoffs = stats.select("dep_airport", "cutoff")
        is_recent = F.expr("dep_time_sched >= cutoff")
        self.recent.replace(
            lookup_join(deduped, cutoffs, ["dep_airport"], "left_semi", is_recent)
        )
        self.momentum.replace(stats)

    def read(self) -> DataFrame:
        return self.momentum.read().drop("commit_no", "replaced")
