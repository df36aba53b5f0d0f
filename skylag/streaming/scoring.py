"""Streaming job that rescores departures whenever a timetable snapshot arrives."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.times import truncate_to_hour
from skylag.jobs.daily import DailyCycle
from skylag.operators.dedup import first_per_key, last_per_key
from skylag.operators.joins import with_keys
from skylag.plans.flights import HORIZON_HOURS, filter_departing_within
from skylag.plans.scoring import score_departures, with_forecast_as_of_fetch
from skylag.session import materialize
from skylag.sources.keyed_table import KeyedTable, TableSpec
from skylag.sources.schedule_feed import parse_timetable_flights
from skylag.sources.schemas import DEPARTURE_KEY, PHYSICAL_FLIGHT_KEY, READING_KEY
from skylag.sources.tables import FORECAST_EDITIONS, PREDICTIONS
from skylag.streaming.ingest import ingest_forecast_editions
from skylag.streaming.runner import StreamGroup, await_caught_up, run_stream

SCORED_SNAPSHOT_ROWS = TableSpec(
    name="scored_snapshot_rows",
    version=1,
    schema=f"airport_iata string, {PREDICTIONS.schema}",
    key=("ingest_seq", "dep_time_sched"),
    event_time="dep_time_sched",
)


class SnapshotScorer:
    """Scores each snapshot as of its fetch time, using the same logic and predictions table as the daily job.

    Codeshares within a snapshot are deduplicated to the first ingested row. A snapshot may span micro-batches, in any
    order, so all its scored rows are persisted and deduplication is rerun for the departures that a batch affects.
    Forecasts are ingested by a separate streaming query. Each batch reads only the forecast days it needs, and
    reloads the model only if a newer one is registered.
    """

    def __init__(
        self, cycle: DailyCycle, start_date: date, horizon_hours: int = HORIZON_HOURS
    ):
        self.cycle = cycle
        self.start_date = start_date
        self.horizon_hours = horizon_hours
        self.scored = KeyedTable(cycle.inputs.spark, cycle.store, SCORED_SNAPSHOT_ROWS)
        self.editions = KeyedTable(cycle.inputs.spark, cycle.store, FORECAST_EDITIONS)

    def follow(
        self,
        timetable: DataFrame,
        interval: str | None = None,
        forecast_interval: str = "5 seconds",
    ) -> StreamGroup:
        """Keep the predictions table up to date from a stream of raw timetable rows.

        Without an ``interval``, process the available forecasts and then the available snapshots. With one, both
        queries keep running, and each snapshot batch first waits until earlier forecasts have been ingested.
        """
        responses = self.cycle.inputs.stream("weather_responses")
        predictions = self.cycle.predictions
        # This also completes any batch left uncommitted by a shutdown, which a running query would report as new.
        forecast_query = ingest_forecast_editions(responses, self.editions)
        if interval is None:
            return StreamGroup(
                [forecast_query, run_stream(timetable, self.update, predictions)]
            )
        forecast_query = ingest_forecast_editions(
            responses, self.editions, forecast_interval
        )

        def wait_and_update(batch_df: DataFrame) -> None:
            await_caught_up(forecast_query, datetime.now(timezone.utc))
            self.update(batch_df)

        try:
            return StreamGroup(
                [
                    forecast_query,
                    run_stream(timetable, wait_and_update, predictions, interval),
                ]
            )
        except BaseException:
            forecast_query.stop()
            raise

    def update(self, timetable: DataFrame) -> None:
        """Score a batch of raw timetable rows using the forecasts ingested so far, and upsert the predictions."""
        upcoming = filter_departing_within(
            parse_timetable_flights(timetable), F.col("fetched_at"), self.horizon_hours
        )
        departures = materialize(upcoming.filter(F.isnotnull("dep_airport")))
        if departures.isEmpty():
            return
        # Every new row already belongs to an affected departure, so only existing rows need filtering by key.
        existing = with_keys(
            self.scored.read_around(departures),
            departures,
            ["dep_airport", "dep_time_sched"],
        )
        candidates = existing.unionByName(
            self.scored.insert_new(self._score(departures))
        )
        deduped = first_per_key(
            candidates,
            ["airport_iata", "inference_timestamp", *PHYSICAL_FLIGHT_KEY],
            ["ingest_seq"],
        )
        latest = last_per_key(
            deduped, DEPARTURE_KEY, ["inference_timestamp", F.bitwise_not("ingest_seq")]
        )
        candidate_versions = candidates.select(
            *DEPARTURE_KEY, "inference_timestamp", "ingest_seq"
        )
        self.cycle.predictions.merge(latest, withdrawn=candidate_versions)

    def _score(self, departures: DataFrame) -> DataFrame:
        forecast_keys = departures.select(
            "dep_airport", truncate_to_hour("dep_time_sched")
        ).toDF(*READING_KEY)
        forecasts = self.editions.read_around(forecast_keys)
        enriched = with_forecast_as_of_fetch(
            departures, materialize(with_keys(forecasts, forecast_keys, READING_KEY))
        )
        return score_departures(
            enriched, self.cycle.current_model(self.start_date), F.col("fetched_at")
        )
