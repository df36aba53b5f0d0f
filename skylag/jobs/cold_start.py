"""Bootstrap the service in an empty store using only the landed feeds."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.functions.delays import clip_delay, log_delay
from skylag.functions.times import as_utc
from skylag.jobs.backfill import backfill_flights, backfill_weather
from skylag.jobs.daily import DailyCycle
from skylag.plans.weather import with_departure_weather
from skylag.session import map_concurrently
from skylag.sources.inputs import FeedOnlyInputTables

log = logging.getLogger(__name__)

# Metric columns added to the departure board, with their types: loaded table statistics and the trained model version.
SETUP_METRICS = {
    "n_flights": "bigint",
    "n_readings": "bigint",
    "n_with_weather": "bigint",
    "mean_label": "double",
    "model_version": "int",
}


def cold_start(
    feeds: FeedOnlyInputTables,
    store: str,
    start: date,
    end: date,
    run_time: datetime,
    hubs: Sequence[str],
    home: str,
) -> DataFrame:
    """Backfill flights and weather from ``start`` to ``end``, train the first model, score, and return the board.

    Every row of the departure board includes the ``SETUP_METRICS`` columns. The daily job can continue from the
    resulting store. If no flights are loaded, raises ``NoDataError`` without publishing a model or predictions.
    The job is idempotent and safe to rerun after an interruption: every write is an upsert by key, and an already
    registered model is reused.
    """
    map_concurrently(
        feeds.spark,
        lambda job: job(feeds, store, start, end),
        [backfill_flights, backfill_weather],
    )
    cycle = DailyCycle(feeds, store, hubs, home)
    if cycle.flights.is_empty():
        raise NoDataError(f"The feeds hold no departures from {start} to {end}.")
    cycle.current_model(as_utc(run_time).date())
    cycle.score(run_time)
    metrics = _compute_setup_metrics(cycle)
    log.info(
        "Loaded %(n_flights)d flights, %(n_with_weather)d of them with weather.",
        metrics,
    )
    metric_cols = {
        name: F.lit(metrics[name]).cast(data_type)
        for name, data_type in SETUP_METRICS.items()
    }
    return cycle.board(run_time).withColumns(metric_cols)


def _compute_setup_metrics(cycle: DailyCycle) -> dict:
    readings_df = cycle.weather.read()
    flight_metrics_df = with_departure_weather(cycle.flights.read(), readings_df).agg(
        F.count("*").alias("n_flights"),
        F.count_if("has_weather").alias("n_with_weather"),
        F.avg(log_delay(clip_delay("dep_delay"))).alias("mean_label"),
    )
    version = cycle.registry.latest(cycle.model_name)["version"]
    return {
        **flight_metrics_df.first().asDict(),
        "n_readings": readings_df.count(),
        "model_version": version,
    }
