"""Daily job: append the due day to the history, retrain the departure delay model and score upcoming flights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.errors import NoDataError
from skylag.functions.times import as_utc, truncate_to_hour, timestamp_literal
from skylag.models.metrics import evaluate, mae_in_minutes
from skylag.models.registry import ModelRegistry
from skylag.models.regressors import BoostedTreesLearner, FittedModel, fit
from skylag.operators.columns import conform_to_schema
from skylag.operators.dedup import first_per_key
from skylag.operators.joins import with_keys, anti_join
from skylag.operators.splits import in_random_sample
from skylag.plans.attribution import (
    IMPACT_FIELDS,
    filter_comparable_weather,
    with_weather_impact,
)
from skylag.plans.coverage import get_departure_date_range
from skylag.plans.dashboard import build_board_rows, with_board_rank
from skylag.plans.features import get_departure_feature_names, training_matrix
from skylag.plans.flights import (
    HORIZON_HOURS,
    physical_flights,
    deduplicate_marketed_departures,
    get_upcoming_departures,
)
from skylag.plans.scoring import score_departures, with_current_forecast
from skylag.plans.weather import (
    get_endpoint_column_names,
    deduplicate_readings,
    with_hourly_weather,
)
from skylag.reporting import log_row_summary
from skylag.session import map_concurrently, materialize, create_summary_df
from skylag.sources import tables
from skylag.sources.exports import export_csv, read_csv_export
from skylag.sources.inputs import InputTables
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.schedule_feed import RECORD_ORDER, load_flight_records
from skylag.sources.schemas import (
    DEPARTURE_KEY,
    FLIGHT_COLUMNS,
    PHYSICAL_FLIGHT_KEY,
    READING_KEY,
)
from skylag.sources.weather_feed import parse_hourly_readings, load_hourly_readings

log = logging.getLogger(__name__)

# The feeds publish a day's final delays and archive weather four days later.
LAG_DAYS = 4
DEPARTURE_MODEL = "departure_delay"
DEPARTURE_LEARNER = BoostedTreesLearner(trees=10, depth=6, rate=0.3)
HOLDOUT_FRACTION = 0.1


def append_due_flights(
    inputs: InputTables, store: str, run_date: date, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Insert the due day's new departures into the flight table and return them. Existing rows are never updated."""
    records_df = _get_due_records(inputs, run_date - timedelta(lag_days))
    inserted_df = tables.flight_history(inputs, store).insert_new(
        tables.to_ingest_batch(records_df)
    )
    log.info("Appended %d flights.", inserted_df.count())
    return inserted_df


def append_due_weather(
    inputs: InputTables, store: str, run_date: date, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Insert the due day's new readings into the weather table and return them. Existing rows are never updated."""
    due_date = run_date - timedelta(lag_days)
    readings_df = load_hourly_readings(
        inputs.read("weather_responses"), "archive", due_date, due_date
    )
    inserted_df = tables.weather_history(inputs, store).insert_new(
        tables.to_ingest_batch(readings_df)
    )
    log.info("Appended %d weather readings.", inserted_df.count())
    return inserted_df


def export_due_day(
    inputs: InputTables, output: str, run_date: date, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Export the due day's departures joined to hourly archive weather as CSV, and return the exported rows."""
    records_df = _get_due_records(inputs, run_date - timedelta(lag_days)).select(
        *RECORD_ORDER, *FLIGHT_COLUMNS
    )
    join_keys_df = records_df.select(
        "dep_airport", truncate_to_hour("dep_time_sched")
    ).toDF(*READING_KEY)
    start_date, end_date = get_departure_date_range(records_df).first()
    readings_df = with_keys(
        load_hourly_readings(
            inputs.read("weather_responses"), "archive", start_date, end_date
        ),
        join_keys_df,
        READING_KEY,
    )
    joined_df = with_hourly_weather(
        first_per_key(records_df, DEPARTURE_KEY, RECORD_ORDER),
        first_per_key(readings_df, READING_KEY, RECORD_ORDER),
    )
    export_df = joined_df.selectExpr(
        *FLIGHT_COLUMNS,
        "weather_timestamp_dep AS weather_timestamp",
        *get_endpoint_column_names("dep"),
    )
    export_csv(export_df, output)
    return read_csv_export(inputs.spark, output, export_df.schema)


def _get_due_records(inputs: InputTables, day: date) -> DataFrame:
    responses_df = inputs.read("history_responses").filter("direction = 'departure'")
    records_df = load_flight_records(
        responses_df.filter((F.col("date_from") == day) & (F.col("date_to") == day))
    )
    if records_df.isEmpty():
        log.warning(
            "No departures have landed for the due day %s; going on with the history alone.",
            day,
        )
    return records_df


class DailyCycle:
    """Train and score the departure delay model against a single store.

    Models are saved in ``model_folder``, by default ``<store>/models``. ``hubs`` are the airports encoded as features,
    with ``home`` as the reference category. With ``keeps_gaps``, training handles missing values natively instead of
    imputing the mean; scoring always handles missing values the way its model was trained.
    """

    def __init__(
        self,
        inputs: InputTables,
        store: str,
        hubs: Sequence[str],
        home: str,
        model_folder: str | None = None,
        model_name: str = DEPARTURE_MODEL,
        keeps_gaps: bool = False,
    ):
        self.inputs = inputs
        self.store = store
        self.hubs = [hub.strip().lower() for hub in hubs]
        self.features = get_departure_feature_names(hubs, home)
        self.model_name = model_name
        self.learner = replace(DEPARTURE_LEARNER, keeps_gaps=keeps_gaps)
        self.registry = ModelRegistry(inputs.spark, model_folder or f"{store}/models")
        self.flights, self.weather = map_concurrently(
            inputs.spark,
            lambda open_table: open_table(inputs, store),
            [tables.flight_history, tables.weather_history],
        )
        self.predictions = KeyedTable(inputs.spark, store, tables.PREDICTIONS)

    def run(
        self,
        run_time: datetime,
        lag_days: int = LAG_DAYS,
        horizon_hours: int = HORIZON_HOURS,
    ) -> DataFrame:
        """Train, then score. Return the predictions table, with ``rescored`` flagging the rows written by this run.

        If training fails, nothing is scored. A rerun appends nothing, and skips training if its model is already
        registered.
        """
        run_date = as_utc(run_time).date()
        self._add_due_day(run_date, lag_days)
        if self.registry.is_current(self.model_name, self._training_data(run_date)):
            log.info("The model for %s is registered already.", run_date)
        else:
            self._retrain(run_date)
        previous_commit = self.predictions.last_commit()
        self.score(run_time, horizon_hours)
        return self.predictions.read().withColumn(
            "rescored", F.col("commit_no") > previous_commit
        )

    def train(self, run_date: date, lag_days: int = LAG_DAYS) -> DataFrame:
        """Append the due day's data, then fit, evaluate and register a model.

        The data is committed first, so a failed fit does not lose it. Returns every physical flight with its
        ``label``, ``is_test`` and ``prediction``.
        """
        self._add_due_day(run_date, lag_days)
        return self._retrain(run_date)

    def current_model(self, run_date: date) -> FittedModel:
        """Load the latest registered model, first training one on the existing history if there is none."""
        if self.registry.latest(self.model_name) is None:
            log.warning("No %s model is registered; fitting one.", self.model_name)
            self._retrain(run_date)
        return self.registry.load(self.model_name)

    def score(
        self, run_time: datetime, horizon_hours: int = HORIZON_HOURS
    ) -> DataFrame:
        """Predict the delay of each physical flight within the horizon, and return the upserted rows.

        Flights with no forecast for their departure hour are still scored. If there are no departures, or no
        forecasts at all, nothing is written.
        """
        previous_commit = self.predictions.last_commit()
        if (
            departures_df := self._forecast_departures(run_time, horizon_hours)
        ) is not None:
            model = self.current_model(as_utc(run_time).date())
            self.predictions.upsert(
                score_departures(departures_df, model, timestamp_literal(run_time))
            )
        return self.predictions.read_since(previous_commit)

    def weather_impact(
        self, run_time: datetime, horizon_hours: int = HORIZON_HOURS
    ) -> DataFrame:
        """Return the rows :meth:`score` would write, with the minutes added or saved by the forecast weather."""
        if (
            departures_df := self._forecast_departures(run_time, horizon_hours)
        ) is None:
            return create_summary_df(
                self.inputs.spark, [], f"{tables.PREDICTIONS.schema}, {IMPACT_FIELDS}"
            )
        model = self.current_model(as_utc(run_time).date())
        scored_df = score_departures(departures_df, model, timestamp_literal(run_time))
        predictions_df = materialize(
            conform_to_schema(
                scored_df, tables.PREDICTIONS.schema, required=DEPARTURE_KEY
            )
        )
        readings_df = deduplicate_readings(
            filter_comparable_weather(self.weather.read(), predictions_df)
        )
        return with_weather_impact(predictions_df, readings_df, model)

    def board(
        self, run_time: datetime, horizon_hours: int = HORIZON_HOURS
    ) -> DataFrame:
        """Return stored predictions within the horizon as ranked departure boards, reading only the days in range."""
        end_time = run_time + timedelta(hours=horizon_hours, microseconds=1)
        return with_board_rank(
            build_board_rows(self.predictions.read_between(run_time, end_time))
        )

    def _forecast_departures(
        self, run_time: datetime, horizon_hours: int
    ) -> DataFrame | None:
        departures_df = get_upcoming_departures(
            self.inputs.read("timetable"), run_time, horizon_hours
        )
        departures_df = materialize(
            deduplicate_marketed_departures(
                physical_flights(departures_df.select("ingest_seq", *FLIGHT_COLUMNS))
            )
        )
        hubs_df = create_summary_df(
            self.inputs.spark,
            [{"dep_airport": hub} for hub in self.hubs],
            "dep_airport string",
        )
        log_row_summary(
            anti_join(hubs_df, departures_df, ["dep_airport"]),
            "Hubs skipped for lack of timetabled departures",
        )
        responses_df = self.inputs.read("weather_responses").filter(
            F.col("fetched_at") <= timestamp_literal(run_time)
        )
        if (
            departures_df.isEmpty()
            or parse_hourly_readings(responses_df, "forecast").isEmpty()
        ):
            log.warning(
                "No departures or no forecasts are known at %s; nothing is scored.",
                run_time,
            )
            return None
        return with_current_forecast(departures_df, responses_df, run_time)

    def _add_due_day(self, run_date: date, lag_days: int) -> None:
        if self.flights.is_empty():
            raise NoDataError("The stored flight history is empty; backfill it first.")
        map_concurrently(
            self.inputs.spark,
            lambda append_fn: append_fn(self.inputs, self.store, run_date, lag_days),
            [append_due_flights, append_due_weather],
        )

    def _training_data(self, run_date: date) -> dict:
        commits = {
            "flights": self.flights.last_commit(),
            "weather": self.weather.last_commit(),
        }
        settings = {"features": self.features, "learner": repr(self.learner)}
        return {"run_date": str(run_date), "store": self.store, **settings, **commits}

    def _retrain(self, run_date: date) -> DataFrame:
        training_metadata = self._training_data(run_date)
        readings_df = deduplicate_readings(self.weather.read())
        matrix_df = training_matrix(
            self.flights.read(), readings_df, self.features, tables.LOAD_ORDER
        )
        examples_df = materialize(
            matrix_df.withColumn(
                "is_test", in_random_sample(PHYSICAL_FLIGHT_KEY, HOLDOUT_FRACTION)
            )
        )
        model = fit(
            self.learner,
            examples_df.filter("NOT is_test"),
            self.features,
            key=PHYSICAL_FLIGHT_KEY,
        )
        scored_df = model.predict(examples_df)
        metrics = evaluate(
            scored_df.filter("is_test"),
            mae_minutes=mae_in_minutes("label", "prediction"),
        )
        log.info(
            "Hold-out errors of ln(1 + minutes): MAE %(mae)s, RMSE %(rmse)s, R² %(r2)s.",
            metrics,
        )
        log.info("Hold-out MAE in minutes: %(mae_minutes)s.", metrics)
        registered_model = self.registry.register(
            self.model_name, model, run_date, metrics, training_metadata
        )
        log.info("Registered %s.", registered_model.path)
        return scored_df.select(*PHYSICAL_FLIGHT_KEY, "label", "is_test", "prediction")
