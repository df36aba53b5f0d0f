"""Run a query or a job from the command line. Cluster settings come from ``spark-submit`` as usual."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame

from skylag.functions.times import as_utc
from skylag.jobs import backfill, daily, tournaments, track_models, track_studies
from skylag.jobs.airport_models import compute_airport_errors, compare_airport_models
from skylag.jobs.cold_start import cold_start
from skylag.jobs.landing import import_landed_files
from skylag.operators.splits import DEFAULT_SEED
from skylag.plans.features import get_departure_feature_names, training_matrix
from skylag.plans.flights import HORIZON_HOURS
from skylag.plans.tracks import BASELINE_WINDOW_SIZE
from skylag.plans.weather import deduplicate_readings
from skylag.queries import settings
from skylag.queries.catalog import discover_queries
from skylag.session import build_session, scratch_scope
from skylag.sources import tables
from skylag.sources.exports import export_csv, export_parquet
from skylag.sources.inputs import FeedOnlyInputTables, InputTables
from skylag.sources.keyed_table import KeyedTable
from skylag.sources.landing import read_scenario_files, read_track_dataset_csv
from skylag.sources.schemas import TRACK_WEATHER_VARIABLES
from skylag.sources.track_files import TrackFileReader
from skylag.streaming import delays, ingest
from skylag.streaming.scoring import SnapshotScorer

Arguments = argparse.Namespace
# Maps each streaming target table to its source input table.
STREAM_SOURCES = {
    "flights": "history_responses",
    "weather": "weather_responses",
    "forecasts": "weather_responses",
    "predictions": "timetable",
    "hourly_delay_profile": "flights",
    "delay_momentum": "flights",
}


def run_query(inputs: InputTables, args: Arguments) -> DataFrame:
    """Run a predefined query."""
    return discover_queries()[args.name](inputs.spark, inputs.folder)


def run_import(inputs: InputTables, args: Arguments) -> DataFrame:
    """Append the raw files that have landed since the last import to the input tables."""
    return import_landed_files(args.landing, inputs)


def run_backfill(inputs: InputTables, args: Arguments) -> DataFrame:
    """Backfill flights, arrivals and weather into the store for a date range."""
    flights_df = backfill.backfill_flights(inputs, args.store, args.start, args.end)
    backfill.backfill_arrivals(inputs, args.store)
    backfill.backfill_weather(inputs, args.store, args.start, args.end)
    backfill.backfill_weather_gaps(inputs, args.store)
    return flights_df.groupBy("outcome").count()


def run_cold_start(inputs: InputTables, args: Arguments) -> DataFrame:
    """Bootstrap an empty store using only the landed feeds: backfill, train, score and show the departure board."""
    feeds = FeedOnlyInputTables(inputs.spark, inputs.folder)
    return cold_start(
        feeds, args.store, args.start, args.end, args.run_time, args.hubs, args.home
    )


def run_daily(inputs: InputTables, args: Arguments) -> DataFrame:
    """Ingest the day due for processing, retrain the departure model and score the upcoming departures."""
    return (
        _create_daily_cycle(inputs, args)
        .run(args.run_time, args.lag_days)
        .filter("rescored")
    )


def run_weather_impact(inputs: InputTables, args: Arguments) -> DataFrame:
    """Estimate how many minutes of delay the forecast weather adds or removes for each upcoming departure."""
    return _create_daily_cycle(inputs, args).weather_impact(
        args.run_time, args.horizon_hours
    )


def run_airport_models(inputs: InputTables, args: Arguments) -> DataFrame:
    """Fit a departure model per airport and compare its test errors with those of the shared model."""
    features = get_departure_feature_names(args.hubs, args.home)
    matrix_df = training_matrix(
        inputs.flights, deduplicate_readings(inputs.weather), features
    )
    return compute_airport_errors(
        compare_airport_models(matrix_df, features, args.store)
    )


def run_table_read(inputs: InputTables, args: Arguments) -> DataFrame:
    """Read a table from the store, optionally limited to the days that overlap a time range."""
    table = tables.open_table(inputs.spark, args.store, args.table, args.version)
    return (
        table.read_between(args.since, args.before)
        if args.since or args.before
        else table.read()
    )


def run_day_export(inputs: InputTables, args: Arguments) -> DataFrame:
    """Export departures and their weather as CSV for the day due for processing."""
    return daily.export_due_day(
        inputs, f"{args.store}/exports/due_day", args.run_time.date(), args.lag_days
    )


def run_track_dataset(inputs: InputTables, args: Arguments) -> DataFrame:
    """Build the dataset of observed flights with their route baseline and weather."""
    feature_options = {
        "variables": args.variables,
        "baseline_flights": args.baseline_flights,
    }
    return track_models.build_track_dataset(
        inputs, args.airports, args.days, not args.departures_only, **feature_options
    )


def run_track_training(inputs: InputTables, args: Arguments) -> DataFrame:
    """Train and register a model of flight-time deviation."""
    dataset_df = _load_or_build_dataset(inputs, args)
    models_dir = f"{args.store}/models"
    learner = track_models.track_learner(args.kind, args.depth)
    return track_models.train_track_model(
        dataset_df,
        models_dir,
        args.run_time.date(),
        learner,
        args.test_share,
        args.seed,
    )


def run_depth_study(inputs: InputTables, args: Arguments) -> DataFrame:
    """Evaluate the track random forest at several tree depths on the latest tracks."""
    return track_studies.forest_depth_study(
        run_track_dataset(inputs, args), args.store, args.depths, args.trees
    )


def run_variable_importance(inputs: InputTables, args: Arguments) -> DataFrame:
    """Rank the weather variables by feature importance on the latest track model's holdout set."""
    return track_studies.variable_importance(
        _load_or_build_dataset(inputs, args), f"{args.store}/models"
    )


def run_early_stop_report(inputs: InputTables, args: Arguments) -> DataFrame:
    """Show the validation curve and early stopping point of the latest boosted track model."""
    return track_studies.early_stop_report(inputs.spark, f"{args.store}/models")


def run_track_workflow(inputs: InputTables, args: Arguments) -> DataFrame:
    """Build the track dataset from a folder of CSV and JSON files, train on it and score the what-if flights."""
    reader = TrackFileReader(inputs.spark, inputs.folder, args.variables)
    run_date = args.run_time.date()
    learner = track_models.track_learner(args.kind, args.depth)
    return track_models.run_track_workflow(
        reader, args.store, run_date, args.variables, args.baseline_flights, learner
    )


def run_tournament(inputs: InputTables, args: Arguments) -> DataFrame:
    """Compare the delay models on selected routes, on delayed flights or in extreme weather."""
    subsets = {
        "routes": tournaments.Subset.routes(args.origins, args.destination, "routes"),
        "delayed": tournaments.Subset.delayed(),
        "extreme_weather": tournaments.Subset.extreme_weather(),
    }
    return tournaments.subset_tournament(
        inputs, args.store, args.origins, [(subsets[args.subset], args.split)]
    )


def run_scenarios(inputs: InputTables, args: Arguments) -> DataFrame:
    """Score what-if flights with the latest track model."""
    scenarios_df = (
        read_scenario_files(inputs.spark, args.file)
        if args.file
        else inputs.read("scenarios")
    )
    return track_models.score_scenarios(
        scenarios_df, inputs.read("track_weather"), f"{args.store}/models"
    )


def run_stream(inputs: InputTables, args: Arguments) -> None:
    """Run a streaming query that updates a table in the store as files land in the data folder."""
    spark = inputs.spark
    store = args.store
    interval = args.interval
    stream_df = inputs.stream(STREAM_SOURCES[args.table], args.files_per_batch)
    match args.table:
        case "flights":
            query = ingest.ingest_flights(
                stream_df, tables.flight_history(inputs, store), interval
            )
        case "weather":
            query = ingest.ingest_weather(
                stream_df, tables.weather_history(inputs, store), interval
            )
        case "forecasts":
            query = ingest.upsert_forecasts(
                stream_df, KeyedTable(spark, store, tables.FORECASTS), interval
            )
        case "predictions":
            query = SnapshotScorer(
                _create_daily_cycle(inputs, args), args.run_time.date()
            ).follow(stream_df, interval)
        case "hourly_delay_profile":
            query = delays.HourlyDelayProfile(spark, store).follow(stream_df, interval)
        case _:
            query = delays.DelayMomentum(spark, store).follow(stream_df, interval)
    query.awaitTermination()


def run_compaction(inputs: InputTables, args: Arguments) -> None:
    """Compact the small files left by appends in the flight and weather tables, and print the superseded folders."""
    for open_history in (tables.flight_history, tables.weather_history):
        table = open_history(inputs, args.store)
        table.compact()
        for folder in table.superseded_folders():
            print(folder)


def _load_or_build_dataset(inputs: InputTables, args: Arguments) -> DataFrame:
    return (
        read_track_dataset_csv(inputs.spark, args.dataset)
        if args.dataset
        else run_track_dataset(inputs, args)
    )


def _create_daily_cycle(inputs: InputTables, args: Arguments) -> daily.DailyCycle:
    return daily.DailyCycle(
        inputs,
        args.store,
        args.hubs,
        args.home,
        model_name=args.model,
        keeps_gaps=args.keep_gaps,
    )


def _parse_utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skylag", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name the ready-made queries.")

    def add_command(
        name: str, handler: Callable, uses_store: bool = True
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(action=handler)
        cmd.add_argument("--data", required=True, help="folder of the input tables")
        cmd.add_argument(
            "--output",
            help="export the result to this folder instead of showing its first rows",
        )
        cmd.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="format of the export",
        )
        if uses_store:
            cmd.add_argument(
                "--store", required=True, help="folder of the keyed tables and models"
            )
            cmd.add_argument(
                "--run-time",
                type=_parse_utc_time,
                default=datetime.now(timezone.utc),
                help="default: now",
            )
        return cmd

    add_command("query", run_query, uses_store=False).add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    add_command("import", run_import, uses_store=False).add_argument(
        "--landing", required=True, help="folder of raw files"
    )

    cold_start_cmd = add_command("cold-start", run_cold_start)
    for cmd in (add_command("backfill", run_backfill), cold_start_cmd):
        cmd.add_argument("--start", type=date.fromisoformat, required=True)
        cmd.add_argument("--end", type=date.fromisoformat, required=True)

    read_cmd = add_command("read", run_table_read)
    read_cmd.add_argument("table")
    read_cmd.add_argument("--version", type=int, default=1)
    read_cmd.add_argument("--since", type=_parse_utc_time, metavar="TIME")
    read_cmd.add_argument("--before", type=_parse_utc_time, metavar="TIME")

    daily_cmd = add_command("daily", run_daily)
    stream_cmd = add_command("stream", run_stream)
    for cmd in (daily_cmd, add_command("export-day", run_day_export)):
        cmd.add_argument("--lag-days", type=int, default=daily.LAG_DAYS)
    stream_cmd.add_argument("table", choices=list(STREAM_SOURCES))
    stream_cmd.add_argument(
        "--interval",
        help='keep running, with a batch every such time, as in "1 minute"',
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, help="default: all that have landed"
    )
    impact_cmd = add_command("weather-impact", run_weather_impact)
    impact_cmd.add_argument("--horizon-hours", type=int, default=HORIZON_HOURS)
    for cmd in (daily_cmd, stream_cmd, impact_cmd):
        cmd.add_argument(
            "--model", default=daily.DEPARTURE_MODEL, help="its name in the registry"
        )
        cmd.add_argument(
            "--keep-gaps",
            action="store_true",
            help="learn from missing values, without filling them",
        )
    for cmd in (
        daily_cmd,
        stream_cmd,
        impact_cmd,
        cold_start_cmd,
        add_command("airport-models", run_airport_models),
    ):
        cmd.add_argument("--hubs", nargs="+", default=settings.HUBS, metavar="IATA")
        cmd.add_argument("--home", default=settings.HOME_AIRPORT, metavar="IATA")

    tournament_cmd = add_command("tournament", run_tournament)
    tournament_cmd.add_argument(
        "subset", choices=["routes", "delayed", "extreme_weather"]
    )
    tournament_cmd.add_argument(
        "--origins",
        nargs="+",
        type=str.lower,
        default=settings.HOME_ROUTE_ORIGINS,
        metavar="IATA",
    )
    tournament_cmd.add_argument(
        "--destination",
        default=settings.HOME_AIRPORT,
        metavar="IATA",
        help="of the routes",
    )
    tournament_cmd.add_argument(
        "--split", choices=tournaments.SPLIT_STRATEGIES, default="random"
    )

    train_cmd = add_command("train-tracks", run_track_training)
    workflow_cmd = add_command("track-run", run_track_workflow)
    dataset_cmd = add_command("track-dataset", run_track_dataset, uses_store=False)
    for cmd in (train_cmd, workflow_cmd):
        cmd.add_argument(
            "--kind", choices=list(track_models.TRACK_LEARNERS), default="forest"
        )
        cmd.add_argument(
            "--depth",
            type=int,
            help="of the trees; default: 10 for a forest, 7 for boosting",
        )
    depths_cmd = add_command("forest-depths", run_depth_study)
    importance_cmd = add_command("track-importance", run_variable_importance)
    importance_cmd.add_argument(
        "--dataset", help="the CSV files that the model was trained on, if it was"
    )
    depths_cmd.add_argument(
        "--depths", type=int, nargs="+", default=track_studies.STUDIED_DEPTHS
    )
    depths_cmd.add_argument(
        "--trees", type=int, default=track_models.TRACK_LEARNERS["forest"].trees
    )
    for cmd in (train_cmd, workflow_cmd, dataset_cmd, depths_cmd, importance_cmd):
        cmd.add_argument(
            "--variables", nargs="+", default=TRACK_WEATHER_VARIABLES, metavar="NAME"
        )
        cmd.add_argument("--baseline-flights", type=int, default=BASELINE_WINDOW_SIZE)
    train_cmd.add_argument(
        "--dataset", help="CSV files to train on instead of building the dataset"
    )
    train_cmd.add_argument("--test-share", type=float, default=track_models.TEST_SHARE)
    train_cmd.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for cmd in (train_cmd, dataset_cmd, depths_cmd, importance_cmd):
        cmd.add_argument(
            "--airports",
            nargs="+",
            metavar="ICAO",
            help="default: all with scheduled service",
        )
        cmd.add_argument(
            "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
        )
        cmd.add_argument(
            "--departures-only",
            action="store_true",
            help="leave out sightings of arrivals",
        )

    add_command("score-scenarios", run_scenarios).add_argument(
        "--file", help="JSON list to score instead of the table"
    )
    add_command("early-stop", run_early_stop_report)
    add_command("compact", run_compaction)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skylag").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = args.action(InputTables(spark, args.data), args)
        if result is not None and args.output:
            print(
                (export_csv if args.format == "csv" else export_parquet)(
                    result, args.output
                )
            )
        elif result is not None:
            result.show()
