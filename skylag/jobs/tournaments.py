"""Experiments that compare models, targets and feature sets. Every run is recorded in the store."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.models.regressors import BoostedTreesLearner, RandomForestLearner
from skylag.models.trials import Trial, rank_runs, run_trials
from skylag.operators.splits import in_random_sample
from skylag.plans import features
from skylag.plans.flights import compute_delay_momentum, hold_out_latest
from skylag.plans.weather import is_extreme, deduplicate_readings
from skylag.session import materialize_step
from skylag.sources.inputs import InputTables

log = logging.getLogger(__name__)

TARGET_PREFIXES = {"departure": "dep", "arrival": "arr"}
SPLIT_STRATEGIES = ("random", "chronological")


@dataclass(frozen=True, eq=False)
class Subset:
    """A named subset of flights, defined by a filter ``condition`` on airports, departure delay or features."""

    name: str
    condition: Column

    @classmethod
    def routes(
        cls, origins: Sequence[str], destination: str, name: str = "home_routes"
    ) -> Subset:
        matches_origin = F.col("dep_airport").isin(
            [origin.strip().lower() for origin in origins]
        )
        return cls(
            name, matches_origin & (F.col("arr_airport") == destination.strip().lower())
        )

    @classmethod
    def delayed(cls, threshold_minutes: int = 5) -> Subset:
        return cls("delayed", F.col("dep_delay") > threshold_minutes)

    @classmethod
    def extreme_weather(cls) -> Subset:
        return cls("extreme_weather", is_extreme("_dep"))


def model_tournament(
    inputs: InputTables, store: str, hubs: Sequence[str], split: str = "random"
) -> DataFrame:
    """Rank random forest and boosted tree models of departure and arrival delay for flights from ``hubs``.

    A ``random`` split holds out 20%. A ``chronological`` split holds out the latest 5%, which measures out-of-time
    performance.
    """
    trials = _build_trials(
        _split_train_test(_build_feature_matrix(inputs, hubs), split), hubs, split
    )
    ranked_df = rank_runs(
        run_trials(inputs.spark, store, f"{split}_tournament", trials)
    )
    best_run = ranked_df.filter("is_winner").first()
    log.info(
        "The %s model of %s delay wins; it relies most on %s.",
        best_run.model,
        best_run.target,
        best_run.top_features,
    )
    return ranked_df


def subset_tournament(
    inputs: InputTables,
    store: str,
    hubs: Sequence[str],
    subset_splits: Sequence[tuple[Subset, str]],
) -> DataFrame:
    """Run the :func:`model_tournament` trials on each subset separately, using its paired split strategy."""
    matrix_df = materialize_step(
        _build_feature_matrix(
            inputs, hubs, also=("dep_airport", "arr_airport", "dep_delay")
        )
    )
    trials = [
        trial
        for subset, split in subset_splits
        for trial in _build_trials(
            _split_train_test(matrix_df.filter(subset.condition), split),
            hubs,
            split,
            subset.name,
        )
    ]
    return run_trials(inputs.spark, store, "subset_tournament", trials)


def feature_set_ablation(
    inputs: InputTables, store: str, hubs: Sequence[str]
) -> DataFrame:
    """Measure the contribution of the other endpoint's weather, the hub and the time of day on one random split."""
    examples_df = features.with_bin_indicators(
        _split_train_test(_build_feature_matrix(inputs, hubs), "random")
    )
    all_weather_cols = [
        *features.get_weather_feature_names("dep"),
        *features.get_weather_feature_names("arr"),
    ]
    trials = [
        Trial(
            target, feature_set, learner, examples_df, feature_cols, f"{prefix}_label"
        )
        for target, prefix in TARGET_PREFIXES.items()
        for feature_set, feature_cols in (
            ("own_end", features.get_weather_feature_names(prefix)),
            ("both_ends", all_weather_cols),
            ("with_hubs", [*all_weather_cols, *features.get_hub_feature_names(hubs)]),
            ("with_bins", [*all_weather_cols, *features.BIN_FEATURES]),
        )
        for learner in (RandomForestLearner(trees=100), BoostedTreesLearner())
    ]
    return run_trials(inputs.spark, store, "feature_set_ablation", trials)


def sequence_tournament(inputs: InputTables, store: str, airport: str) -> DataFrame:
    """Test whether the previous ten delays at ``airport``, with or without weather, predict the next one.

    Each feature set is trained on the earliest 80% of its own rows.
    """
    iata_code = airport.strip().lower()
    momentum_df = materialize_step(
        compute_delay_momentum(inputs.flights.filter(F.col("dep_airport") == iata_code))
    )
    readings_df = deduplicate_readings(
        inputs.weather.filter(F.col("airport_iata") == iata_code)
    )
    baseline_df, with_weather_df = (
        hold_out_latest(matrix_df.filter(F.isnotnull("label")), train_percent=80)
        for matrix_df in (
            features.build_momentum_matrix(momentum_df),
            features.sequence_matrix(momentum_df, readings_df),
        )
    )
    with_weather_cols = [
        *features.SEQUENCE_WEATHER_FEATURES,
        *features.MOMENTUM_FEATURES,
    ]
    trials = [
        Trial(
            "departure",
            feature_set,
            learner,
            examples_df,
            feature_cols,
            split_strategy="chronological",
        )
        for feature_set, examples_df, feature_cols, boosted_learner in (
            (
                "time_prev10",
                baseline_df,
                features.MOMENTUM_FEATURES,
                BoostedTreesLearner(),
            ),
            (
                "weather_time_prev10",
                with_weather_df,
                with_weather_cols,
                BoostedTreesLearner(trees=100, depth=5),
            ),
        )
        for learner in (RandomForestLearner(trees=300), boosted_learner)
    ]
    return run_trials(inputs.spark, store, f"sequence_tournament_{iata_code}", trials)


def _build_trials(
    rows: DataFrame, hubs: Sequence[str], split: str, subset: str = "all"
) -> list[Trial]:
    return [
        Trial(
            target,
            "all",
            learner,
            rows,
            features.get_tournament_feature_names(hubs),
            f"{prefix}_label",
            split,
            subset,
        )
        for target, prefix in TARGET_PREFIXES.items()
        for learner in (RandomForestLearner(trees=200), BoostedTreesLearner())
    ]


def _build_feature_matrix(
    inputs: InputTables, hubs: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    return features.tournament_matrix(
        inputs.flights,
        materialize_step(deduplicate_readings(inputs.weather)),
        hubs,
        also,
    )


def _split_train_test(matrix_df: DataFrame, split: str) -> DataFrame:
    if split not in SPLIT_STRATEGIES:
        raise ValueError(
            f"Unknown split strategy {split!r}; choose one of {', '.join(SPLIT_STRATEGIES)}."
        )
    if split == "chronological":
        return hold_out_latest(matrix_df, train_percent=95)
    return materialize_step(
        matrix_df.withColumn("is_test", in_random_sample(["ingest_seq"], 0.2))
    )
