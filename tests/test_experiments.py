"""Tests for the experiments: splits and baselines against the reference feature matrices, and holdout accuracy."""

from datetime import date

import numpy as np
import pytest

from skylag.errors import NoDataError
from skylag.jobs import tournaments
from skylag.operators.splits import in_random_sample
from skylag.queries import experiments
from skylag.queries.features import DEPARTURE_FEATURES
from skylag.queries.settings import TOURNAMENT_HUBS
from tests.builders import flight, weather_response
from tests.support import (
    assert_fits_training_rows,
    run_reference_sql,
    collect_sorted_rows,
)

LABELS = {"departure": "dep_label", "arrival": "arr_label"}


def load_sorted_by_time(data_dir, query_name):
    pdf = (
        run_reference_sql(data_dir, query_name)
        .to_pandas()
        .dropna(subset="dep_time_sched")
    )
    return pdf.sort_values(["dep_time_sched", "ingest_seq"])


def split_train_test(pdf, train_percent):
    return (
        pdf.iloc[: len(pdf) * train_percent // 100],
        pdf.iloc[len(pdf) * train_percent // 100 :],
    )


def approx_baseline_rmse(train_labels, test_labels):
    return pytest.approx(np.sqrt(np.mean((test_labels - train_labels.mean()) ** 2)))


def test_unknown_split_strategy_is_rejected(make_inputs, store):
    with pytest.raises(ValueError, match="Unknown split strategy"):
        tournaments.model_tournament(
            make_inputs(), store, TOURNAMENT_HUBS, split="alphabetical"
        )


@pytest.mark.query("feature_set_ablation", "small_data")
def test_ablation_compares_feature_sets_on_same_split(result):
    assert result.where("mae <= rmse").count() == 16
    assert dict(collect_sorted_rows(result, "feature_set", "n_features")) == {
        "own_end": 10,
        "both_ends": 20,
        "with_hubs": 26,
        "with_bins": 28,
    }
    assert len(set(collect_sorted_rows(result, "target", "n_rows", "n_test"))) == 2


@pytest.mark.query("hour_slot_training", "odd_data")
def test_hour_slot_training_covers_configured_origin_airports(result, folder):
    slots_pdf = (
        run_reference_sql(folder, "hour_slot_lookup")
        .to_pandas()
        .query("dep_airport in ['qxa', 'qxb', 'qxc']")
    )
    assert collect_sorted_rows(result, "ingest_seq", "label") == sorted(
        zip(slots_pdf["ingest_seq"], slots_pdf["dep_delay"])
    )
    assert_fits_training_rows(result, 0.2)


def test_hour_slot_training_handles_empty_dataset(spark, make_inputs):
    assert (
        experiments.hour_slot_training(
            spark, make_inputs(flights=[flight(1)]).folder
        ).count()
        == 0
    )


def test_hour_slot_training_raises_when_all_rows_are_held_out(spark, make_inputs):
    (holdout_seq,) = (
        spark.range(100)
        .toDF("ingest_seq")
        .where(in_random_sample(["ingest_seq"], 0.2))
        .first()
    )
    inputs = make_inputs(
        flights=[flight(holdout_seq)],
        weather_responses=[weather_response(1, [], [1.0] * 24)],
    )
    with pytest.raises(NoDataError):
        experiments.hour_slot_training(spark, inputs.folder)


@pytest.mark.query("top_features", "medium_data")
def test_time_of_day_and_wind_are_among_the_top_features(result):
    ranks, feature_names, importances = zip(*collect_sorted_rows(result))
    assert ranks == tuple(range(1, 11))
    assert (
        list(importances) == sorted(importances, reverse=True)
        and 0.5 < sum(importances) <= 1
    )
    assert "dep_hour_sin" in feature_names and {
        "wind_gusts_10m_dep",
        "wind_speed_10m_dep",
    } & set(feature_names)


def test_cutoff_without_flights_registers_no_model(spark, make_inputs):
    flights = [
        flight(
            n, departs=f"2026-01-0{6 + n % 2} {n % 24:02d}:{n // 24:02d}", delay=n % 24
        )
        for n in range(200)
    ]
    versions_df = experiments.model_registry_latest(
        spark, make_inputs(flights=flights).folder
    )
    assert collect_sorted_rows(versions_df.drop("model_path")) == [
        (1, date(2026, 1, 6), 100, list(DEPARTURE_FEATURES), False, 0.0),
        (2, date(2026, 1, 7), 200, list(DEPARTURE_FEATURES), True, 0.0),
    ]
