"""The queries' way with many rows: every step works with models that are grown on blocks."""

from unittest import mock

import numpy as np
import pytest

from skylag.models import block_trees
from skylag.models.examples import TrainingSet

QUERIES = [
    "daily_retraining_backtest",
    "model_tournament",
    "subset_tournament",
    "track_training_boosted",
    "track_training_forest",
    "feature_set_ablation",
    "model_tournament_chronological",
    "point_in_time_training",
    "track_boosting_curve",
    "model_registry_latest",
    "boosting_round_curve",
    "sequence_tournament",
    "weather_delay_impact",
    "stream_scoring",
]


@pytest.fixture(scope="module", autouse=True)
def all_fits_are_large():
    """Any number of rows counts as many, and a copy of them for MLlib fails. Each fit grows a stump, to save time."""

    def as_stump(grow):
        return lambda examples, trees, depth, *settings: grow(examples, 1, 1, *settings)

    stumps = {
        "boost": as_stump(block_trees.boost),
        "grow_forest": as_stump(block_trees.grow_forest),
    }
    with mock.patch.multiple(block_trees, MLLIB_ROWS=0, **stumps):
        with mock.patch.object(
            TrainingSet,
            "for_trees",
            side_effect=AssertionError("The rows were copied for MLlib."),
        ):
            yield


@pytest.mark.parametrize(
    "name",
    [pytest.param(name, marks=pytest.mark.query(name, "odd_data")) for name in QUERIES],
)
def test_the_query_needs_no_copy_of_its_rows_for_mllib(name, result):
    figures = (
        result.toArrow()
        .to_pandas()
        .filter(regex="rmse$|prediction$|^predicted_|^max_abs_diff$")
    )
    assert figures.size and np.isfinite(figures).all(axis=None)
    assert not figures.filter(["max_abs_diff"]).any(axis=None)
