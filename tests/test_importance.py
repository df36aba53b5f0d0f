"""Tests for permutation importance, using a NumPy reference and synthetic data with known feature effects."""

from unittest import mock

import numpy as np
import pytest

from skylag import cli
from skylag.models.importance import (
    compute_permutation_importance,
    with_permuted_columns,
)
from skylag.models.regressors import (
    DeepForestLearner,
    FittedModel,
    RandomForestLearner,
    LinearLearner,
    fit,
)
from tests.support import collect_sorted_rows

FEATURES = ["gusts", "earlier_gusts", "rain", "noise"]
FEATURE_GROUPS = [FEATURES[:2], ["rain"], ["noise"], ["unknown"]]


@pytest.fixture(scope="module")
def rows(spark):
    """Build data whose label depends mainly on two correlated gust features and weakly on rain, which has nulls."""
    return spark.range(600, numPartitions=2).selectExpr(
        "id AS ingest_seq",
        "double(pmod(xxhash64(id), 30)) AS gusts",
        "gusts + pmod(xxhash64(id, 1), 3) AS earlier_gusts",
        "CASE WHEN id % 20 > 0 THEN double(pmod(xxhash64(id, 2), 2)) END AS rain",
        "pmod(xxhash64(id, 3), 1000) / 10 AS noise",
        "gusts + earlier_gusts + 20 * zeroifnull(rain) + pmod(xxhash64(id, 4), 5) AS label",
    )


def test_permutation_uses_each_row_once_regardless_of_partitioning(rows):
    def collect_permutation(df):
        return collect_sorted_rows(
            with_permuted_columns(df, ["ingest_seq"], ["ingest_seq"], block_rows=50),
            "ingest_seq",
            "donor.*",
        )

    pairs = collect_permutation(rows)
    target_ids, source_ids = np.array(pairs).T
    assert (
        sorted(source_ids) == list(target_ids)
        and (target_ids != source_ids).all()
        and abs(np.corrcoef(target_ids, source_ids)[0, 1]) < 0.2
    )
    assert collect_permutation(rows.repartition(5)) == pairs


def test_permuted_rows_of_single_block_are_scored_on_all_cores(spark, rows):
    model = fit(LinearLearner(), rows, FEATURES)
    with mock.patch.object(
        FittedModel, "predict", autospec=True, side_effect=FittedModel.predict
    ) as spy:
        compute_permutation_importance(model, rows, FEATURE_GROUPS)
    partition_sizes = spy.call_args.args[1].rdd.glom().map(len).collect()
    cores = spark.sparkContext.defaultParallelism
    assert sum(partition_sizes) == 600 * len(FEATURE_GROUPS) and max(
        partition_sizes
    ) <= (600 // cores + 1) * len(FEATURE_GROUPS)


def test_importance_metrics_match_numpy_reference(rows):
    model = fit(LinearLearner(), rows, FEATURES)
    paired_df = with_permuted_columns(rows, ["ingest_seq"], ["ingest_seq"]).selectExpr(
        "*", "donor.ingest_seq AS giver"
    )
    pdf = paired_df.toArrow().to_pandas().set_index("ingest_seq")

    def compute_squared_errors(group):
        permuted_pdf = pdf.assign(
            **{
                name: pdf[name][pdf.giver].to_numpy()
                for name in group
                if name in FEATURES
            }
        )
        coefficients = model.regressor.coefficients.toArray()
        intercept = model.regressor.intercept
        return (
            permuted_pdf[FEATURES].fillna(model.means) @ coefficients
            + intercept
            - pdf.label
        ) ** 2

    baseline = compute_squared_errors([])
    expected = [
        (
            index,
            600,
            baseline.mean() ** 0.5,
            permuted.mean() ** 0.5,
            (permuted - baseline).mean(),
            (permuted - baseline).sem(),
        )
        for index, permuted in enumerate(map(compute_squared_errors, FEATURE_GROUPS))
    ]
    np.testing.assert_allclose(
        collect_sorted_rows(
            compute_permutation_importance(model, rows, FEATURE_GROUPS)
        ),
        expected,
        atol=1e-9,
    )
    assert (
        compute_permutation_importance(
            model, rows.where("label < 0"), FEATURE_GROUPS
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "learner",
    [RandomForestLearner(trees=5, depth=3), DeepForestLearner(trees=3, depth=3)],
    ids=repr,
)
def test_forests_rank_feature_groups_by_true_effect(rows, learner):
    mse_increases = dict(
        collect_sorted_rows(
            compute_permutation_importance(
                fit(learner, rows, FEATURES), rows, FEATURE_GROUPS
            ),
            "group",
            "mse_increase",
        )
    )
    assert mse_increases[0] > mse_increases[1] > 10 * abs(
        mse_increases[2]
    ) and mse_increases[3] == pytest.approx(0)


def test_cli_exposes_track_importance_command():
    args = cli.build_parser().parse_args(
        ["track-importance", "--data", "DATA", "--store", "STORE"]
    )
    assert args.action is cli.run_variable_importance and args.dataset is None


@pytest.mark.query("track_variable_importance", "medium_data")
def test_destination_wind_has_significant_importance_in_track_model(result):
    importance_pdf = result.toArrow().to_pandas().sort_values("importance_rank")
    assert (
        list(importance_pdf.importance_rank) == list(range(1, 21))
        and (importance_pdf.n_features == 3).all()
    )
    assert importance_pdf.mse_increase.is_monotonic_decreasing
    wind_pdf = importance_pdf.query(
        "route_end == 'dest' and variable in ['wind_gusts_10m', 'wind_speed_10m']"
    )
    assert (wind_pdf.mse_increase > 2 * wind_pdf.standard_error).any()
