"""Columns sorted during training data preparation, and shuffle files left on executor disks during model fitting."""

from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.testing.utils import eventually

from skylag.jobs import studies, tournaments
from skylag.operators.splits import hold_out_last
from skylag.plans.flights import TIME_ORDER
from skylag.queries import experiments
from tests.support import collect_sorted_rows


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path.name
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


@contextmanager
def until_fitting(owner, method):
    """Interrupt the enclosed job when it calls ``method`` on ``owner``."""
    with mock.patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


@contextmanager
def sorted_columns(spark):
    """Record the columns of every DataFrame that is range-partitioned within the context."""
    df_class, columns = type(spark.range(0)), set()
    original_repartition = df_class.repartitionByRange

    def repartition_spy(df, *args):
        columns.update(df.columns)
        return original_repartition(df, *args)

    with mock.patch.object(df_class, "repartitionByRange", repartition_spy):
        yield columns


def test_joins_leave_no_shuffle_files_during_fitting(spark, small_data):
    initial_files = list_shuffle_files(spark)
    with until_fitting(tournaments, "run_trials"):
        experiments.feature_set_ablation(spark, small_data)
    eventually(timeout=3.0)(lambda: list_shuffle_files(spark) <= initial_files)()


def test_chronological_tournament_does_not_sort_feature_columns(spark, small_data):
    with sorted_columns(spark) as columns, until_fitting(tournaments, "run_trials"):
        experiments.model_tournament_chronological(spark, small_data)
    assert columns == set(TIME_ORDER)


@pytest.mark.parametrize("percent", [0, 19, 30, 50, 100])
def test_holdout_split_is_exact_with_null_and_duplicate_keys(spark, percent):
    keys = [
        (None, None),
        (None, 4),
        (1, None),
        (1, 2),
        (1, 3),
        (1, 3),
        (2, 0),
        (2, 1),
        (3, 9),
        (4, 0),
    ]
    split_df = hold_out_last(
        spark.createDataFrame(keys[::-1], "time int, seq int"), ["time", "seq"], percent
    )
    assert collect_sorted_rows(split_df) == [
        (*key, index >= percent // 10) for index, key in enumerate(keys)
    ]


def test_boosting_curve_does_not_sort_feature_columns(spark, small_data):
    with sorted_columns(spark) as columns, until_fitting(studies, "fit"):
        experiments.boosting_round_curve(spark, small_data)
    assert columns == set(TIME_ORDER)


def test_sequence_tournament_sorts_only_columns_needed_for_momentum(spark, small_data):
    with sorted_columns(spark) as columns, until_fitting(tournaments, "run_trials"):
        experiments.sequence_tournament(spark, small_data)
    assert columns == {*TIME_ORDER, "dep_airport", "dep_delay"}
