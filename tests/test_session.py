"""Shuffle file cleanup after each step, and preservation of the session configuration."""

import time
from pathlib import Path

import pytest

from skylag.session import SHUFFLE_CLEANUP, freeing_shuffle_files, materialize
from tests.support import session_settings


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_completed_step_leaves_no_shuffle_files_and_can_be_recomputed(spark):
    df = spark.range(1000).repartition(3)
    initial_files = list_shuffle_files(spark)
    with freeing_shuffle_files(spark):
        materialized_df = materialize(df)
        lazy_df = df.select("id")
        assert len(lazy_df.collect()) == 1000
    deadline = time.monotonic() + 30
    while remaining_files := list_shuffle_files(spark) - initial_files:
        assert time.monotonic() < deadline, remaining_files
        time.sleep(0.1)
    assert sorted(materialized_df.collect()) == sorted(lazy_df.collect())


def test_outermost_scope_unsets_cleanup_conf_even_on_failure(spark):
    with pytest.raises(ZeroDivisionError), freeing_shuffle_files(spark):
        with freeing_shuffle_files(spark):
            pass
        assert spark.conf.get(SHUFFLE_CLEANUP) == "true"
        raise ZeroDivisionError
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None


def test_explicit_cleanup_conf_is_not_overridden(spark):
    with session_settings(spark, {SHUFFLE_CLEANUP: "false"}), freeing_shuffle_files(
        spark
    ):
        assert spark.conf.get(SHUFFLE_CLEANUP) == "false"
