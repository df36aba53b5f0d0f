"""Test helpers for comparing results, running reference SQL, instrumenting jobs and injecting failures."""

import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from skylag.queries.definitions import load_sql_definition
from skylag.sources.schemas import INPUT_SCHEMAS


def at(text):
    """Parse a UTC timestamp such as ``2026-01-07 08:30``. A bare time such as ``08:30`` defaults to 2026-01-07."""
    return datetime.fromisoformat(text if "-" in text else f"2026-01-07 {text}")


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df, column, order_by):
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[0] for row in df.orderBy(order_by).select(column).collect()]


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopping(owner, method):
    """Patch ``method`` on ``owner`` to raise, and assert that the enclosed job fails with the injected error."""
    with mock.patch.object(
        owner, method, side_effect=RuntimeError("stopped by the test")
    ):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def recorded_fits():
    """Record the estimator and training DataFrame of each MLlib tree ensemble fit, training only one stump for speed."""
    fit_calls = []

    def record_and_fit(estimator, train_df):
        fit_calls.append((estimator, train_df))
        n_trees_param = (
            estimator.maxIter
            if isinstance(estimator, GBTRegressor)
            else estimator.numTrees
        )
        return Estimator.fit(
            estimator, train_df, {n_trees_param: 1, estimator.maxDepth: 1}
        )

    with mock.patch.object(GBTRegressor, "fit", record_and_fit), mock.patch.object(
        RandomForestRegressor, "fit", record_and_fit
    ):
        yield fit_calls


def measure_row_io(spark, action):
    """Run ``action`` and return the total input records and shuffle write records across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def run_sql(data_dir, statement):
    """Run a DuckDB SQL statement against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(data_dir, name):
    """Run the SQL definition of the named query or shared relation and return the result."""
    return run_sql(data_dir, load_sql_definition(name))


def to_arrow_table(result):
    """Convert a result to an Arrow table with timezone-naive timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order, with an absolute tolerance of 1e-9 for floats."""
    actual, expected = to_arrow_table(actual), to_arrow_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {name}"
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=0,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{len(mismatches)} values differ in {name}, such as {mismatches[:3]}"
            )


def assert_fits_training_rows(scored_df, test_share, prediction_col="prediction"):
    """Assert the test fraction is near ``test_share``, predictions are finite, and training MSE beats a mean baseline."""
    scored_pdf = scored_df.toArrow().to_pandas()
    assert abs(scored_pdf["is_test"].mean() - test_share) <= 5 * np.sqrt(
        test_share * (1 - test_share) / len(scored_pdf)
    )
    assert np.isfinite(scored_pdf[prediction_col]).all()
    train_pdf = scored_pdf[~scored_pdf["is_test"]]
    assert np.mean((train_pdf[prediction_col] - train_pdf["label"]) ** 2) < np.var(
        train_pdf["label"]
    )
