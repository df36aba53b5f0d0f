"""Encode model features as MLlib vectors, which cannot contain missing values."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(name: str) -> str:
    """Return a SQL expression that casts a feature to double and maps NaN and infinities to null."""
    return f"CASE WHEN abs(double(`{name}`)) < double('Infinity') THEN double(`{name}`) END"


def to_finite_array(features: Iterable[str]) -> Column:
    """Return the features as an array column, with :func:`finite` applied to each."""
    return F.expr(f"array({', '.join(map(finite, features))})")


@dataclass(frozen=True)
class FeatureEncoding:
    """Missing value encoding. ``means`` defines the feature order; features not in ``gap_cuts`` are mean-imputed.

    A feature in ``gap_cuts`` is binned at those edges and encoded twice, with missing values below all bins and above
    all bins. A tree can then evaluate every split with missing values on either side and choose the better fit
    ("missing incorporated in attributes"; Twala, Jones and Hand, 2008).
    """

    means: Mapping[str, float]
    gap_cuts: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @property
    def slots(self) -> list[str]:
        """The source feature name for each element of the vector."""
        return [*self.means, *self.gap_cuts]

    def filled(self) -> Column:
        """Return the features as an array column, with missing values imputed by the mean."""
        return F.expr(f"array({', '.join(map(self._filled, self.means))})")

    def select(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Select ``columns`` from ``df``, plus the encoded vector as ``features``."""
        bin_cols = {name: f"_bin_{i}" for i, name in enumerate(self.gap_cuts)}
        if bin_cols:
            input_cols = {
                f"{column}_of": F.expr(finite(name))
                for name, column in bin_cols.items()
            }
            edges = [
                [-math.inf, *np.nextafter(cuts, math.inf).tolist(), math.inf]
                for cuts in self.gap_cuts.values()
            ]
            bucketizer = Bucketizer(
                splitsArray=edges,
                inputCols=list(input_cols),
                outputCols=list(bin_cols.values()),
            )
            df = bucketizer.transform(df.withColumns(input_cols))
        missing_low = [
            (
                f"coalesce({bin_cols[name]}, -1D)"
                if name in bin_cols
                else self._filled(name)
            )
            for name in self.means
        ]
        missing_high = [
            f"coalesce({bin_cols[name]}, {len(cuts) + 1}D)"
            for name, cuts in self.gap_cuts.items()
        ]
        vector = array_to_vector(
            F.expr(f"array({', '.join(missing_low + missing_high)})")
        )
        return df.select(*columns, vector.alias("features"))

    def given(self) -> Column:
        """Return the raw features as a struct of doubles, for tasks that apply :meth:`encoder` themselves."""
        return F.expr(
            f"struct({', '.join(f'double(`{name}`)' for name in self.means)})"
        )

    def encoder(self) -> Callable[[pa.StructArray], np.ndarray]:
        """Return a function that encodes a :meth:`given` batch like :meth:`select`, with one matrix column per vector."""
        return partial(_encoded, means=dict(self.means), gap_cuts=dict(self.gap_cuts))

    def _filled(self, name: str) -> str:
        return f"coalesce({finite(name)}, double('{self.means[name]!r}'))"


def _encoded(
    given: pa.StructArray,
    means: Mapping[str, float],
    gap_cuts: Mapping[str, Sequence[float]],
) -> np.ndarray:
    values = dict(zip(means, map(np.asarray, given.flatten())))
    bins = {
        name: np.searchsorted(cuts, values[name]) for name, cuts in gap_cuts.items()
    }
    missing_low = [
        (name, -1.0 if name in bins else mean) for name, mean in means.items()
    ]
    fill_values = [
        *missing_low,
        *((name, len(cuts) + 1.0) for name, cuts in gap_cuts.items()),
    ]
    return np.array(
        [
            np.where(np.isfinite(values[name]), bins.get(name, values[name]), fill)
            for name, fill in fill_values
        ]
    )
