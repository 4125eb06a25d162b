"""Pairwise-complete Pearson correlations for all column pairs, computed in a single scan.

Hundreds of columns produce tens of thousands of pairs, so each task aggregates with matrix products and emits one
row of moments per pair. Moments are mean-centered, so a constant column's variance is exactly zero.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from paysieve.operators.packing import pack
from paysieve.sources.tables import create_small_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS_SCHEMA = "pair long, n long, mean_a double, mean_b double, spread_a double, spread_b double, product double"
# A centered sum of squares below this fraction of the uncentered sum indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


class _Moments(NamedTuple):
    """Pairwise moment matrices, where entry [a, b] covers the rows in which both columns are present.

    ``n`` is the row count, ``mean`` and ``spread`` are column a's mean and sum of squared deviations, and
    ``product`` is the sum of cross-products of deviations.
    """

    n: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    product: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        is_present = ~np.isnan(values)
        medians = np.nan_to_num(
            np.sort(values, axis=0)[
                is_present.sum(axis=0) // 2, np.arange(values.shape[1])
            ]
        )
        mask = is_present.astype(float)
        shifted = np.where(is_present, values - medians, 0)
        n = mask.T @ mask
        sums = shifted.T @ mask
        sum_sq = (shifted**2).T @ mask
        offset = sums / np.maximum(n, 1)
        moments = cls(
            n,
            medians[:, None] + offset,
            sum_sq - sums * offset,
            shifted.T @ shifted - sums * offset.T,
        )
        has_cancellation = moments.spread < _CANCELLATION_TOLERANCE * sum_sq
        for b in has_cancellation.any(axis=0).nonzero()[0]:
            moments._recount(
                values[is_present[:, b]], has_cancellation[:, b].nonzero()[0], b
            )
        return moments

    def _recount(self, values: np.ndarray, columns: np.ndarray, b: int) -> None:
        """Recompute moments in two passes for columns that are nearly constant where ``b`` is present."""
        min_values = np.nanmin(values[:, columns], axis=0)
        self.mean[columns, b] = min_values + np.nanmean(
            values[:, columns] - min_values, axis=0
        )
        deviations = values[:, columns] - self.mean[columns, b]
        self.spread[columns, b] = np.nansum(deviations**2, axis=0)
        products = np.nansum(
            deviations * (values[:, [b]] - self.mean[b, columns]), axis=0
        )
        self.product[columns, b] = self.product[b, columns] = products

    def merged(self, other: _Moments) -> _Moments:
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        mean = np.where(self.n > 0, self.mean + delta * weight, other.mean)
        scaled_delta = self.n * weight * delta
        return _Moments(
            n,
            mean,
            self.spread + other.spread + scaled_delta * delta,
            self.product + other.product + scaled_delta * delta.T,
        )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    matrices = (
        batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        for batch in batches
    )
    if (first := next(matrices, None)) is not None:
        n, mean, m2, comoment = reduce(
            _Moments.merged, map(_Moments.of, matrices), _Moments.of(first)
        )
        a, b = np.triu_indices(len(n), 1)
        arrays = [
            np.arange(len(a)),
            n[a, b].astype(int),
            mean[a, b],
            mean[b, a],
            m2[a, b],
            m2[b, a],
        ]
        names = [column.split()[0] for column in _MOMENTS_SCHEMA.split(",")]
        yield pa.record_batch([*arrays, comoment[a, b]], names).filter(
            pa.array(n[a, b] > 0)
        )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each numeric column pair, over rows where neither is null or NaN.

    The correlation is null if there are fewer than two such rows or either column is constant on them.
    """
    columns, n, pair_window = sorted(columns), col("n"), Window.partitionBy("pair")
    partial_moments = pack(df, columns).rows.mapInArrow(
        _compute_pairwise_moments, _MOMENTS_SCHEMA
    )
    for side in "ab":
        mean = col(f"mean_{side}")
        means_differ = F.min(mean).over(pair_window) < F.max(mean).over(pair_window)
        delta = mean - F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
        partial_moments = partial_moments.withColumn(
            f"step_{side}", when(means_differ, delta).otherwise(0.0)
        )
    denominator = " * ".join(
        f"sqrt(sum(spread_{side} + n * step_{side} * step_{side}))" for side in "ab"
    )
    correlation = expr(
        f"nanvl(try_divide(sum(product + n * step_a * step_b), {denominator}), NULL)"
    )
    pair_stats = partial_moments.groupBy("pair").agg(
        F.sum(n).alias("n_rows"), correlation.alias("ratio")
    )

    pairs = [
        (pair_id, *names) for pair_id, names in enumerate(combinations(columns, 2))
    ]
    pairs_df = create_small_df(
        df.sparkSession, pairs, "pair long, column_a string, column_b string"
    )
    return pairs_df.join(pair_stats, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "zeroifnull(n_rows) AS n_rows",
        "IF(abs(ratio) > 1, sign(ratio), ratio) AS correlation",
    )
