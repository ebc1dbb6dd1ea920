"""Minimum covariance determinant (MCD) estimation per group (Rousseeuw and Van Driessen, 1999).

Each group is split into random blocks, and each block runs a multi-start search on its own rows. The best estimate
is then refined on the full group with concentration steps (C-steps) computed by aggregation, so no task ever holds
a large group. A ridge term is added to every variance (Boudt et al., 2020), since a feature may be constant in most
of a group, or the group may be very small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, pmod, struct

from tallyword.llm.steps import Columns, map_batches, map_groups, stored
from tallyword.operators.joins import join_lookup, union_all
from tallyword.operators.ranking import first_per_group

_ESTIMATE_SCHEMA = "group bigint, centre array<double>, whitening array<double>, log_determinant double, settled boolean"
_RANDOM_STARTS, _FINALISTS = 20, 3
_CONVERGENCE_TOLERANCE = 1e-3
# Rows are aggregated into shells: log-scale buckets of squared distance, each about 3% wider than the previous one.
_SHELLS_PER_E_FOLD = 32
_REWEIGHTED_SHARE = 0.975


@dataclass(frozen=True)
class CovarianceEstimate:
    """A centre and the lower triangular whitening matrix that decorrelates and standardizes deviations from it."""

    centre: np.ndarray
    whitening: np.ndarray

    @property
    def log_determinant(self) -> float:
        """The log-determinant of the covariance matrix."""
        return -2 * float(np.log(self.whitening.diagonal()).sum())

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each point."""
        return np.square((points - self.centre) @ self.whitening.T).sum(axis=1)


@dataclass(frozen=True)
class RobustCovariance:
    """MCD estimator that searches for the `support` fraction of a group with the smallest covariance determinant.

    `floors` holds the minimum standard deviation of each feature.
    """

    floors: tuple[float, ...]
    support: float = 0.75
    block_rows: int = 1_500

    def fit(self, points: DataFrame) -> DataFrame:
        """Return (group, count, centre, whitening) from materialized (group, salt, point) rows with unique salts.

        The result is the reweighted estimate, computed from all rows that the raw estimate classifies as inliers.
        """
        group_sizes = stored(points.groupBy("group").count(), "group-sizes")
        block = pmod("salt", ceil(col("count") / self.block_rows))
        blocked_df = join_lookup(points, group_sizes, "group").select(
            "group", block.alias("block"), "point"
        )
        initial_estimates = map_groups(
            blocked_df, ["group", "block"], self._start, _ESTIMATE_SCHEMA
        )
        steps = [
            stored(
                first_per_group(initial_estimates, ["group"], ["log_determinant"]),
                "estimates",
            )
        ]
        while not (unconverged_df := steps[-1].filter("NOT settled")).isEmpty():
            shells = self._shells(join_lookup(points, unconverged_df, "group"))
            steps.append(
                stored(
                    map_groups(
                        shells, ["group"], self._concentrate_shells, _ESTIMATE_SCHEMA
                    ),
                    "estimates",
                )
            )
        converged_df = (
            union_all(steps).filter("settled").select("group", "centre", "whitening")
        )
        return stored(group_sizes.join(converged_df, "group"), "estimates")

    def squared_distance(self) -> Column:
        """Build the squared Mahalanobis distance expression from the point, centre and whitening columns."""
        n_dims = len(self.floors)
        whitened_exprs = (
            " + ".join(
                f"whitening[{i * n_dims + j}] * (point[{j}] - centre[{j}])"
                for j in range(i + 1)
            )
            for i in range(n_dims)
        )
        return F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs))

    def search(self, points: np.ndarray) -> CovarianceEstimate:
        """Return the best raw estimate for in-memory points. The result is independent of their order."""
        points = points[np.lexsort(points.T)]
        subsets = np.random.default_rng(0).integers(
            len(points), size=(_RANDOM_STARTS, len(self.floors) + 1)
        )
        initial_estimates = [
            CovarianceEstimate(
                np.median(points, axis=0), np.diag(1 / np.array(self.floors))
            )
        ]
        initial_estimates += [self._of_points(points[subset]) for subset in subsets]
        candidates = [
            self._concentrate(points, self._concentrate(points, initial))
            for initial in initial_estimates
        ]
        converged = []
        for estimate in sorted(
            candidates, key=lambda candidate: candidate.log_determinant
        )[:_FINALISTS]:
            while _improves(
                refined := self._concentrate(points, estimate), estimate.log_determinant
            ):
                estimate = refined
            converged.append(refined)
        return min(converged, key=lambda candidate: candidate.log_determinant)

    def _start(self, block: pa.RecordBatch) -> Columns:
        return _as_row(block, self.search(_as_matrix(block["point"])), settled=False)

    def _concentrate(
        self, points: np.ndarray, estimate: CovarianceEstimate
    ) -> CovarianceEstimate:
        n_support = math.ceil(self.support * len(points))
        return self._of_points(
            points[
                np.argpartition(estimate.squared_distances(points), n_support - 1)[
                    :n_support
                ]
            ]
        )

    def _shells(self, rows: DataFrame) -> DataFrame:
        """Aggregate the count, sums and sums of products of the points per group and distance shell."""
        n_dims = len(self.floors)
        terms = ["1D", *(f"point[{i}]" for i in range(n_dims))]
        terms += [f"point[{i}] * point[{j}]" for i, j in zip(*np.tril_indices(n_dims))]
        shell = floor(log1p(self.squared_distance()) * _SHELLS_PER_E_FOLD)
        moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
        return rows.groupBy("group", "log_determinant", shell.alias("shell")).agg(
            moments.alias("moments")
        )

    def _concentrate_shells(self, shells: pa.RecordBatch) -> Columns:
        """Run a C-step on the innermost shells that cover the support, giving the last one a fractional weight."""
        shells = shells.sort_by("shell")
        moments = _as_matrix(shells["moments"])
        counts = moments[:, 0]
        weights = ((self.support * counts.sum() - counts.cumsum()) / counts + 1).clip(
            0, 1
        )
        refined = self._of_moments(weights @ moments, self.support)
        if _improves(refined, shells["log_determinant"][0].as_py()):
            return _as_row(shells, refined, settled=False)
        cutoff = chi_squared_quantile(_REWEIGHTED_SHARE, len(self.floors))
        is_inlier = np.expm1(shells["shell"].to_numpy() / _SHELLS_PER_E_FOLD) <= cutoff
        return _as_row(
            shells,
            self._of_moments(
                np.maximum(is_inlier, weights) @ moments, _REWEIGHTED_SHARE
            ),
            settled=True,
        )

    def _of_points(self, points: np.ndarray) -> CovarianceEstimate:
        centre = points.mean(axis=0)
        return self._corrected(
            centre, (points - centre).T @ (points - centre) / len(points), self.support
        )

    def _of_moments(self, moments: np.ndarray, share: float) -> CovarianceEstimate:
        n_dims = len(self.floors)
        centre = moments[1 : n_dims + 1] / moments[0]
        products = np.zeros((n_dims, n_dims))
        products[np.tril_indices(n_dims)] = products.T[np.tril_indices(n_dims)] = (
            moments[n_dims + 1 :] / moments[0]
        )
        return self._corrected(centre, products - np.outer(centre, centre), share)

    def _corrected(
        self, centre: np.ndarray, covariance: np.ndarray, share: float
    ) -> CovarianceEstimate:
        """Apply the consistency correction and the ridge term.

        The central `share` of a normal sample underestimates the covariance by a known factor.
        """
        n_dims = len(self.floors)
        correction = share / _chi_squared_cdf(
            chi_squared_quantile(share, n_dims), n_dims + 2
        )
        regularized = correction * covariance + np.diag(np.square(self.floors))
        return CovarianceEstimate(
            centre, np.tril(np.linalg.inv(np.linalg.cholesky(regularized)))
        )


def shrink_estimates(
    groups: DataFrame, estimates: DataFrame, prior_rows: float
) -> DataFrame:
    """Shrink each group's estimate toward the estimates of its parent groups.

    The columns of `groups` list the hierarchy from coarsest to finest. The coarsest groups must be present in the
    materialized `estimates`. The result contains the finest-level column, centre and whitening. Each level is
    weighted by its row count, and its ancestors together by `prior_rows`, as in a normal-inverse-Wishart update.
    Groups therefore need no minimum size, and estimates change smoothly as a group grows.
    """
    levels = groups.columns
    for depth, level in enumerate(levels):
        level_estimates = estimates.select(
            col("group").alias(level), struct("*").alias(f"estimate{depth}")
        )
        groups = join_lookup(groups, level_estimates, level, "left")

    def shrink_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            centres, covariances = _moments(batch["estimate0"])
            for child in (batch[f"estimate{depth}"] for depth in range(1, len(levels))):
                if len(rows := np.flatnonzero(child.is_valid())):
                    (centre, covariance), counts = (
                        _moments(child.take(rows)),
                        child.take(rows).field("count").to_numpy(),
                    )
                    weight = (counts / (counts + prior_rows))[:, None, None]
                    delta = centre - centres[rows]
                    between_covariance = (
                        (1 - weight) * delta[:, :, None] * delta[:, None]
                    )
                    centres[rows] += weight[:, 0] * delta
                    covariances[rows] += weight * (
                        covariance + between_covariance - covariances[rows]
                    )
            whitenings = np.linalg.inv(np.linalg.cholesky(covariances)).reshape(
                len(batch), -1
            )
            yield {
                levels[-1]: batch[levels[-1]],
                "centre": list(centres),
                "whitening": list(whitenings),
            }

    output_schema = (
        f"{levels[-1]} bigint, centre array<double>, whitening array<double>"
    )
    return stored(map_batches(groups, shrink_batches, output_schema), "estimates")


@cache
def chi_squared_quantile(share: float, degrees: int) -> float:
    """Compute the chi-squared quantile at probability `share` by bisection."""
    low, high = 0.0, 100.0 + 10 * degrees
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _chi_squared_cdf(mid, degrees) < share else (low, mid)
        )
    return high


def _chi_squared_cdf(value: float, degrees: int) -> float:
    """Compute the chi-squared CDF from the series expansion of the lower incomplete gamma function."""
    shape, x = degrees / 2, value / 2
    term_indices = range(int(value) + 60)
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in term_indices
    )


def _improves(estimate: CovarianceEstimate, log_determinant: float) -> bool:
    return estimate.log_determinant < log_determinant - _CONVERGENCE_TOLERANCE


def _as_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _moments(estimates: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    centres = _as_matrix(estimates.field("centre")).copy()
    cholesky_factors = np.linalg.inv(
        _as_matrix(estimates.field("whitening")).reshape(*centres.shape, -1)
    )
    return centres, cholesky_factors @ cholesky_factors.mT


def _as_row(
    group: pa.RecordBatch, estimate: CovarianceEstimate, settled: bool
) -> Columns:
    return {
        "group": group["group"][:1],
        "centre": [estimate.centre],
        "whitening": [estimate.whitening.ravel()],
        "log_determinant": [estimate.log_determinant],
        "settled": [settled],
    }
