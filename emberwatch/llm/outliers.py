"""Robust Mahalanobis distances within cohorts, using minimum covariance determinant (MCD) estimates.

See Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant estimator",
Technometrics 1999. A *concentration step* refits a cohort on its lowest-distance rows, which lowers
the determinant. Several deterministic initial fits run a few steps in parallel. The one with the lowest
determinant is iterated to convergence and then reweighted.

Every step is an aggregation over all rows of all cohorts. Rows are pre-aggregated into narrow distance
bins before the shuffle, so a large cohort is never sorted or collected. Only SQL functions are used.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Mapping

from pyspark.sql import DataFrame

from emberwatch.llm.frames import choose_join_strategy, stored
from emberwatch.plans.grouping import aggregate
from emberwatch.plans.joins import lookup_join

# Bins per unit of ln(squared distance).
_DISTANCE_BINS = 32

# Steps to run before keeping only each cohort's best fit.
_TRIAL_STEPS = 3

# Stop iterating once no log-determinant decreases by more than this.
_CONVERGENCE_TOLERANCE = 0.05

# The fraction of a normal distribution on which the final estimate is refitted.
_REWEIGHTING_QUANTILE = 0.975

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def with_robust_distances(
    df: DataFrame,
    features: Mapping[str, float],
    support: float = 0.6,
    max_steps: int = 20,
) -> DataFrame:
    """Add ``distance``: each row's squared Mahalanobis distance from the robust fit of its ``cohort``.

    ``features`` maps each feature's SQL expression to its *resolution*, a difference too small to matter.
    Its square is added to the variance, so a feature that is constant over the support stays usable.
    ``support`` is the fraction of a cohort used for the MCD estimate. Rows with a null cohort get a null
    distance. ``df`` is scanned once per step, so it should be materialized.
    """
    ndim = len(features)
    feature_exprs = [
        f"({expr}) / {resolution}D AS _x{i}"
        for i, (expr, resolution) in enumerate(features.items())
    ]
    vectors = df.filter("cohort IS NOT NULL").selectExpr("cohort", *feature_exprs)
    fits = stored(_initial_fits(vectors, ndim), "fits")
    strategy = choose_join_strategy(fits)
    rank = "row_number() OVER (PARTITION BY cohort ORDER BY round(log_determinant, 6), start) AS rank"
    for step in range(1, max(max_steps, _TRIAL_STEPS) + 1):
        fits = _concentration_step(
            _compute_distances(vectors, fits.hint(strategy), ndim), ndim, support
        )
        if step == _TRIAL_STEPS:
            fits = fits.selectExpr("*", rank).filter("rank = 1")
        fits = stored(fits, "fits")
        if (
            step >= _TRIAL_STEPS
            and (fits.selectExpr("max(previous - log_determinant)").first()[0] or 0)
            <= _CONVERGENCE_TOLERANCE
        ):
            break

    distances = _compute_distances(vectors, fits.hint(strategy), ndim)
    inliers = distances.filter(
        f"distance <= {chi_square_quantile(_REWEIGHTING_QUANTILE, ndim)}"
    )
    sums = aggregate(
        inliers,
        ["cohort"],
        *(f"sum({term}) AS {name}" for name, term in _moment_terms(ndim).items()),
    )
    final_fits = stored(
        _estimate_fits(sums, ["cohort"], ndim, _REWEIGHTING_QUANTILE), "fits"
    ).hint(strategy)
    return _compute_distances(
        df.selectExpr("*", *feature_exprs), final_fits, ndim, "left"
    ).select(*df.columns, "distance")


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom, to six decimals."""
    return (
        bisect(
            range(10**9),
            probability,
            key=lambda value: _chi_square_cdf(value / 1e6, dof),
        )
        / 1e6
    )


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    if value <= 0:
        return 0
    powers = (dof / 2 + k for k in range(1000))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _lower_triangle_indices(ndim: int) -> list[tuple[int, int]]:
    """Return the indices of a matrix's lower triangle in row-major order."""
    return [(i, j) for i in range(ndim) for j in range(i + 1)]


def _moment_terms(ndim: int) -> dict[str, str]:
    """Return the SQL terms to sum for a mean and covariance, keyed by output column."""
    first_moments = {f"sum{i}": f"_x{i}" for i in range(ndim)}
    return {
        "weight": "1D",
        **first_moments,
        **{f"sum{i}_{j}": f"_x{i} * _x{j}" for i, j in _lower_triangle_indices(ndim)},
    }


def _initial_fits(vectors: DataFrame, ndim: int) -> DataFrame:
    """Build each cohort's initial fits: one at the medians, and a univariate one at each tail of each feature.

    A dense cluster of outliers, such as many duplicates of one row, can dominate the median fit but not all
    of the others. Values are rounded so that computing quantiles only needs counts of a few distinct values.
    """
    quantiles = [
        f"percentile(round(_x{i}, 1), array(0.1, 0.9, 0.25, 0.5, 0.75)) AS q{i}"
        for i in range(ndim)
    ]
    starts = aggregate(vectors, ["cohort"], *quantiles).selectExpr(
        "*", f"explode(sequence(0, {2 * ndim})) AS start"
    )
    centre = [f"q{i}[IF(start div 2 = {i}, start % 2, 3)]" for i in range(ndim)]
    scatter = dict.fromkeys(_lower_triangle_indices(ndim), "0D")
    for i in range(ndim):
        iqr_variance = f"pow((q{i}[4] - q{i}[2]) / {_NORMAL_IQR}, 2)"
        scatter[i, i] = (
            f"CASE start div 2 WHEN {ndim} THEN {iqr_variance} WHEN {i} THEN 0 ELSE 1e18 END"
        )
    return _cholesky_factorise(starts, ["cohort", "start"], centre, scatter)


def _concentration_step(distances: DataFrame, ndim: int, support: float) -> DataFrame:
    """Refit on the nearest ``support`` fraction of rows. The bin at the cutoff gets a fractional weight."""
    keys = ["cohort", "start", "previous"]
    terms = _moment_terms(ndim)
    bins = aggregate(
        distances.withColumn("previous", distances["log_determinant"]),
        [*keys, f"floor(ln(distance + 0.0001) * {_DISTANCE_BINS}) AS shell"],
        *(f"sum({term}) AS {name}" for name, term in terms.items()),
    )
    window = "PARTITION BY cohort, start"
    remaining = f"{support}D * sum(weight) OVER ({window}) - sum(weight) OVER ({window} ORDER BY shell) + weight"
    weighted = bins.selectExpr(
        "*", f"least(greatest(({remaining}) / weight, 0), 1) AS share"
    )
    return _estimate_fits(
        aggregate(
            weighted, keys, *(f"sum(share * {name}) AS {name}" for name in terms)
        ),
        keys,
        ndim,
        support,
    )


def _estimate_fits(
    sums: DataFrame, keys: list[str], ndim: int, fraction: float
) -> DataFrame:
    """Estimate fits from sums over the nearest ``fraction`` of rows, with a consistency correction for trimming."""
    correction = fraction / _chi_square_cdf(
        chi_square_quantile(fraction, ndim), ndim + 2
    )
    scatter = {
        (i, j): f"(sum{i}_{j} / weight - mean{i} * mean{j}) * {correction}D"
        for i, j in _lower_triangle_indices(ndim)
    }
    return _cholesky_factorise(
        sums, keys, [f"sum{i} / weight" for i in range(ndim)], scatter
    )


def _cholesky_factorise(
    df: DataFrame,
    keys: list[str],
    centre: list[str],
    scatter: dict[tuple[int, int], str],
) -> DataFrame:
    """Return each fit's mean, and the Cholesky factor and log-determinant of ``scatter`` plus the identity matrix."""
    ndim = len(centre)
    df = df.selectExpr("*", *(f"{value} AS mean{i}" for i, value in enumerate(centre)))
    for j in range(ndim):
        residuals = {
            i: scatter[i, j]
            + "".join(f" - root{i}_{k} * root{j}_{k}" for k in range(j))
            for i in range(j, ndim)
        }
        pivot = f"sqrt(greatest({residuals.pop(j)}, 0) + 1)"
        off_diagonal = (
            f"({value}) / {pivot} AS root{i}_{j}" for i, value in residuals.items()
        )
        df = df.selectExpr("*", f"{pivot} AS root{j}_{j}", *off_diagonal)
    return df.selectExpr(
        *keys,
        *(f"mean{i}" for i in range(ndim)),
        *(f"root{i}_{j}" for i, j in scatter),
        " + ".join(f"2 * ln(root{i}_{i})" for i in range(ndim)) + " AS log_determinant",
    )


def _compute_distances(
    vectors: DataFrame, fits: DataFrame, ndim: int, how: str = "inner"
) -> DataFrame:
    """Join each vector to its cohort's fits and compute the squared ``distance`` by forward substitution."""
    df = lookup_join(vectors, fits, ["cohort"], how)
    for i in range(ndim):
        residual = " - ".join(
            [f"_x{i} - mean{i}", *(f"root{i}_{k} * _z{k}" for k in range(i))]
        )
        df = df.selectExpr("*", f"({residual}) / root{i}_{i} AS _z{i}")
    return df.selectExpr(
        "*", " + ".join(f"_z{i} * _z{i}" for i in range(ndim)) + " AS distance"
    )
