"""Gaussian mixture model for the proportion and strength of true associations in each study.

Each z-score is modelled as normal with mean 0. Its standard deviation is `signal_sd` with
probability `signal_share`, and 1 otherwise. Both parameters are fitted by maximum likelihood.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.functions.numbers import has_effect, z_score
from locuslake.schema import STUDY_KEY
from locuslake.workspace import broadcast_if_small

MIN_SIGNAL_SD = 2.0

_FITS_SCHEMA = "dataset string, study string, signal_share double, signal_sd double"
_BINS_PER_LOG_UNIT = 128
_LOG_SD_STEP = 0.03
_REFINED_POINTS = 21
_BISECTION_STEPS = 32


def _profile_likelihood(
    z_scores: np.ndarray, weights: np.ndarray, sd_grid: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the optimal signal share and its log-likelihood (up to a constant) for each SD.

    The likelihood is concave in the share, so bisection on its derivative finds the optimum.
    """
    # Clamp log densities that overflow to the most negative double. They never give the maximum.
    with np.errstate(over="ignore"):
        log_null = np.nan_to_num(-np.square(z_scores) / 2)
        log_signal = np.nan_to_num(
            -np.square(z_scores / sd_grid[:, None]) / 2
        ) - np.log(sd_grid[:, None])
    log_max = np.maximum(log_null, log_signal)
    null_density = np.exp(log_null - log_max)
    density_diff = np.exp(log_signal - log_max) - null_density
    share = np.full(len(sd_grid), 0.5)
    for step in 0.5 ** np.arange(2, 2 + _BISECTION_STEPS):
        share += step * np.sign(
            (density_diff / (null_density + share[:, None] * density_diff)) @ weights
        )
    return (
        share,
        (log_max + np.log(null_density + share[:, None] * density_diff)) @ weights,
    )


def _fit_study(histogram: pa.Table) -> pa.Table:
    """Fit one study by grid search over the signal SD, since the likelihood can be multimodal."""
    z_scores = np.nan_to_num(histogram["z"].to_numpy())
    weights = histogram["weight"].to_numpy()
    max_sd = max(MIN_SIGNAL_SD, z_scores.max())
    n_steps = int(math.log(max_sd / MIN_SIGNAL_SD) / _LOG_SD_STEP)
    sd_grid = np.geomspace(MIN_SIGNAL_SD, max_sd, n_steps + 2)
    best_index = _profile_likelihood(z_scores, weights, sd_grid)[1].argmax()
    bracket = sd_grid[max(best_index - 1, 0) : best_index + 2]
    sd_grid = np.linspace(bracket[0], bracket[-1], _REFINED_POINTS).clip(MIN_SIGNAL_SD)
    shares, log_likelihoods = _profile_likelihood(z_scores, weights, sd_grid)
    best_index = log_likelihoods.argmax()
    fitted_params = {
        "signal_share": [shares[best_index]],
        "signal_sd": [sd_grid[best_index]],
    }
    return pa.table({name: histogram[name][:1] for name in STUDY_KEY} | fitted_params)


def _log_density(z: Column, share: Column, sd: Column) -> Column:
    # Factor out the signal component, because the null component underflows in the tails.
    log_signal = -(z / sd) * (z / sd) / 2
    scaled_density = share / sd + (1 - share) * F.exp(-z * z / 2 - log_signal)
    return log_signal + F.log(scaled_density) - math.log(2 * math.pi) / 2


def fit_mixtures(rows: DataFrame) -> DataFrame:
    """Return each study's fitted parameters and the exact `mean_log_likelihood` of its z-scores.

    Fitting uses a histogram of all z-scores with a few hundred bins, so it needs one scan rather
    than one per iteration, and the work per task doesn't grow with study size.
    """
    z = F.col("z")
    # Clamp z-scores that overflow to the largest double. Other magnitudes are unchanged.
    finite_z = F.least(F.abs(z_score()), F.lit(sys.float_info.max))
    z_scores = rows.filter(has_effect()).select(*STUDY_KEY, finite_z.alias("z"))
    # Represent each bin by the root mean square of its z-scores, rescaling to avoid overflow.
    scale = F.exp(F.col("bin") / _BINS_PER_LOG_UNIT)
    rms_z = F.sqrt(F.avg((z / scale) ** 2)) * scale
    fits = (
        z_scores.withColumn("bin", F.floor(F.log1p(z) * _BINS_PER_LOG_UNIT))
        .groupBy(*STUDY_KEY, "bin")
        .agg(rms_z.alias("z"), F.count("*").cast("double").alias("weight"))
        .groupBy(*STUDY_KEY)
        .applyInArrow(_fit_study, _FITS_SCHEMA)
    )
    log_density = _log_density(z, F.col("signal_share"), F.col("signal_sd"))
    return (
        z_scores.join(broadcast_if_small(fits), list(STUDY_KEY))
        .groupBy(*STUDY_KEY)
        .agg(
            F.count("*").alias("n_tests"),
            F.max("signal_share").alias("signal_share"),
            F.max("signal_sd").alias("signal_sd"),
            F.avg(log_density).alias("mean_log_likelihood"),
        )
    )
