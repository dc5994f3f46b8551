"""Impute minor-allele frequency (`maf`) from the standard error when no lookup provides it.

For a fixed sample size, se = scale / sqrt(4 * maf * (1 - maf)), so the model has one parameter per
study: the median log scale of its training rows. A study with no training rows falls back to the
dataset median, then to the global median.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locuslake.functions.numbers import has_standard_error, is_proportion
from locuslake.schema import POSITION_KEY, STUDY_KEY
from locuslake.workspace import broadcast_if_small, freeze

HOLDOUT_MODULUS = 7
DEFAULT_MAF = 0.25

_STEPS_PER_LOG_UNIT = 256


def _compute_median_scales(
    histogram: DataFrame, group_columns: Sequence[str], output_column: str
) -> DataFrame:
    window = Window.partitionBy(*group_columns)
    reaches_median = 2 * F.sum("n").over(window.orderBy("step")) >= F.sum("n").over(
        window
    )
    return (
        histogram.groupBy(*group_columns, "step")
        .agg(F.sum("count").alias("n"))
        .withColumn("past_half", reaches_median)
        .filter("past_half")
        .groupBy(*group_columns)
        .agg(F.exp(F.min("step") / _STEPS_PER_LOG_UNIT).alias(output_column))
    )


def fit_scales(training_rows: DataFrame, studies: DataFrame) -> DataFrame:
    """Fit each study's `scale` from `se` and `maf`. It is null if there is no training data at all."""
    maf = F.col("maf")
    log_scale_bin = F.rint(
        (F.log("se") + F.log(4 * maf * (1 - maf)) / 2) * _STEPS_PER_LOG_UNIT
    )
    global_key = F.lit(True).alias("lake")
    informative_rows = training_rows.filter(maf > 0)
    histogram = freeze(
        informative_rows.groupBy(
            global_key, *STUDY_KEY, log_scale_bin.alias("step")
        ).count()
    )
    return (
        studies.select(global_key, *STUDY_KEY)
        .join(
            _compute_median_scales(histogram, STUDY_KEY, "of_study"),
            list(STUDY_KEY),
            "left",
        )
        .join(
            _compute_median_scales(histogram, ["dataset"], "of_dataset"),
            "dataset",
            "left",
        )
        .withColumn(
            "of_lake",
            _compute_median_scales(histogram, ["lake"], "of_lake")
            .drop("lake")
            .scalar(),
        )
        .select(
            *STUDY_KEY, F.coalesce("of_study", "of_dataset", "of_lake").alias("scale")
        )
    )


def predict_maf(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """Add `predicted_maf` by solving the model for the frequency."""
    ratio = F.least(F.col("scale") / F.col("se"), F.lit(1.0))
    model_maf = (1 - F.sqrt(1 - ratio * ratio)) / 2
    predicted_maf = F.when(F.col("scale").isNull(), DEFAULT_MAF).otherwise(model_maf)
    joined = rows.join(broadcast_if_small(scales), list(STUDY_KEY), "left")
    return joined.select(*rows.columns, predicted_maf.alias("predicted_maf"))


def impute_frequencies(rows: DataFrame) -> DataFrame:
    """Predict `maf` for rows with a missing frequency and for a holdout set used for evaluation.

    Rows whose position is divisible by `HOLDOUT_MODULUS` are held out from training.
    """
    eaf = F.col("eaf")
    valid_rows = rows.filter(
        F.col("pos").isNotNull()
        & has_standard_error()
        & (eaf.isNull() | is_proportion("eaf"))
    ).select(*STUDY_KEY, *POSITION_KEY, "se", F.least(eaf, 1 - eaf).alias("maf"))
    is_target = F.col("maf").isNull() | (F.col("pos") % HOLDOUT_MODULUS == 0)
    scales = fit_scales(
        valid_rows.filter(~is_target), rows.select(*STUDY_KEY).distinct()
    )
    return predict_maf(valid_rows.filter(is_target), scales)
