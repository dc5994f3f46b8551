"""Load progress tracking: which studies are already stored and which are still pending.

`stored_df` is any table with `dataset`, `study`, `layout` and `chr`, such as a lake inventory or
an object listing. Progress is derived from the lake alone, so a job is always safe to rerun.
"""

import logging
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locuslake.schema import CHROMOSOMES, FLAT, SPLIT, STUDY_KEY, TRAIT

LOAD = "load"
SKIP_FLAT = "skip_flat"
SKIP_COMPLETE = "skip_complete"

STUDIES_PER_BATCH = 1000

_log = logging.getLogger(__name__)


def _has_flat() -> Column:
    """Return an aggregate that is true if any of a study's files uses the flat layout."""
    return F.bool_or(F.col("layout") == FLAT)


def _stored_chromosomes(expected: tuple[int, ...]) -> Column:
    """Return an aggregate that collects the chromosomes of a study's split files.

    Unexpected chromosomes are excluded so that they never count toward completeness.
    """
    is_expected_partition = (F.col("layout") == SPLIT) & F.col("chr").isin(*expected)
    return F.collect_set(F.when(is_expected_partition, F.col("chr")))


def compute_completeness(
    stored_df: DataFrame, expected: tuple[int, ...] = CHROMOSOMES
) -> DataFrame:
    """Return each study's count of expected chromosomes stored, the missing ones and its size."""
    stored_chrs = _stored_chromosomes(expected)
    missing_chrs = F.array_except(F.lit(list(expected)), stored_chrs)
    return stored_df.groupBy(*STUDY_KEY).agg(
        _has_flat().alias("has_flat"),
        F.size(stored_chrs).cast("bigint").alias("n_stored"),
        F.array_join(missing_chrs.cast("array<string>"), ",").alias("missing_chrs"),
        (F.size(missing_chrs) == 0).alias("is_complete"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def decide_loads(
    studies_df: DataFrame,
    stored_df: DataFrame,
    expected: tuple[int, ...] = CHROMOSOMES,
    skip_split_traits: bool = False,
) -> DataFrame:
    """Add `n_stored` and a load `decision` to each study.

    A study is skipped if it is stored flat or has all expected chromosomes. A split trait study
    is reloaded to pick up the current release, unless `skip_split_traits` is set.
    """
    progress_df = stored_df.groupBy(*STUDY_KEY).agg(
        _has_flat().alias("has_flat"),
        F.size(_stored_chromosomes(expected)).alias("n_stored"),
    )
    skip_if_complete = (F.col("dataset") != TRAIT) | skip_split_traits
    decision = (
        F.when(F.col("has_flat"), SKIP_FLAT)
        .when(skip_if_complete & (F.col("n_stored") == len(expected)), SKIP_COMPLETE)
        .otherwise(LOAD)
    )
    return studies_df.join(progress_df, list(STUDY_KEY), "left").select(
        *studies_df.columns,
        F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"),
        decision.alias("decision"),
    )


def study_batch_filters(n_studies: int, studies_per_batch: int) -> Iterator[Column]:
    """Yield filters that split a table into one or more batches by hashing the study key.

    Jobs process batches sequentially, which bounds both scratch space and the work lost to an
    interruption.
    """
    n_batches = max(1, math.ceil(n_studies / studies_per_batch))
    batch_id = F.pmod(F.xxhash64(*STUDY_KEY), F.lit(n_batches))
    for index in range(n_batches):
        _log.info(
            "starting wave %d of %d over %d studies", index + 1, n_batches, n_studies
        )
        yield batch_id == index if n_batches > 1 else F.lit(True)


def split_into_study_batches(
    df: DataFrame, n_studies: int, studies_per_batch: int
) -> Iterator[DataFrame]:
    return map(df.where, study_batch_filters(n_studies, studies_per_batch))
