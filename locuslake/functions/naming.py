"""Derive study names, and build and parse the object keys of a keyed lake.

A keyed lake stores a flat study at `{prefix}/{dataset}/{study}.parquet` and each partition of a
split study at `{prefix}/{dataset}/chr{n}/{study}.parquet`.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from locuslake.schema import FLAT, SPLIT

OTHER_LAYOUT = "other"

_KEY_PATTERN = r"\A([^/]+)/(?:chr([1-9][0-9]{0,8})/)?([^/]+)\.parquet\z"


def base_name(key: Column) -> Column:
    """Return the text after the last slash, or the whole key if it has no slash."""
    return F.substring_index(key, "/", -1)


def download_name(url: Column) -> Column:
    """Extract the gzip file name from a URL, or null if the URL doesn't end in one."""
    name = base_name(url)
    return F.when(name.endswith(".gz") & (name != ".gz"), name)


def _stem(name: Column, suffix: str) -> Column:
    # Match stored study names, where other occurrences of the suffix are replaced by `.parquet`.
    stem = F.left(name, F.length(name) - len(suffix))
    return F.when(
        name.endswith(suffix), F.replace(stem, F.lit(suffix), F.lit(".parquet"))
    )


def trait_study(url: Column) -> Column:
    return _stem(download_name(url), ".gz")


def assay_study(archive_name: Column) -> Column:
    stem = _stem(archive_name, ".tar")
    # Avoid `lower` for ASCII names: its first call in a JVM takes seconds to build Unicode tables.
    is_ascii = F.length(archive_name).eqNullSafe(F.octet_length(archive_name))
    ascii_lower = F.translate(stem, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, ascii_lower).otherwise(F.lower(stem))


def object_key(
    prefix: str, dataset: Column, study: Column, chromosome: Column
) -> Column:
    """Build the object key of a partition, or of the flat file if `chromosome` is null."""
    partition_dir = F.coalesce(
        F.concat(F.lit("/chr"), chromosome.cast("string")), F.lit("")
    )
    return F.concat(
        F.lit(f"{prefix}/"),
        dataset,
        partition_dir,
        F.lit("/"),
        study,
        F.lit(".parquet"),
    )


def relative_key(prefix: str, key: Column) -> Column:
    """Return the key relative to the folder `prefix`, or null for keys outside it."""
    return F.when(key.startswith(f"{prefix}/"), F.substr(key, F.lit(len(prefix) + 2)))


def key_parts(prefix: str, key: Column) -> dict[str, Column]:
    """Parse a key into `layout`, `dataset`, `study` and `chr`. Unmatched keys get layout `other`.

    The pattern matches the entire key, so a flat study with `chr7` in its name is still flat.
    """
    dataset, chromosome, study = (
        F.nullif(
            F.regexp_extract(relative_key(prefix, key), _KEY_PATTERN, group), F.lit("")
        )
        for group in (1, 2, 3)
    )
    layout = (
        F.when(study.isNull(), OTHER_LAYOUT)
        .when(chromosome.isNull(), FLAT)
        .otherwise(SPLIT)
    )
    return {
        "layout": layout,
        "dataset": dataset,
        "study": study,
        "chr": chromosome.cast("int"),
    }
