"""Gene-level summaries and annotation of associations.

`genes` has one row per `gene`, with `chr`, `start_pos` and `end_pos`. `entries` are manifest
entries, where `gene` is the gene that encodes the study's protein.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locuslake.operators.intervals import (
    gene_distance,
    gene_windows,
    join_windows,
    find_nearest_genes,
)
from locuslake.operators.variants import (
    get_significant_sites,
    aggregate_sites,
    summarize_sites,
)
from locuslake.schema import POSITION_KEY, PROTEIN_LEVEL_DATASETS, STUDY_KEY
from locuslake.sources.manifests import deduplicate_studies
from locuslake.workspace import broadcast_if_small


def get_measured_genes(entries: DataFrame) -> DataFrame:
    """Return `dataset`, `study` and `gene` for studies whose first manifest entry has a gene."""
    return (
        deduplicate_studies(entries)
        .filter(F.col("gene").isNotNull())
        .select(*STUDY_KEY, "gene")
    )


def summarize_gene_signal(
    rows: DataFrame, genes: DataFrame, margin: int = 100_000
) -> DataFrame:
    """Summarize each study's sites and strongest signal within `margin` of each gene.

    The gene windows are joined first, so rows outside every window are never shuffled.
    """
    rows_in_windows = join_windows(rows, gene_windows(genes, margin))
    return summarize_sites(
        aggregate_sites(rows_in_windows, ["gene"]), [*STUDY_KEY, "gene"]
    )


def annotate_positions(rows: DataFrame, genes: DataFrame) -> DataFrame:
    """Annotate each distinct position with its nearest gene, or null if its chromosome has none."""
    rows_with_position = rows.filter(
        F.col("chr").isNotNull() & F.col("pos").isNotNull()
    )
    return find_nearest_genes(
        rows_with_position.select(*POSITION_KEY).distinct(), genes
    )


def classify_cis_trans(
    rows: DataFrame, entries: DataFrame, genes: DataFrame, cis_distance: int = 1_000_000
) -> DataFrame:
    """Label each protein hit as `cis` (near the encoding gene), `trans` or `unknown`."""
    gene_regions = genes.withColumnRenamed("chr", "gene_chr")
    encoding_genes = get_measured_genes(entries).join(gene_regions, "gene", "left")
    distance = F.when(F.col("chr") == F.col("gene_chr"), gene_distance())
    locality = (
        F.when(F.col("gene_chr").isNull(), "unknown")
        .when(distance <= cis_distance, "cis")
        .otherwise("trans")
    )
    return (
        get_significant_sites(
            rows.filter(F.col("dataset").isin(*PROTEIN_LEVEL_DATASETS))
        )
        .join(broadcast_if_small(encoding_genes), list(STUDY_KEY), "left")
        .withColumns({"distance": distance, "locality": locality})
        .select(*STUDY_KEY, *POSITION_KEY, "mlogp", "gene", "distance", "locality")
    )
