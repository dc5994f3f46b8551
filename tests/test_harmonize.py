import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from locuslake.operators import harmonize
from locuslake.operators.lookup import join_lookup
from locuslake.queries.tables import lookups, table
from locuslake.schema import DATASETS, to_ddl
from locuslake.session import overridden
from locuslake.sources.formats import ASSAY_FILE, FORMATS, PROTEIN_FILE
from tests.compare import assert_rows
from tests.files import assay_line, protein_line


@pytest.mark.parametrize("dataset", DATASETS)
def test_missing_column_raises(spark, odd_dir, dataset):
    source_df = table(spark, odd_dir, f"{dataset}_rows")
    lookup_tables = lookups(spark, odd_dir)
    for column in FORMATS[dataset].types:
        missing_column_df = spark.createDataFrame([], source_df.drop(column).schema)
        with pytest.raises(AnalysisException):
            harmonize.harmonize(dataset, missing_column_df, lookup_tables, [])


def test_missing_lookup_raises(spark, odd_dir):
    with pytest.raises(ValueError, match="lookup is missing"):
        harmonize.harmonize(
            "assay", table(spark, odd_dir, "assay_rows"), harmonize.Lookups(), []
        )


def test_protein_frequency_join_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(
    spark,
):
    protein_df = spark.createDataFrame(
        [protein_line("chrX", 1), protein_line("7", 2)], to_ddl(PROTEIN_FILE.types)
    )
    annotation_df = spark.createDataFrame(
        [("v1", 0.1), ("v1", 0.2), (None, 0.3)],
        "variant_name string, effect_allele_freq double",
    )
    result_df = harmonize.harmonize_protein_rows(protein_df, annotation_df, keep=[])
    assert_rows(
        result_df.select("snp", "chr", "eaf"),
        [("rs1", 23, 0.1), ("rs1", 23, 0.2), ("rs2", None, None)],
    )


def test_assay_rows_keep_any_mapped_identifier_and_derive_p_value(spark):
    log10p_values = [8.0, 400.0, None, 1.0]
    lines = [
        (*assay_line(1, pos)[:-1], log10p) for pos, log10p in enumerate(log10p_values)
    ]
    mapping_df = spark.createDataFrame(
        [
            ("v0", "1:5_A_G", None),
            ("v1", "rs1", 11),
            ("v2", "rs2", 12),
            ("v3", None, 13),
        ],
        "variant_id string, rsid string, pos38 bigint",
    )
    assay_df = spark.createDataFrame(lines, to_ddl(ASSAY_FILE.types))
    result_df = harmonize.harmonize_assay_rows(assay_df, mapping_df, keep=[]).select(
        "snp", "pos", "pval"
    )
    assert_rows(
        result_df, [("1:5_A_G", None, 1e-8), ("rs1", 11, 0.0), ("rs2", 12, None)]
    )


@pytest.mark.parametrize("key", [".", None])
@pytest.mark.parametrize(
    ("values", "n_partitions"),
    [
        (["id / 7 beta"], 1),
        (["double(NULL) beta", "id line_no"], 1),
        (["0.5d beta"], 32),
    ],
    ids=["distinct effects", "equal lines of a file", "equal rows of a table"],
)
def test_join_lookup_avoids_skew_on_null_and_placeholder_keys(
    spark, key, values, n_partitions
):
    join_key = F.when(F.col("id") >= 0, F.lit(key)).otherwise("v1").alias("name")
    variants_df = (
        spark.range(0, 4000, 1, n_partitions)
        .select("id", join_key)
        .selectExpr("name", *values)
    )
    lookup_df = spark.createDataFrame([(".", 1), ("v1", 2)], "name string, value int")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(spark, shuffle_join_conf):
        joined_df = join_lookup(variants_df, lookup_df, "name", "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 4000 / 3
