from pyspark.sql import functions as F

from locuslake import storage
from locuslake.schema import SPLIT, TRAIT
from locuslake.sources.lake import SPLIT_TYPES, Lake
from tests.compare import assert_rows


def test_qualify_path_resolves_mount_even_if_path_does_not_exist(
    spark, mounted_dir, tmp_path
):
    assert storage.qualify_path(spark, f"{mounted_dir}/") == f"file:{tmp_path}"
    assert (
        storage.qualify_path(spark, f"{mounted_dir}/a b/c") == f"file:{tmp_path}/a b/c"
    )
    assert not list(tmp_path.iterdir())


def test_lake_writes_lists_and_reads_through_mount_table(spark, mounted_dir):
    values = {"dataset": TRAIT, "study": "s", "chr": 7}
    cols = (
        F.lit(values.get(name)).cast(dtype).alias(name)
        for name, dtype in SPLIT_TYPES.items()
    )
    lake = Lake(spark, f"{mounted_dir}/lake")
    lake.write(SPLIT, spark.range(1).select(*cols), [TRAIT])
    for actual_df in (lake.inventory(), lake.rows(SPLIT)):
        assert_rows(actual_df.select(*values), [tuple(values.values())])
