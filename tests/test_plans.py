"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from locuslake.analysis import catalog
from locuslake.cli import QUERIES
from locuslake.session import overridden
from locuslake.storage import resolve_arrow_path
from locuslake.workspace import (
    broadcast_if_small,
    freeze,
    save_table,
    get_checkpoint_dir,
    staged,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        yield explain


@pytest.mark.parametrize(
    "name", ["harmonize_trait", "harmonize_protein", "harmonize_assay"]
)
def test_harmonization_uses_no_python_udfs(spark, odd_dir, plan_of, name):
    assert not re.search("Python|Arrow|Pandas", plan_of(QUERIES[name](spark, odd_dir)))


def test_trait_harmonization_pushes_down_filter_and_avoids_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["harmonize_trait"](spark, odd_dir))
    assert "StringStartsWith(rsids,rs)" in plan
    assert "Exchange" not in plan


def test_lookup_joins_do_not_force_broadcast(spark, odd_dir, plan_of):
    assert "Broadcast" not in plan_of(QUERIES["harmonize_attrition"](spark, odd_dir))
    assert "Broadcast" not in plan_of(QUERIES["harmonize_assay"](spark, odd_dir))


def test_hits_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["cis_trans_hits"](spark, odd_dir))
    assert "GreaterThanOrEqual(mlogp,7.3)" in plan
    assert "struct<study:string,dataset:string,chr:int,pos:bigint,mlogp:double>" in plan


@pytest.mark.parametrize(
    "name",
    ["gene_window_summary", "nearest_gene", "colocalization", "study_correlation"],
)
def test_range_and_pair_queries_use_only_equi_joins(spark, odd_dir, plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(QUERIES[name](spark, odd_dir)))


def rows_at(spark, pos_expr: str):
    variant_exprs = (
        "1 chr",
        pos_expr,
        "'A' effect_allele",
        "'G' other_allele",
        "string(id) snp",
    )
    df = spark.range(9000).selectExpr(
        "'d' dataset", "string(id % 7) study", *variant_exprs, "1d mlogp"
    )
    return freeze(df)


def test_variant_catalog_uses_single_shuffle(spark, plan_of):
    plan = plan_of(catalog.catalog_variants(rows_at(spark, "id pos")))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "Join" not in plan


def test_skewed_variant_is_not_aggregated_in_single_task(spark, monkeypatch):
    single_pass_spy = Mock(wraps=catalog._catalog_at_once)
    monkeypatch.setattr(catalog, "_catalog_at_once", single_pass_spy)
    assert (
        catalog.catalog_variants(rows_at(spark, "if(id % 5 = 0, 0, id) pos")).count()
        == 7201
    )
    single_pass_df = single_pass_spy.call_args.args[0]
    assert single_pass_df.where("pos = 0").isEmpty()
    assert single_pass_df.count() > 7000


def test_ranked_p_values_are_not_reshuffled(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["fdr_q_values"](spark, odd_dir))
    assert "Window" in plan
    assert not re.search(r"\bExchange", plan)


def test_bucketed_table_avoids_shuffle_and_leaves_no_catalog_entry(
    spark, plan_of, tmp_path
):
    tables_before = spark.catalog.listTables()
    df = spark.range(30).selectExpr("id % 3 AS key")
    counts_df = save_table(df, str(tmp_path / "[a] 5%"), ["key"]).groupBy("key").count()
    assert "Exchange" not in plan_of(counts_df)
    assert dict(counts_df.collect()) == {0: 10, 1: 10, 2: 10}
    assert spark.catalog.listTables() == tables_before


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, plan_of, max_rows, is_broadcast):
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == 10


def test_staged_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    with staged(spark.range(3)) as df:
        staging_dir = Path(resolve_arrow_path(df.inputFiles()[0])[1]).parent
        assert df.count() == 3
    assert staging_dir.is_relative_to(resolve_arrow_path(get_checkpoint_dir(spark))[1])
    assert staging_dir.parent.exists()
    assert not staging_dir.exists()


def session_without_checkpoint_dir(master: str) -> Mock:
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(conf={}, sparkContext=spark_context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session_without_checkpoint_dir("yarn"))


def test_local_session_gets_default_checkpoint_dir():
    session = session_without_checkpoint_dir("local[2]")
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    assert Path(checkpoint_dir).is_dir()
