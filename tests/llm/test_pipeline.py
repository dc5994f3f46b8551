import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from locuslake.workspace import materialize
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents, edge_case_rows, random_prose

ITEM = random_prose(100, 20)
PASSAGE = random_prose(101, 80)
ROWS = [
    (1, random_prose(1, 400)),
    (2, "too short"),
    (3, f"{random_prose(1, 400)} Indeed."),
    (4, f"{random_prose(4, 200)}({PASSAGE})"),
    (5, f"{random_prose(5, 200)}[{PASSAGE}]"),
    (6, f"{random_prose(6, 200)}\n{ITEM}"),
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    corpus_df = make_documents(spark, ROWS + edge_case_rows()).withColumn(
        "n_chars", F.length("text")
    )
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in to_tuples(
                    docs_df[["doc_id"]].exceptAll(output_df[["doc_id"]])
                )
            }
        )
        docs_df = output_df
    assert dropped_ids == [{2, 9001, 9002, 9003, None, -9009}, {3, 9005}, set(), {6}]
    deduped_rows = [(4, f"{random_prose(4, 200)}()"), (5, f"{random_prose(5, 200)}[]")]
    assert_rows(
        docs_df.filter("doc_id IN (4, 5)").select("doc_id", "text"), deduped_rows
    )
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert_rows(corpus_pipeline.run(spark, corpus_dir), to_tuples(packed_df))


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 6),
        ("minhash_near_dedup", 10),
        ("suffix_array_dedup", 9),
        ("benchmark_decontamination", 11),
        ("best_fit_packing", 11),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, corpus_dir, name, n_rows
):
    stage = dict(corpus_pipeline.STAGES)[name]
    output_df = stage(spark, make_documents(spark, edge_case_rows()), corpus_dir)
    assert (
        output_df.filter("piece = 0") if "piece" in output_df.columns else output_df
    ).count() == n_rows
    assert stage(spark, make_documents(spark, []), corpus_dir).isEmpty()
