from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    make_documents,
    edge_case_documents,
    random_text,
    check_and_collect_results,
    table,
)

RANDOM = Random(11)
BANNER = random_text(RANDOM, 12)
QUESTION = random_text(RANDOM, 15)
CLEAN_DOCS = {doc_id: random_text(RANDOM, 90) for doc_id in range(40)}
INJECTED_DOCS = {
    50: random_text(RANDOM, 90).upper().replace(" ", "!! "),
    51: f"{BANNER}\n{random_text(RANDOM, 50)}",
    52: f"{BANNER}\n{(OWN_PART := random_text(RANDOM, 50))}",
    53: CLEAN_DOCS[3],
    54: f"{CLEAN_DOCS[4]} and a little more",
    55: f"{random_text(RANDOM, 40)} {QUESTION.title()}, {random_text(RANDOM, 40)}",
}


def write_tables(spark, folder, rows):
    operator_output_columns = {
        name: F.lit(name) for name in ("kept", "kept_text", "contaminated")
    }
    docs = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs.withColumns(operator_output_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string())
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    docs = input_docs = write_tables(
        spark, tmp_path, [*(CLEAN_DOCS | INJECTED_DOCS).items(), *edge_case_documents()]
    )
    expected = CLEAN_DOCS | INJECTED_DOCS
    for (name, stage), removed_id in zip(corpus_pipeline.STAGES, [50, 53, 54, 55]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        del expected[removed_id]
        expected |= {52: OWN_PART} if name == "line_dedup" else {}
        rows = check_and_collect_results(
            docs.filter("doc_id BETWEEN 0 AND 99"), "doc_id", "text", "n_chars", "kept"
        )
        assert docs.dtypes == input_docs.dtypes
        assert sorted(rows) == [
            (doc_id, text, len(text), "kept") for doc_id, text in expected.items()
        ]

    packed_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert set(packed_df.select("doc_id").collect()) == set(
        docs.select("doc_id").collect()
    )


def test_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_downstream_stages_preserve_null_and_blank_documents(spark, tmp_path):
    docs = write_tables(spark, tmp_path, [(1, None), (2, ""), (3, " \n"), (None, None)])
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, str(tmp_path)).count() == 4
