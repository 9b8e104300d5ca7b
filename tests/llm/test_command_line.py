from loopmart.llm.__main__ import main
from tests.llm.corpora import read_sample_rows


def test_job_writes_all_result_rows(spark, sample_tables, tmp_path):
    main(["benchmark_overlap", sample_tables, str(tmp_path / "result")])
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert output_df.count() == len(
        read_sample_rows(sample_tables, "documents", "doc_id")
    )
